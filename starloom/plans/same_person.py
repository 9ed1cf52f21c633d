"""Find customers recorded twice under different ids.

Two records are compared by first name, last name, birth date, gender, marital status and
country. How much each agreement says is learned from the data, without known doubles: pairs of
different people agree by chance as often as the values are frequent, and an expectation
maximization tells from the agreements beyond chance how many doubles there are and how often
they agree in each field.

Comparing all customers with each other is out of the question. Records meet in blocks whose
members agree in two or three of the names and the birth date. A block with very many members
can't hold a pair that is more likely one person than two, since chance alone explains it, so
blocks have a bounded size however many customers there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import gold
from starloom.session import checkpoint_dir

#: A pair has to agree in two of these.
IDENTIFYING = ("first_name", "last_name", "birth_date")
FIELDS = (*IDENTIFYING, "gender", "martial_status", "country")
UNKNOWN = "n/a"
WHITE_SPACE = " \t\n\v\f\r"
#: Steps of the expectation maximization; it settles within a few dozen.
STEPS = 200


def comparable(customers: DataFrame) -> DataFrame:
    """One row per customer with values that can be compared as they are; unknown ones are NULL.

    A birth date becomes a number that stays the same when day and month are swapped.
    """
    def name(c):
        return F.nullif(F.lower(F.btrim(c, F.lit(WHITE_SPACE))), F.lit(""))

    day, month = F.dayofmonth("birth_date"), F.month("birth_date")
    date = F.year("birth_date") * 10_000 + F.least(day, month) * 100 + F.greatest(day, month)
    return customers.select(
        "customer_id", name("first_name").alias("first_name"), name("last_name").alias("last_name"),
        date.cast("string").alias("birth_date"),
        *[F.nullif(F.col(c), F.lit(UNKNOWN)).alias(c) for c in ("gender", "martial_status", "country")]
    ).where(F.col("customer_id").isNotNull())


def value_shares(people: DataFrame) -> DataFrame:
    """Share of each value among the known values of its field: field, value, n and share."""
    values = people.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))
                                               for f in FIELDS])).alias("v")).select("v.*").dropna()
    counts = values.groupBy("field", "value").agg(F.count("*").alias("n"))
    totals = counts.groupBy("field").agg(F.sum("n").alias("total"))
    return counts.join(F.broadcast(totals), "field").select("field", "value", "n", (F.col("n") / F.col("total")).alias("share"))


def _shortened(name: Column) -> Column:
    """The name and all results of leaving out one letter.

    Names that differ by one letter, replaced, added or left out, have one of these in common.
    """
    return F.transform(F.sequence(F.lit(0), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), F.greatest(i - 1, F.lit(0))), F.substring(name, i + 1, F.length(name))))


def candidate_pairs(people: DataFrame, largest_block: int) -> DataFrame:
    """Pairs of customers (a < b) that share a block of at most ``largest_block`` members.

    Blocks hold the customers that agree in birth date and one name, in both names, or in all
    three. Where both names are looked up together, one wrong letter is allowed in them.
    """
    first, last, date = (F.col(c) for c in IDENTIFYING)
    full = F.concat(first, F.lit("|"), last)  # NULL if either name is

    def keys(kind: str, names: Column, day: Column) -> Column:
        found = F.transform(_shortened(names), lambda v: F.xxhash64(F.lit(kind), day, v))
        return F.when(names.isNotNull() & day.isNotNull(), found).otherwise(F.array().cast("array<bigint>"))

    blocks = F.array_distinct(F.concat(keys("names", full, F.lit("")), keys("first", first, date),
                                       keys("last", last, date), keys("all", full, date)))
    members = people.select(F.explode(blocks).alias("block"), F.col("customer_id").alias("id"))
    sizes = members.groupBy("block").agg(F.count("*").alias("size")).where(F.col("size").between(2, largest_block))
    kept = members.join(sizes.select("block"), "block")
    return (kept.withColumnRenamed("id", "a").join(kept.withColumnRenamed("id", "b"), "block")
            .where("a < b").select("a", "b").distinct())


def agreements(people: DataFrame, pairs: DataFrame, shares: DataFrame) -> DataFrame:
    """For each pair and field whether they agree, NULL if unknown, and how common the values are.

    Pairs that agree in fewer than two identifying fields are dropped.
    """
    described = people
    for field in IDENTIFYING:
        own = shares.where(F.col("field") == field).select(F.col("value").alias(field), F.col("share").alias(f"{field}_share"))
        described = described.join(own, field, "left")
    a, b = (described.select(*[F.col(c).alias(f"{side}_{c}" if c != "customer_id" else side) for c in described.columns])
            for side in "ab")

    def agree(field: str) -> Column:
        left, right = F.col(f"a_{field}"), F.col(f"b_{field}")
        if field.endswith("_name"):
            return (F.levenshtein(left, right, 1) >= 0)
        return left == right

    compared = pairs.join(a, "a").join(b, "b").select(
        "a", "b", *[agree(f).alias(f) for f in FIELDS],
        *[F.greatest(f"a_{f}_share", f"b_{f}_share").alias(f"{f}_share") for f in IDENTIFYING])
    sure = reduce(Column.__add__, (F.coalesce(F.col(f).cast("int"), F.lit(0)) for f in IDENTIFYING))
    return compared.where(sure >= 2)


def learn_weights(patterns: Iterable[tuple[tuple, int]], chance: dict[str, float], pairs: float
                  ) -> tuple[float, dict[str, float]]:
    """The share of doubles among all ``pairs``, and how often doubles agree in each field.

    ``patterns`` counts the compared pairs by their agreement in ``FIELDS`` (True, False or None).
    ``chance`` tells how often different people agree. All pairs not compared are different people.
    """
    patterns = sorted(patterns, key=str)
    agree, doubles = dict.fromkeys(FIELDS, 0.9), 1 / max(1.0, pairs ** 0.5)
    for _ in range(STEPS):
        # One imagined double that agrees nine times in ten keeps the estimates off 0 and 1.
        found, hits, known = 0.0, dict.fromkeys(FIELDS, 0.9), dict.fromkeys(FIELDS, 1.0)
        for pattern, n in patterns:
            odds = doubles / (1 - doubles)
            for field, same in zip(FIELDS, pattern, strict=True):
                if same is not None:
                    odds *= agree[field] / chance[field] if same else (1 - agree[field]) / (1 - chance[field])
            weight = n * odds / (1 + odds)
            found += weight
            for field, same in zip(FIELDS, pattern, strict=True):
                hits[field] += weight * (same is True)
                known[field] += weight * (same is not None)
        doubles = min(0.5, max(found, 1e-3) / max(1.0, pairs))
        agree = {f: hits[f] / known[f] for f in FIELDS}
    return doubles, agree


def same_person_customers(customers: DataFrame) -> DataFrame:
    """Pairs of customers that are more likely one person than two.

    ``customers`` has one row per ``customer_id`` with the columns of the customer dimension.
    Returns customer_a < customer_b and the probability. Agreement in a rare value counts for
    more than in a common one.
    """
    checkpoint_dir(customers.sparkSession)
    people = comparable(customers).checkpoint()
    shares = value_shares(people).checkpoint()
    total = people.count()
    pairs = total * (total - 1) / 2
    # Summed as whole numbers, so that a rerun gives the very same weights.
    counts = shares.groupBy("field").agg(F.sum(F.col("n").cast("decimal(19,0)") * F.col("n")).alias("alike"), F.sum("n").alias("n"))
    chance = dict.fromkeys(FIELDS, 0.5) | {
        r.field: min(max(int(r.alike) / r.n ** 2, 1e-12), 1 - 1e-6) for r in counts.collect()}
    # In a block of n customers each has n - 1 others and, on average, at most one double among
    # them. The remaining fields can raise these odds by no more than this.
    largest = 1 + math.ceil(1 / math.prod(chance[f] for f in FIELDS if f not in IDENTIFYING))
    compared = agreements(people, candidate_pairs(people, largest), shares).checkpoint()
    patterns = [(tuple(r[:-1]), r[-1]) for r in compared.groupBy(*FIELDS).count().collect()]
    doubles, agree = learn_weights(patterns, chance, pairs)
    score = F.lit(math.log(doubles / (1 - doubles)))
    for field in FIELDS:
        by_chance = F.col(f"{field}_share") if field in IDENTIFYING else F.lit(chance[field])
        score += (F.when(F.col(field), F.lit(math.log(agree[field])) - F.log(by_chance))
                  .when(~F.col(field), F.lit(math.log((1 - agree[field]) / (1 - chance[field])))).otherwise(0.0))
    judged = compared.select(F.col("a").alias("customer_a"), F.col("b").alias("customer_b"),
                             (1 / (1 + F.exp(-score))).alias("probability"))
    return judged.where("probability > 0.5")


def same_person_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = gold.StarSchema(spark, source_dir)
    return same_person_customers(gold.current_customer_rows(
        star.silver("crm_cust_info"), star.silver("erp_cust_az12"), star.silver("erp_loc_a101")))
