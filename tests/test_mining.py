"""Record linkage, basket and sequence mining and set similarity against plain evaluation of small tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.plans import baskets, purchase_patterns, same_person

CUSTOMER = ("customer_id long, first_name string, last_name string, birth_date date, gender string, "
            "martial_status string, country string")
FIRST = ["Anna", "Ärne", "Bo", "Clara", "Dmitri", "Elif", "Farah", "Gunnar", "Hedda", "Ivo"]
LAST = ["Abernot", "Bellweather", "Castellane", "d'Arcy", "Elsworth", "Fallon", "Garrow", "Holloway", "Ingram", "Jessop"]


def _people(rng, n):
    """Made-up customers, a few of them with unknown values."""
    for i in range(n):
        born = dt.date(1950, 1, 1) + dt.timedelta(days=rng.randrange(15_000)) if rng.random() > .05 else None
        yield [i, rng.choice([*FIRST, None] if i % 9 == 0 else FIRST), rng.choice(LAST), born,
               rng.choice(["Male", "Female", "n/a"]), rng.choice(["Single", "Married"]), rng.choice(["Germany", "France", "n/a", None])]


def _misspelt(rng, name):
    at = rng.randrange(len(name))
    return name[:at] + rng.choice(["", "q", "q" + name[at]]) + name[at + 1:]


def _with_doubles(rng, n):
    people = list(_people(rng, n))
    known = [p for p in people if all(p[1:4])]
    doubles = {}
    for i, person in enumerate(rng.sample(known, n // 10)):
        copy = [n + i, *person[1:]]
        field = rng.choice([1, 2])
        copy[field] = _misspelt(rng, copy[field])
        people.append(copy)
        doubles[person[0], n + i] = field
    return people, doubles


def test_doubles_are_found_without_known_examples(spark):
    people, doubles = _with_doubles(random.Random(1), 1500)
    found = {(r.customer_a, r.customer_b): r.probability for r in same_person.same_person_customers(
        spark.createDataFrame(people, CUSTOMER)).collect()}
    assert len(doubles.keys() & found.keys()) >= 0.95 * len(doubles)
    assert len(doubles.keys() & found.keys()) >= 0.9 * len(found)
    assert all(a < b and 0.5 < p <= 1 for (a, b), p in found.items())
    # Letter case and outer white space say nothing, nor does the order of rows.
    odd = [[i, f and f"\t{f.upper()} ", f" {last.lower()}\n", *rest] for i, f, last, *rest in people]
    again = same_person.same_person_customers(spark.createDataFrame(odd[::-1], CUSTOMER).repartition(5))
    assert {(r.customer_a, r.customer_b): r.probability for r in again.collect()} == found


def test_blocks_lose_no_pair_with_one_misspelt_name(spark):
    people = same_person.comparable(spark.createDataFrame(_with_doubles(random.Random(2), 300)[0], CUSTOMER)).checkpoint()
    shares = same_person.value_shares(people)
    everyone = people.select(F.col("customer_id").alias("a")).crossJoin(people.select(F.col("customer_id").alias("b"))).where("a < b")
    all_pairs = same_person.agreements(people, everyone, shares)
    blocked = same_person.agreements(people, same_person.candidate_pairs(people, 10_000), shares)
    assert blocked.count() == all_pairs.count() > 30


def test_names_and_dates_agree_as_stated(spark):
    born = dt.date(1980, 3, 4)
    rows = [(1, "Anna", "Bo", born), (2, "Ana", "Bo", dt.date(1980, 4, 3)), (3, "Annna", "Boo", dt.date(1980, 3, 5)),
            (4, None, "Bo", born), (5, " ", "Bo", None)]
    people = same_person.comparable(spark.createDataFrame([(*r, "n/a", "Single", None) for r in rows], CUSTOMER))
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 4), (4, 5), (2, 3)], "a long, b long")
    found = {(r.a, r.b): (r.first_name, r.last_name, r.birth_date, r.gender, r.martial_status, r.country)
             for r in same_person.agreements(people, pairs, same_person.value_shares(people)).collect()}
    assert found == {(1, 2): (True, True, True, None, True, None), (1, 3): (True, True, False, None, True, None),
                     (1, 4): (None, True, True, None, True, None)}


def test_nobody_is_recorded_twice(spark):
    for people in ([], list(_people(random.Random(3), 1)), list(_people(random.Random(4), 400))):
        assert same_person.same_person_customers(spark.createDataFrame(people, CUSTOMER)).count() <= 1


def test_baskets_equal_counting_all_subsets(spark):
    rng = random.Random(5)
    orders = {f"o{i}": set(rng.sample("abcdefghiZéß", rng.choice([1, 2, 3, 5, 7]))) for i in range(60)}
    orders["like o1"], orders["large"] = orders["o1"] | {"x"}, set("abcdefghi")
    lines = [(o, p) for o, own in orders.items() for p in own for _ in range(rng.randint(1, 2))]
    lines += [(None, "a"), ("o2", None)]
    for limit in (2, 5):
        expected = defaultdict(int)
        for own in orders.values():
            for n in range(3, len(own) + 1):
                for subset in itertools.combinations(sorted(own), n):
                    expected[subset] += 1
        found = baskets.frequent_baskets(spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string").repartition(3), limit)
        assert sorted((tuple(r.products), r["items"], r.orders) for r in found.collect()) == sorted(
            (s, len(s), n) for s, n in expected.items() if n >= limit)
    assert baskets.frequent_baskets(spark.createDataFrame([], "sls_ord_num string, sls_prd_key string")).count() == 0


def _follows(history, pattern):
    day = dt.date.min
    for item in pattern:
        later = [d for d, x in history if x == item and d > day]
        if not later:
            return False
        day = min(later)
    return True


def test_patterns_equal_trying_all_orders(spark):
    rng = random.Random(6)
    first = dt.date(2020, 1, 1)
    histories = {c: {(first + dt.timedelta(days=rng.randrange(8)), rng.choice("aabcé")) for _ in range(rng.randint(1, 9))}
                 for c in range(30)}
    rows = [(c, d, x) for c, own in histories.items() for d, x in own] * 2 + [(None, first, "a"), (50, None, "a"), (51, first, None)]
    for share in (0.1, 0.3):
        expected, level = [], [("a",), ("b",), ("c",), ("é",)]
        while level:
            counts = {p: sum(_follows(h, p) for h in histories.values()) for p in level}
            level = [(*p, x) for p, n in counts.items() if 10 * n >= round(share * 10) * len(histories) for x in "abcé"]
            expected += [(p, n, n / sum(_follows(h, p[:-1]) for h in histories.values()))
                         for p, n in counts.items() if len(p) > 1 and 10 * n >= round(share * 10) * len(histories)]
        found = purchase_patterns.next_purchase_patterns(
            spark.createDataFrame(rows, "customer long, day date, item string").repartition(3), share)
        assert sorted((tuple(r.pattern), r.customers, r.follow_share) for r in found.collect()) == sorted(expected)
        assert max(len(p) for p, _, _ in expected) > 2
    assert purchase_patterns.next_purchase_patterns(spark.createDataFrame([], "customer long, day date, item string")).count() == 0
