"""Data-quality reports over the raw sources and the cleansed tables.

They measure what the cleansing repairs, drops or inherits: profiles of every
raw column, exact duplicates, broken sales rules, orphan lines, conflicting ERP
attributes and unmatched lookups. Each is a small number of aggregate passes
over its tables; wide checks stack their results into rows after one scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import (
    COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE, compare_key,
    decode_codes, expected_amount, parse_int_date, repair_amount, repair_price,
    standardize_values,
)
from starloom.plans import silver
from starloom.plans.gold import StarSchema
from starloom.schemas import BRONZE
from starloom.sources.raw import read_source


def _stack(df: DataFrame, name_col: str, value_col: str, columns: list[str]) -> DataFrame:
    """Turn one row of named values into (name, value) rows."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).alias(value_col)) for c in columns
    ])).alias("_s")).select("_s.*")


# Raw coded fields: (field, table, column, decoding to its cleansed label).
CODED_FIELDS = (
    ("marital_status", "crm_cust_info", "cst_material_status",
     lambda c: decode_codes(c, MARITAL_STATUS)),
    ("crm_gender", "crm_cust_info", "cst_gndr", lambda c: decode_codes(c, CRM_GENDER)),
    ("product_line", "crm_prd_info", "prd_line", lambda c: decode_codes(c, PRODUCT_LINE)),
    ("erp_gender", "erp_cust_az12", "gen", lambda c: decode_codes(c, ERP_GENDER)),
    ("country", "erp_loc_a101", "cntry", lambda c: standardize_values(c, COUNTRY_ALIASES)),
)


def code_value_mapping(raw: dict[str, DataFrame]) -> DataFrame:
    """Each raw coded value, the label the cleansing gives it, and the rows carrying it.

    Values are counted first and decoded after, so the decoding runs once per
    distinct value instead of once per row.
    """
    parts = []
    for field, table, column, decode in CODED_FIELDS:
        counts = raw[table].groupBy(F.col(column).alias("raw_value")) \
                           .agg(F.count(F.lit(1)).alias("source_rows"))
        parts.append(counts.select(F.lit(field).alias("field"), "raw_value",
                                   decode(F.col("raw_value")).alias("label"), "source_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CODE_VALUE_MAPPING_SQL = """
SELECT 'marital_status' AS field, cst_material_status AS raw_value,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS label,
       count(*) AS source_rows
FROM crm_cust_info GROUP BY 2
UNION ALL
SELECT 'crm_gender', cst_gndr,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END, count(*)
FROM crm_cust_info GROUP BY 2
UNION ALL
SELECT 'product_line', prd_line,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END, count(*)
FROM crm_prd_info GROUP BY 2
UNION ALL
SELECT 'erp_gender', gen,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END, count(*)
FROM erp_cust_az12 GROUP BY 2
UNION ALL
SELECT 'country', cntry,
       CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN trim(cntry, ' ') = '' OR cntry IS NULL THEN 'n/a' ELSE trim(cntry, ' ') END, count(*)
FROM erp_loc_a101 GROUP BY 2"""


def _profile_column(table: str, df: DataFrame, field: T.StructField) -> DataFrame:
    """One profile row of a column, from its distinct values and their counts."""
    c, n = F.col(field.name), F.col("_n")
    is_text = isinstance(field.dataType, T.StringType)

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("long")

    def length(bound) -> Column:
        return (bound(F.length(c)) if is_text else F.lit(None)).cast("int")

    return df.groupBy(c).agg(F.count(F.lit(1)).alias("_n")).agg(
        rows(F.lit(True)).alias("rows"), rows(c.isNull()).alias("nulls"),
        rows(F.trim(c) == "" if is_text else F.lit(False)).alias("blanks"),
        rows(c != F.trim(c) if is_text else F.lit(False)).alias("padded"),
        F.count(c).alias("distinct_values"),
        length(F.min).alias("min_length"), length(F.max).alias("max_length"),
    ).select(F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), "*")


def source_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blanks, padded text, exact distinct values and lengths of every raw column.

    Each column is scanned alone and grouped by value, so no row is multiplied.
    """
    return reduce(DataFrame.unionByName, [
        _profile_column(name, df, field) for name, df in raw.items() for field in df.schema])


def source_profile_sql() -> str:
    """DuckDB SQL profiling every raw column, built from the raw schemas."""
    parts = []
    for table, schema in BRONZE.items():
        for f in schema:
            c = f.name
            if isinstance(f.dataType, T.StringType):
                text = (f"count(*) FILTER (WHERE trim({c}, ' ') = '') AS blanks, "
                        f"count(*) FILTER (WHERE {c} <> trim({c}, ' ')) AS padded, "
                        f"count(DISTINCT {c}) AS distinct_values, "
                        f"CAST(min(length({c})) AS INTEGER) AS min_length, "
                        f"CAST(max(length({c})) AS INTEGER) AS max_length")
            else:
                text = ("CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded, "
                        f"count(DISTINCT {c}) AS distinct_values, "
                        "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length")
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, {text} FROM {table}")
    return "\nUNION ALL\n".join(parts)


SOURCE_PROFILE_SQL = source_profile_sql()


# Data-quality rules of raw sales lines: rule name -> condition on the raw row.
def sales_rules() -> dict[str, Column]:
    o, s, d = (parse_int_date(F.col(c)) for c in silver.SALES_DATE_COLUMNS)
    amount, qty, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return {
        "order_date_invalid": o.isNull(),
        "ship_date_invalid": s.isNull(),
        "due_date_invalid": d.isNull(),
        "ship_before_order": o.isNotNull() & s.isNotNull() & (s < o),
        "ship_after_due": s.isNotNull() & d.isNotNull() & (s > d),
        "amount_missing": amount.isNull() | (amount <= 0),
        "amount_mismatch": (amount > 0) & qty.isNotNull() & price.isNotNull()
                           & (amount != expected_amount(qty, price)),
        "price_missing": price.isNull() | (price <= 0),
        "quantity_not_positive": qty.isNull() | (qty <= 0),
    }


def sales_rule_violations(raw_sales: DataFrame) -> DataFrame:
    """Raw sales lines breaking each data-quality rule, in one pass; all nine rules listed."""
    rules = sales_rules()
    counts = raw_sales.agg(*[F.count(F.when(cond, 1)).alias(n) for n, cond in rules.items()])
    return _stack(counts, "rule", "rows", list(rules))


def orphan_sales_lines(sales: DataFrame, products: DataFrame,
                       customers: DataFrame) -> DataFrame:
    """Cleansed sales lines whose product number or customer id is unknown to the CRM.

    Both lookups join distinct key sets, so they flag lines without multiplying them.
    """
    known_products = products.select(compare_key(F.col("prd_key")).alias("_pk"),
                                     F.lit(True).alias("_p_known")).distinct()
    known_customers = customers.select(F.col("cst_id").alias("_cid"),
                                       F.lit(True).alias("_c_known")).distinct()
    flagged = (sales.join(known_products, compare_key(F.col("sls_prd_key")) == F.col("_pk"), "left")
                    .join(known_customers, F.col("sls_cust_id") == F.col("_cid"), "left"))
    cols = [c for c in sales.columns if c != "dwh_create_date"]
    return (flagged.select(*cols, F.col("_p_known").isNull().alias("unknown_product"),
                           F.col("_c_known").isNull().alias("unknown_customer"))
                   .where(F.col("unknown_product") | F.col("unknown_customer")))


ORPHAN_SALES_LINES_SQL = """
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, s.sls_ship_dt, s.sls_due_dt,
       s.sls_sales, s.sls_quantity, s.sls_price, p.k IS NULL AS unknown_product, c.k IS NULL AS unknown_customer
FROM clean_sales s
LEFT JOIN (SELECT DISTINCT upper(rtrim(prd_key, ' ')) AS k FROM clean_products) p
  ON upper(rtrim(s.sls_prd_key, ' ')) = p.k
LEFT JOIN (SELECT DISTINCT cst_id AS k FROM clean_customers) c ON s.sls_cust_id = c.k
WHERE p.k IS NULL OR c.k IS NULL"""


def duplicate_source_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Exact duplicate rows (NULL equal to NULL) in each raw table."""
    parts = []
    for name, df in raw.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count(F.when(F.col("n") > 1, 1)).alias("duplicated_rows"))
            .select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "duplicated_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("surplus_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_source_rows_sql() -> str:
    parts = []
    for table, schema in BRONZE.items():
        cols = ", ".join(f.name for f in schema)
        parts.append(
            f"SELECT '{table}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, "
            f"count(*) AS distinct_rows, count(*) FILTER (WHERE n > 1) AS duplicated_rows, "
            f"CAST(coalesce(sum(n), 0) AS BIGINT) - count(*) AS surplus_rows "
            f"FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY ALL) t")
    return "\nUNION ALL\n".join(parts)


DUPLICATE_SOURCE_ROWS_SQL = duplicate_source_rows_sql()


def conflicting_customer_attributes(demographics: DataFrame,
                                    locations: DataFrame) -> DataFrame:
    """Customer numbers whose ERP rows disagree on gender, birth date or country."""
    demo = demographics.groupBy(compare_key(F.col("cid")).alias("customer_number")).agg(
        F.count_distinct("gen").alias("gender"), F.count_distinct("bdate").alias("birth_date"))
    loc = locations.groupBy(compare_key(F.col("cid")).alias("customer_number")).agg(
        F.count_distinct("cntry").alias("country"))
    stacked = demo.select("customer_number", F.explode(F.array(
        F.struct(F.lit("gender").alias("attribute"), F.col("gender").alias("distinct_values")),
        F.struct(F.lit("birth_date").alias("attribute"),
                 F.col("birth_date").alias("distinct_values")))).alias("_a")) \
        .select("customer_number", "_a.*")
    countries = loc.select("customer_number", F.lit("country").alias("attribute"),
                           F.col("country").alias("distinct_values"))
    return stacked.unionByName(countries).where(F.col("distinct_values") > 1)


CONFLICTING_CUSTOMER_ATTRIBUTES_SQL = """
SELECT * FROM (
  SELECT upper(rtrim(cid, ' ')) AS customer_number, 'gender' AS attribute, count(DISTINCT gen) AS distinct_values
  FROM clean_demographics GROUP BY 1
  UNION ALL
  SELECT upper(rtrim(cid, ' ')), 'birth_date', count(DISTINCT bdate) FROM clean_demographics GROUP BY 1
  UNION ALL
  SELECT upper(rtrim(cid, ' ')), 'country', count(DISTINCT cntry) FROM clean_locations GROUP BY 1) t
WHERE distinct_values > 1"""


def product_version_check(raw_products: DataFrame) -> DataFrame:
    """Problems in the raw version history; all six checks listed."""
    p = raw_products
    line_ok = F.upper(F.trim(F.col("prd_line"))).isin(list(PRODUCT_LINE))
    row_checks = p.agg(
        F.count(F.when(F.col("prd_end_dt") < F.col("prd_start_dt"), 1)).alias("end_before_start"),
        F.count(F.when(F.col("prd_cost").isNull(), 1)).alias("missing_cost"),
        F.count(F.when(F.col("prd_cost") < 0, 1)).alias("negative_cost"),
        F.count(F.when(~F.coalesce(line_ok, F.lit(False)), 1)).alias("unknown_line"))
    shared = (p.groupBy("prd_key", "prd_start_dt").agg(F.count(F.lit(1)).alias("n"))
               .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                    .cast("long").alias("shared_start")))
    moved = (p.groupBy(F.substr(F.col("prd_key"), F.lit(7)).alias("number"))
              .agg(F.count_distinct(F.substring(F.col("prd_key"), 1, 5)).alias("prefixes"))
              .agg(F.count(F.when(F.col("prefixes") > 1, 1)).alias("moved_category")))
    return (_stack(row_checks, "check_name", "rows",
                   ["end_before_start", "missing_cost", "negative_cost", "unknown_line"])
            .unionByName(_stack(shared, "check_name", "rows", ["shared_start"]))
            .unionByName(_stack(moved, "check_name", "rows", ["moved_category"])))


PRODUCT_VERSION_CHECK_SQL = """
SELECT 'end_before_start' AS check_name, count(*) FILTER (WHERE prd_end_dt < prd_start_dt) AS rows FROM crm_prd_info
UNION ALL SELECT 'missing_cost', count(*) FILTER (WHERE prd_cost IS NULL) FROM crm_prd_info
UNION ALL SELECT 'negative_cost', count(*) FILTER (WHERE prd_cost < 0) FROM crm_prd_info
UNION ALL SELECT 'unknown_line', count(*) FILTER (WHERE coalesce(upper(trim(prd_line, ' ')) IN ('M', 'R', 'S', 'T'), false) = false)
          FROM crm_prd_info
UNION ALL SELECT 'shared_start', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
          FROM (SELECT prd_key, prd_start_dt, count(*) AS n FROM crm_prd_info GROUP BY 1, 2) t
UNION ALL SELECT 'moved_category', count(*) FILTER (WHERE prefixes > 1)
          FROM (SELECT substring(prd_key, 7) AS number, count(DISTINCT substring(prd_key, 1, 5)) AS prefixes
                FROM crm_prd_info GROUP BY 1) t"""


def unmatched_category_ids(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product category ids with no row in the category lookup, and the products they carry."""
    known = categories.select(compare_key(F.col("id")).alias("_ck")).distinct()
    unmatched = products.join(known, compare_key(F.col("cat_id")) == F.col("_ck"), "left_anti")
    return (unmatched.groupBy("cat_id")
                     .agg(F.count(F.lit(1)).alias("product_rows"),
                          F.count_distinct("prd_key").alias("product_numbers")))


UNMATCHED_CATEGORY_IDS_SQL = """
SELECT cat_id, count(*) AS product_rows, count(DISTINCT prd_key) AS product_numbers
FROM clean_products p
WHERE NOT EXISTS (SELECT 1 FROM clean_categories c WHERE upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
GROUP BY cat_id"""


def crm_erp_customer_reconciliation(customers: DataFrame, demographics: DataFrame,
                                    locations: DataFrame) -> DataFrame:
    """Normalized customer numbers and which of CRM, ERP demographics and ERP locations know them."""
    def flags(df, col, which):
        return df.select(compare_key(F.col(col)).alias("customer_number"),
                         *[F.lit(w == which).alias(w) for w in
                           ("in_crm", "in_demographics", "in_locations")])
    union = (flags(customers, "cst_key", "in_crm")
             .unionByName(flags(demographics, "cid", "in_demographics"))
             .unionByName(flags(locations, "cid", "in_locations"))
             .where(F.col("customer_number").isNotNull()))
    return union.groupBy("customer_number").agg(
        F.max("in_crm").alias("in_crm"), F.max("in_demographics").alias("in_demographics"),
        F.max("in_locations").alias("in_locations"))


CRM_ERP_CUSTOMER_RECONCILIATION_SQL = """
SELECT customer_number, bool_or(c) AS in_crm, bool_or(d) AS in_demographics, bool_or(l) AS in_locations
FROM (SELECT upper(rtrim(cst_key, ' ')) AS customer_number, true AS c, false AS d, false AS l FROM clean_customers
      UNION ALL SELECT upper(rtrim(cid, ' ')), false, true, false FROM clean_demographics
      UNION ALL SELECT upper(rtrim(cid, ' ')), false, false, true FROM clean_locations) t
WHERE customer_number IS NOT NULL GROUP BY customer_number"""


def overlength_text_values(raw: dict[str, DataFrame], width: int = 50) -> DataFrame:
    """Text values longer than ``width`` characters in any raw string column.

    Each table is scanned once: its text columns are paired with their names,
    filtered to the long values inside the row, and only those are exploded.
    """
    parts = []
    for name, df in raw.items():
        text = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
        if not text:
            continue
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                          for c in text])
        long_cells = F.filter(cells, lambda s: F.length(s["value"]) > width)
        exploded = df.select(F.explode(long_cells).alias("_c")).select("_c.*")
        parts.append(exploded.groupBy("column_name", "value")
                             .agg(F.count(F.lit(1)).alias("occurrences"))
                             .select(F.lit(name).alias("table_name"), "column_name", "value",
                                     F.length("value").alias("length"), "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overlength_text_values_sql(width: int = 50) -> str:
    parts = []
    for table, schema in BRONZE.items():
        for f in schema:
            if isinstance(f.dataType, T.StringType):
                parts.append(
                    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {f.name} AS value, "
                    f"CAST(length({f.name}) AS INTEGER) AS length, count(*) AS occurrences "
                    f"FROM {table} WHERE length({f.name}) > {width} GROUP BY {f.name}")
    return "\nUNION ALL\n".join(parts)


OVERLENGTH_TEXT_VALUES_SQL = overlength_text_values_sql()


def repair_impact_report(raw_sales: DataFrame) -> DataFrame:
    """Lines and money changed by each sales repair, from one pass over the raw lines.

    The cleansed values are a projection of the same row, so raw and cleansed
    values are compared without a join.
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    rows = raw_sales.select(
        s.alias("raw_amount"), repair_amount(s, q, p).alias("clean_amount"),
        p.alias("raw_price"), repair_price(s, q, p).alias("clean_price"),
        *[F.col(c).isNotNull().alias(f"{c}_raw") for c in silver.SALES_DATE_COLUMNS],
        *[parse_int_date(F.col(c)).isNull().alias(f"{c}_null") for c in silver.SALES_DATE_COLUMNS])
    amount_changed = ~F.col("raw_amount").eqNullSafe(F.col("clean_amount"))
    price_changed = ~F.col("raw_price").eqNullSafe(F.col("clean_price"))
    aggs = [
        F.count(F.when(amount_changed, 1)).alias("a_rows"),
        F.sum(F.when(amount_changed, F.col("raw_amount"))).alias("a_raw"),
        F.sum(F.when(amount_changed, F.col("clean_amount"))).alias("a_clean"),
        F.count(F.when(price_changed, 1)).alias("p_rows"),
        F.sum(F.when(price_changed, F.col("raw_price"))).alias("p_raw"),
        F.sum(F.when(price_changed, F.col("clean_price"))).alias("p_clean"),
        *[F.count(F.when(F.col(f"{c}_raw") & F.col(f"{c}_null"), 1)).alias(f"{c}_rows")
          for c in silver.SALES_DATE_COLUMNS]]
    one = rows.agg(*aggs)
    none = F.lit(None)

    def item(label, n, raw, clean):
        return F.struct(F.lit(label).alias("repair"), n.cast("long").alias("rows"),
                        raw.cast("long").alias("raw_total"), clean.cast("long").alias("clean_total"))

    items = [item("amount_replaced", F.col("a_rows"), F.col("a_raw"), F.col("a_clean")),
             item("price_replaced", F.col("p_rows"), F.col("p_raw"), F.col("p_clean"))]
    for c, label in zip(silver.SALES_DATE_COLUMNS,
                        ("order_date_nulled", "ship_date_nulled", "due_date_nulled")):
        items.append(item(label, F.col(f"{c}_rows"), none, none))
    return one.select(F.explode(F.array(*items)).alias("_r")).select("_r.*")


# Jobs over the raw tables under ``source_dir``.

def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {n: read_source(spark, source_dir, n) for n in BRONZE}


def code_value_mapping_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return code_value_mapping(_raw(spark, source_dir))


def source_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_profile(_raw(spark, source_dir))


def sales_rule_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_rule_violations(read_source(spark, source_dir, "crm_sales_details"))


def orphan_sales_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema(spark, source_dir)
    return orphan_sales_lines(star.clean_sales, star.silver("crm_prd_info"),
                              star.silver("crm_cust_info"))


def duplicate_source_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_source_rows(_raw(spark, source_dir))


def conflicting_customer_attributes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema(spark, source_dir)
    return conflicting_customer_attributes(star.silver("erp_cust_az12"),
                                           star.silver("erp_loc_a101"))


def product_version_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_version_check(read_source(spark, source_dir, "crm_prd_info"))


def unmatched_category_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema(spark, source_dir)
    return unmatched_category_ids(star.silver("crm_prd_info"), star.silver("erp_px_cat_g1v2"))


def crm_erp_customer_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema(spark, source_dir)
    return crm_erp_customer_reconciliation(star.silver("crm_cust_info"),
                                           star.silver("erp_cust_az12"),
                                           star.silver("erp_loc_a101"))


def overlength_text_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return overlength_text_values(_raw(spark, source_dir))


def repair_impact_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repair_impact_report(read_source(spark, source_dir, "crm_sales_details"))
