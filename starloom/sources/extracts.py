"""Parsing of raw CSV extract lines into typed rows, with a quarantine for bad lines.

Later extracts of the sales and customer tables arrive as files of raw lines
(``file_name``, ``line_no``, ``line``). A line is split at every comma (quotes are
ordinary text) and bound by position. Line 1 is the header; lines empty after
removing one trailing carriage return are skipped. A data line that repeats the
header, has the wrong number of fields, carries a non-integer in an integer
field or an impossible customer date is quarantined with the first failing
reason instead of being lost. All checks are built-in expressions evaluated row
by row, so parsing never groups a file into one task; only the one-row-per-file
header table is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.lookup import left_lookup
from starloom.sources.raw import read_extract_lines

SALES_PREFIX = "sales_details_"
CUSTOMER_PREFIX = "cust_info_"
RESEND_SUFFIX = "_resend.csv"

# Layout of each extract kind: (column, type) by position; types are the bronze ones.
SALES_LAYOUT = (
    ("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"),
    ("sls_order_dt", "int"), ("sls_ship_dt", "int"), ("sls_due_dt", "int"),
    ("sls_sales", "int"), ("sls_quantity", "int"), ("sls_price", "int"))
CUSTOMER_LAYOUT = (
    ("cst_id", "bigint"), ("cst_key", "string"), ("cst_firstname", "string"),
    ("cst_lastname", "string"), ("cst_material_status", "string"), ("cst_gndr", "string"),
    ("cst_create_date", "date"))


_INTEGER = r"^-?[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def extract_kind(file_name: Column) -> Column:
    """'sales' or 'customers' from the file name prefix; NULL for other files."""
    return (F.when(file_name.startswith(SALES_PREFIX), "sales")
             .when(file_name.startswith(CUSTOMER_PREFIX), "customers"))


def without_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def file_date(file_name: Column) -> Column:
    """The ``yyyyMMdd`` date embedded in an extract file name."""
    return F.try_to_date(F.regexp_extract(file_name, r"_([0-9]{8})_", 1), "yyyyMMdd")


def _field(i: int) -> Column:
    return F.nullif(F.get(F.col("_fields"), i), F.lit(""))


def _any_bad(layout, type_name: str, bad) -> Column:
    """Whether ``bad`` holds for a filled field of this type. One function over all of them keeps the
    code that Spark generates small enough to be compiled; it runs many times slower otherwise.
    """
    fields = F.array(*[F.get(F.col("_fields"), i) for i, (_, t) in enumerate(layout) if t == type_name])
    return F.exists(fields, lambda f: f.isNotNull() & (f != "") & bad(f))


def _fault(layout) -> Column:
    """First rule of ``layout`` that the fields of a line break; NULL when they meet all."""
    fault = F.when(F.size("_fields") != len(layout), "field_count")
    types = {t for _, t in layout}
    for name in ("int", "bigint"):
        if name in types:
            fault = fault.when(_any_bad(layout, name, lambda f, t=name: ~f.rlike(_INTEGER) | f.try_cast(t).isNull()), "bad_integer")
    if "date" in types:
        fault = fault.when(_any_bad(layout, "date", lambda f: ~f.rlike(_ISO_DATE) | F.try_to_date(f, "yyyy-MM-dd").isNull()), "bad_date")
    return fault


def _typed(layout) -> list[Column]:
    out = []
    for i, (name, t) in enumerate(layout):
        f = _field(i)
        if t == "string":
            out.append(f.alias(name))
        elif t == "date":
            out.append(F.try_to_date(f, "yyyy-MM-dd").alias(name))
        else:
            out.append(f.try_cast(t).alias(name))
    return out


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every extract line with its kind, whether it is a data line, and its quarantine reason.

    Columns: file_name, line_no, line, kind, crlf, is_data, reason, then the typed
    sales columns and the typed customer columns (NULL where they do not apply).
    """
    headers = (lines.where(F.col("line_no") == 1)
                    .select(F.col("file_name").alias("_hf"),
                            without_trailing_cr(F.col("line")).alias("_header"))
                    .dropDuplicates(["_hf"]))
    base = lines.select("file_name", "line_no", "line",
                        extract_kind(F.col("file_name")).alias("kind"),
                        without_trailing_cr(F.col("line")).alias("_text"))
    joined = left_lookup(base, headers, F.col("file_name") == F.col("_hf"))
    is_data = (F.col("line_no") != 1) & (F.col("_text") != "")
    with_fields = joined.select(
        "file_name", "line_no", "line", "kind", F.col("line").endswith("\r").alias("crlf"),
        is_data.alias("is_data"), "_text", "_header",
        # Exploding one array splits each line once. A plain column would be split again wherever a
        # later filter or cleansing rule refers to one of its fields.
        F.explode(F.array(F.split(F.col("_text"), ",", -1))).alias("_fields"))
    reason = (F.when(~F.col("is_data") | F.col("kind").isNull(), F.lit(None))
               .when(F.col("_text") == F.col("_header"), "header")
               .when(F.col("kind") == "sales", _fault(SALES_LAYOUT))
               .otherwise(_fault(CUSTOMER_LAYOUT)))
    return with_fields.select(
        "file_name", "line_no", "line", "kind", "crlf", "is_data", reason.alias("reason"),
        *_typed(SALES_LAYOUT), *_typed(CUSTOMER_LAYOUT))


def _well_formed(classified: DataFrame, kind: str) -> DataFrame:
    return classified.where((F.col("kind") == kind) & F.col("is_data") & F.col("reason").isNull())


def ingest_sales_csv(lines: DataFrame) -> DataFrame:
    """Typed sales-detail rows of the well-formed data lines of sales extract files."""
    return _well_formed(classify_lines(lines), "sales").select(
        "file_name", "line_no", *[n for n, _ in SALES_LAYOUT])


def ingest_customer_csv(lines: DataFrame) -> DataFrame:
    """Typed CRM customer rows of the well-formed data lines of customer extract files."""
    return _well_formed(classify_lines(lines), "customers").select(
        "file_name", "line_no", *[n for n, _ in CUSTOMER_LAYOUT])


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Every malformed data line of sales and customer files, unchanged, with its reason."""
    c = classify_lines(lines)
    return c.where(F.col("kind").isNotNull() & F.col("is_data") & F.col("reason").isNotNull()) \
            .select("file_name", "line_no", "line", "reason")


# A field of a quoted CSV line with the comma after it, starting where the last one ended. A
# field that starts with a quote runs to its closing quote; doubled quotes belong to the value.
_QUOTED_FIELD = r'\G *+(?:"[^"]*+(?:""[^"]*+)*+" *+|[^",][^,]*+|),'


def quoted_fields(line: Column) -> Column:
    """The values of a CSV line with quoted fields, without outer spaces; NULL if it is not one.

    An empty value is NULL.
    """
    closed = F.concat(line, F.lit(","))
    pieces = F.regexp_extract_all(closed, F.lit(_QUOTED_FIELD), F.lit(0))

    def value(piece: Column) -> Column:
        text = F.trim(piece.substr(F.lit(1), F.length(piece) - 1))
        inner = F.replace(text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(text.startswith('"'), inner).otherwise(text), F.lit(""))

    return F.when(F.array_join(pieces, "") == closed, F.transform(pieces, value))


def replay_quarantined_lines(lines: DataFrame) -> DataFrame:
    """Read the quarantined lines again as quoted CSV; repeated headers are left out.

    Returns each line with its reason, whether it now meets the rules of its file, its values
    (NULL if it doesn't) and the typed columns of both kinds.
    """
    taken = quarantine_malformed_lines(lines).where(F.col("reason") != "header").select(
        "*", extract_kind(F.col("file_name")).alias("kind"),
        quoted_fields(without_trailing_cr(F.col("line"))).alias("_fields"))
    fault = F.when(F.col("kind") == "sales", _fault(SALES_LAYOUT)).otherwise(_fault(CUSTOMER_LAYOUT))
    recovered = F.col("_fields").isNotNull() & fault.isNull()
    return taken.select("file_name", "line_no", "line", "reason", "kind", recovered.alias("recovered"),
                        F.when(recovered, F.col("_fields")).alias("fields"),
                        *_typed(SALES_LAYOUT), *_typed(CUSTOMER_LAYOUT))


def extract_file_audit(lines: DataFrame) -> DataFrame:
    """One row per received file: kind, line counts, loaded and rejected lines, CRLF, resend."""
    c = classify_lines(lines)
    per_file = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_data"), 1)).alias("data_lines"),
        F.count(F.when(F.col("is_data") & F.col("kind").isNotNull() & F.col("reason").isNull(), 1))
         .alias("loaded"),
        F.max(F.col("crlf")).alias("crlf"))
    names = per_file.select(F.col("file_name").alias("_other"))
    base_name = F.concat(
        F.substr(F.col("file_name"), F.lit(1), F.length("file_name") - len(RESEND_SUFFIX)),
        F.lit(".csv"))
    resend = per_file.select(
        "*", F.when(F.col("file_name").endswith(RESEND_SUFFIX), base_name).alias("_base"))
    resend = left_lookup(resend, names, F.col("_base") == F.col("_other"))
    return resend.select(
        "file_name", extract_kind(F.col("file_name")).alias("source"), "lines", "data_lines",
        "loaded", (F.col("data_lines") - F.col("loaded")).alias("rejected"), "crlf",
        file_date(F.col("file_name")).alias("file_date"),
        F.col("_other").alias("resend_of"))


def cleansed_extract_sales(lines: DataFrame) -> DataFrame:
    """Well-formed sales extract lines cleansed by the sales rules, keyed by file and line.

    Dates are parsed leniently and amount and price repaired from the raw values of
    the same line; every well-formed line of every file is kept, resends included.
    """
    from starloom.plans.silver import cleanse_sales_columns
    parsed = ingest_sales_csv(lines)
    return cleanse_sales_columns(parsed, keep=("file_name", "line_no"))


def late_extract_lines(parsed_sales: DataFrame, max_delay_days: int = 30) -> DataFrame:
    """Sales lines whose file arrived more than ``max_delay_days`` after their order date.

    ``parsed_sales`` holds cleansed extract sales rows (file_name, line_no, sls_ord_num,
    sls_order_dt, ...).
    """
    rows = parsed_sales.where(F.col("sls_order_dt").isNotNull()).select(
        "file_name", "line_no", "sls_ord_num", F.col("sls_order_dt").alias("order_date"),
        file_date(F.col("file_name")).alias("file_date"))
    late = rows.select("*", F.datediff("file_date", "order_date").alias("days_late"))
    return late.where(F.col("days_late") > max_delay_days)


EXTRACT_TABLES = {"sales": "extract_sales_lines", "customers": "extract_customer_lines"}
QUARANTINE_TABLE = "quarantine_lines"


def store_extract_lines(wh, lines: DataFrame, kind: str) -> DataFrame:
    """Write the typed rows of one extract kind and the quarantine beside the bronze tables.

    Both tables are replaced through the versioned store (the content follows from
    the lines, so a rerun writes the same rows); one load-audit row is appended per
    table. Returns the stored typed rows.
    """
    from starloom.sources.warehouse import TableLoad, new_run_id
    parse = ingest_sales_csv if kind == "sales" else ingest_customer_csv
    run_id, audit = new_run_id(), []
    try:
        with TableLoad(run_id, "bronze", EXTRACT_TABLES[kind], audit) as load:
            load.rows = wh.replace("bronze", EXTRACT_TABLES[kind], parse(lines), run_id)
        with TableLoad(run_id, "bronze", QUARANTINE_TABLE, audit) as load:
            load.rows = wh.replace("bronze", QUARANTINE_TABLE,
                                   quarantine_malformed_lines(lines), run_id)
    finally:
        wh.append_audit(audit)
    return wh.read("bronze", EXTRACT_TABLES[kind])


REPLAY_TABLE = "replayed_lines"


def recover_quarantined_lines(wh, lines: DataFrame) -> DataFrame:
    """Add quarantined lines that are sound quoted CSV to the typed rows of their kind.

    The typed rows, the lines left in quarantine and the outcome of each line replace their
    tables together, so a line is either typed or in quarantine, however often this runs.
    Returns file_name, line_no, reason, recovered and fields of every line taken.
    """
    from starloom.sources.warehouse import new_run_id, publish_together

    def typed(kind, well_formed):
        return lambda written: well_formed.unionByName(
            written(REPLAY_TABLE).where((F.col("kind") == kind) & F.col("recovered")).select(well_formed.columns))

    def still_bad(written):
        recovered = written(REPLAY_TABLE).where("recovered").select("file_name", "line_no")
        return quarantine_malformed_lines(lines).join(recovered, ["file_name", "line_no"], "left_anti")

    audit: list[tuple] = []
    try:
        publish_together(wh, "bronze", {
            REPLAY_TABLE: lambda written: replay_quarantined_lines(lines),
            EXTRACT_TABLES["sales"]: typed("sales", ingest_sales_csv(lines)),
            EXTRACT_TABLES["customers"]: typed("customers", ingest_customer_csv(lines)),
            QUARANTINE_TABLE: still_bad,
        }, new_run_id(), audit)
    finally:
        wh.append_audit(audit)
    return wh.read("bronze", REPLAY_TABLE).select("file_name", "line_no", "reason", "recovered", "fields")


def _store(spark: SparkSession, source_dir: str, warehouse: str | None):
    from starloom.plans.refresh import warehouse_for
    return warehouse_for(spark, source_dir, warehouse)


def ingest_sales_csv_job(spark: SparkSession, source_dir: str,
                         warehouse: str | None = None) -> DataFrame:
    """Parse the sales extract files into typed bronze rows; malformed lines to quarantine."""
    return store_extract_lines(_store(spark, source_dir, warehouse),
                               read_extract_lines(spark, source_dir), "sales")


def ingest_customer_csv_job(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """Parse the customer extract files into typed bronze rows; malformed lines to quarantine."""
    return store_extract_lines(_store(spark, source_dir, warehouse),
                               read_extract_lines(spark, source_dir), "customers")


def quarantine_malformed_lines_job(spark: SparkSession, source_dir: str,
                                   warehouse: str | None = None) -> DataFrame:
    """List malformed extract lines with reasons and keep them beside the bronze tables."""
    wh = _store(spark, source_dir, warehouse)
    from starloom.sources.warehouse import TableLoad, new_run_id
    run_id, audit = new_run_id(), []
    try:
        with TableLoad(run_id, "bronze", QUARANTINE_TABLE, audit) as load:
            load.rows = wh.replace("bronze", QUARANTINE_TABLE,
                                   quarantine_malformed_lines(read_extract_lines(spark, source_dir)),
                                   run_id)
    finally:
        wh.append_audit(audit)
    return wh.read("bronze", QUARANTINE_TABLE)


def recover_quarantined_lines_job(spark: SparkSession, source_dir: str,
                                  warehouse: str | None = None) -> DataFrame:
    return recover_quarantined_lines(_store(spark, source_dir, warehouse),
                                     read_extract_lines(spark, source_dir))


def extract_file_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract_file_audit(read_extract_lines(spark, source_dir))


# The same parsing rules in DuckDB SQL over ``extract_lines``, as common table
# expressions: ``lines_classified`` carries kind, data-line flag and reason.
EXTRACT_LINES_SQL = r"""
lines_base AS (
  SELECT file_name, line_no, line,
         CASE WHEN starts_with(file_name, 'sales_details_') THEN 'sales'
              WHEN starts_with(file_name, 'cust_info_') THEN 'customers' END AS kind,
         CASE WHEN ends_with(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END AS txt
  FROM extract_lines),
headers AS (SELECT DISTINCT file_name, txt AS header FROM lines_base WHERE line_no = 1),
lines_split AS (
  SELECT b.*, h.header, string_split(b.txt, ',') AS f, line_no <> 1 AND txt <> '' AS is_data,
         ends_with(b.line, chr(13)) AS crlf
  FROM lines_base b LEFT JOIN headers h USING (file_name)),
lines_fields AS (
  SELECT *, [nullif(x, '') FOR x IN f] AS g FROM lines_split),
lines_classified AS (
  SELECT *,
    CASE WHEN NOT is_data OR kind IS NULL THEN NULL
         WHEN txt = header THEN 'header'
         WHEN kind = 'sales' AND len(f) <> 9 THEN 'field_count'
         WHEN kind = 'customers' AND len(f) <> 7 THEN 'field_count'
         WHEN kind = 'sales' AND (
              (g[3] IS NOT NULL AND (NOT regexp_full_match(g[3], '-?[0-9]+') OR TRY_CAST(g[3] AS BIGINT) IS NULL))
           OR (g[4] IS NOT NULL AND (NOT regexp_full_match(g[4], '-?[0-9]+') OR TRY_CAST(g[4] AS INTEGER) IS NULL))
           OR (g[5] IS NOT NULL AND (NOT regexp_full_match(g[5], '-?[0-9]+') OR TRY_CAST(g[5] AS INTEGER) IS NULL))
           OR (g[6] IS NOT NULL AND (NOT regexp_full_match(g[6], '-?[0-9]+') OR TRY_CAST(g[6] AS INTEGER) IS NULL))
           OR (g[7] IS NOT NULL AND (NOT regexp_full_match(g[7], '-?[0-9]+') OR TRY_CAST(g[7] AS INTEGER) IS NULL))
           OR (g[8] IS NOT NULL AND (NOT regexp_full_match(g[8], '-?[0-9]+') OR TRY_CAST(g[8] AS INTEGER) IS NULL))
           OR (g[9] IS NOT NULL AND (NOT regexp_full_match(g[9], '-?[0-9]+') OR TRY_CAST(g[9] AS INTEGER) IS NULL)))
           THEN 'bad_integer'
         WHEN kind = 'customers' AND g[1] IS NOT NULL
              AND (NOT regexp_full_match(g[1], '-?[0-9]+') OR TRY_CAST(g[1] AS BIGINT) IS NULL) THEN 'bad_integer'
         WHEN kind = 'customers' AND g[7] IS NOT NULL
              AND (NOT regexp_full_match(g[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR try_strptime(g[7], '%Y-%m-%d') IS NULL) THEN 'bad_date'
    END AS reason
  FROM lines_fields),
extract_sales AS (
  SELECT file_name, line_no, g[1] AS sls_ord_num, g[2] AS sls_prd_key, CAST(g[3] AS BIGINT) AS sls_cust_id,
         CAST(g[4] AS INTEGER) AS sls_order_dt, CAST(g[5] AS INTEGER) AS sls_ship_dt,
         CAST(g[6] AS INTEGER) AS sls_due_dt, CAST(g[7] AS INTEGER) AS sls_sales,
         CAST(g[8] AS INTEGER) AS sls_quantity, CAST(g[9] AS INTEGER) AS sls_price
  FROM lines_classified WHERE kind = 'sales' AND is_data AND reason IS NULL),
extract_customers AS (
  SELECT file_name, line_no, CAST(g[1] AS BIGINT) AS cst_id, g[2] AS cst_key, g[3] AS cst_firstname,
         g[4] AS cst_lastname, g[5] AS cst_material_status, g[6] AS cst_gndr,
         CAST(strptime(g[7], '%Y-%m-%d') AS DATE) AS cst_create_date
  FROM lines_classified WHERE kind = 'customers' AND is_data AND reason IS NULL)"""

INGEST_SALES_CSV_SQL = f"WITH {EXTRACT_LINES_SQL}\nSELECT * FROM extract_sales"
INGEST_CUSTOMER_CSV_SQL = f"WITH {EXTRACT_LINES_SQL}\nSELECT * FROM extract_customers"
QUARANTINE_MALFORMED_LINES_SQL = f"""WITH {EXTRACT_LINES_SQL}
SELECT file_name, line_no, line, reason FROM lines_classified
WHERE kind IS NOT NULL AND is_data AND reason IS NOT NULL"""
EXTRACT_FILE_AUDIT_SQL = f"""WITH {EXTRACT_LINES_SQL},
per_file AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE is_data) AS data_lines,
         count(*) FILTER (WHERE is_data AND kind IS NOT NULL AND reason IS NULL) AS loaded,
         bool_or(crlf) AS crlf
  FROM lines_classified GROUP BY file_name)
SELECT p.file_name,
       CASE WHEN starts_with(p.file_name, 'sales_details_') THEN 'sales'
            WHEN starts_with(p.file_name, 'cust_info_') THEN 'customers' END AS source,
       p.lines, p.data_lines, p.loaded, p.data_lines - p.loaded AS rejected, p.crlf,
       CAST(try_strptime(regexp_extract(p.file_name, '_([0-9]{{8}})_', 1), '%Y%m%d') AS DATE) AS file_date,
       o.file_name AS resend_of
FROM per_file p
LEFT JOIN per_file o ON ends_with(p.file_name, '_resend.csv')
     AND o.file_name = substring(p.file_name, 1, length(p.file_name) - 11) || '.csv'"""
