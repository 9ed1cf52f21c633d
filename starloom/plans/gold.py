"""The published star schema: customer and product dimensions and the sales fact.

Two modes exist. The *all-versions* mode reproduces the source warehouse: the
product dimension keeps every version and the fact joins on product number
alone, so a sale of a product with three versions appears three times, and a
customer with two locations doubles it again. The *current* mode keeps one open
version per product and one key per customer, so every cleansed sales line
appears exactly once and revenue totals are not inflated. Revenue reports use
the current mode.

Text keys are compared upper-cased with trailing spaces ignored, the way the
source systems compare them; the published columns keep the original text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import compare_key, prefer_source
from starloom.operators.dedup import latest_per_key
from starloom.operators.keys import surrogate_keys
from starloom.operators.lookup import left_lookup
from starloom.session import checkpoint_dir
from starloom.sources.raw import read_source

DIM_CUSTOMER_COLUMNS = ("customer_key", "customer_id", "customer_number", "first_name",
                        "last_name", "country", "martial_status", "gender", "birth_date",
                        "create_date")
DIM_PRODUCT_COLUMNS = ("product_key", "product_id", "product_number", "product_name",
                       "category_id", "category", "subcategory", "maintenance", "cost",
                       "product_line", "start_date")
FACT_COLUMNS = ("order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "sls_price")


def customer_rows(ci: DataFrame, ca: DataFrame, la: DataFrame) -> DataFrame:
    """CRM customers enriched with ERP birth date, gender and country, before numbering.

    Every match on either ERP side is kept, so conflicting ERP rows multiply customers.
    Both joins use the same normalized key, so the customer side is shuffled once.
    """
    ci = ci.select("*", compare_key(F.col("cst_key")).alias("_ck"))
    ca = ca.select(compare_key(F.col("cid")).alias("_ca_ck"), "bdate", "gen")
    la = la.select(compare_key(F.col("cid")).alias("_la_ck"), "cntry")
    joined = ci.join(ca, F.col("_ck") == F.col("_ca_ck"), "left") \
               .join(la, F.col("_ck") == F.col("_la_ck"), "left")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_material_status").alias("martial_status"),
        prefer_source(F.col("cst_gndr"), F.col("gen")).alias("gender"),
        F.col("bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"))


def customer_order() -> list[Column]:
    """The order of the customer dimension; columns after the fourth only settle ties."""
    return [F.col(c).asc_nulls_first() for c in
            ("customer_id", "country", "birth_date", "gender", "customer_number",
             "first_name", "last_name", "martial_status", "create_date")]


def current_customer_rows(ci: DataFrame, ca: DataFrame, la: DataFrame) -> DataFrame:
    """One enriched row per customer id: its first one in the order of the dimension."""
    return latest_per_key(customer_rows(ci, ca, la), ["customer_id"], customer_order())


def dim_customer(ci: DataFrame, ca: DataFrame, la: DataFrame,
                 num_partitions: int | None = None) -> DataFrame:
    """Customer dimension numbered by customer_id, country, birth_date, gender (NULLs first)."""
    keyed = surrogate_keys(customer_rows(ci, ca, la), customer_order(), "customer_key", num_partitions)
    return keyed.select(*DIM_CUSTOMER_COLUMNS)


def customer_key_per_id(dim: DataFrame, *attributes: str) -> DataFrame:
    """One key per customer id, the smallest customer_key of its dimension rows, with attributes of that row."""
    return dim.groupBy("customer_id").agg(F.min("customer_key").alias("customer_key"),
                                          *[F.min_by(a, "customer_key").alias(a) for a in attributes])


def _product_columns(joined: DataFrame) -> DataFrame:
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))


def product_rows(pn: DataFrame, pc: DataFrame) -> DataFrame:
    """Every product version with its category attributes, before numbering."""
    cats = pc.select(compare_key(F.col("id")).alias("_cat_ck"), "cat", "subcat", "maintenance")
    joined = left_lookup(pn, cats, compare_key(F.col("cat_id")) == F.col("_cat_ck"))
    return _product_columns(joined)


def dim_products(pn: DataFrame, pc: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Product dimension with every version, numbered by start date and product number."""
    order = [F.col(c).asc_nulls_first() for c in
             ("start_date", "product_number", "product_id", "category", "subcategory",
              "maintenance", "product_name", "category_id", "cost", "product_line")]
    keyed = surrogate_keys(product_rows(pn, pc), order, "product_key", num_partitions)
    return keyed.select(*DIM_PRODUCT_COLUMNS)


def one_category_per_id(pc: DataFrame) -> DataFrame:
    """One category row per normalized id: the smallest (cat, subcat, maintenance), NULLs last."""
    keyed = pc.select(compare_key(F.col("id")).alias("_cat_ck"), "cat", "subcat", "maintenance")
    order = [F.col(c).asc_nulls_last() for c in ("cat", "subcat", "maintenance")]
    return latest_per_key(keyed, ["_cat_ck"], order)


def current_product_rows(pn: DataFrame, pc: DataFrame) -> DataFrame:
    """One open version per product number (latest start, then largest id), with category.

    Carries the normalized product number as ``_pk`` for joining sales to it.
    """
    open_versions = pn.where(F.col("prd_end_dt").isNull()) \
                      .select("*", compare_key(F.col("prd_key")).alias("_pk"))
    latest = latest_per_key(open_versions, ["_pk"],
                            [F.col("prd_start_dt").desc_nulls_last(),
                             F.col("prd_id").desc_nulls_last()])
    joined = left_lookup(latest, one_category_per_id(pc),
                         compare_key(F.col("cat_id")) == F.col("_cat_ck"))
    return _product_columns(joined).select("*", compare_key(F.col("product_number")).alias("_pk"))


def dim_products_current(pn: DataFrame, pc: DataFrame,
                         num_partitions: int | None = None, keep_join_key: bool = False
                         ) -> DataFrame:
    """Product dimension with exactly one row per product number, numbered 1..N."""
    order = [F.col(c).asc_nulls_first() for c in ("start_date", "product_number", "product_id")]
    keyed = surrogate_keys(current_product_rows(pn, pc), order, "product_key", num_partitions)
    return keyed.select(*DIM_PRODUCT_COLUMNS, *(["_pk"] if keep_join_key else []))


def fact_columns(joined: DataFrame, *attributes: str) -> DataFrame:
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price"), *attributes)


def with_dimension_keys(sd: DataFrame, products: DataFrame, customers: DataFrame, one_product: bool = False,
                        of_product: Sequence[str] = (), of_customer: Sequence[str] = ()) -> DataFrame:
    """Cleansed sales lines with the keys of every product and customer row that they match.

    ``of_product`` and ``of_customer`` name attributes to bring along, which spares a second lookup.
    ``one_product`` tells that product numbers don't repeat. Grouping by them lets Spark know it too,
    so that reports without product columns don't look products up.
    """
    pr = products.select(compare_key(F.col("product_number")).alias("_pk"), "product_key", *of_product)
    if one_product:
        pr = pr.groupBy("_pk").agg(*[F.min(c).alias(c) for c in ("product_key", *of_product)])
    cu = customers.select(F.col("customer_id").alias("_cid"), "customer_key", *of_customer)
    joined = left_lookup(sd, pr, compare_key(F.col("sls_prd_key")) == F.col("_pk"))
    joined = left_lookup(joined, cu, F.col("sls_cust_id") == F.col("_cid"))
    return joined.drop("_pk", "_cid")


def fact_sales(sd: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales fact in all-versions mode: every product and customer match multiplies a line."""
    return fact_columns(with_dimension_keys(sd, products, customers))


def fact_sales_current(sd: DataFrame, products_current: DataFrame, customers: DataFrame,
                       of_product: Sequence[str] = (), of_customer: Sequence[str] = ()) -> DataFrame:
    """Sales fact in current mode: exactly one row per cleansed sales line.

    ``products_current`` must hold one row per normalized product number, and the
    customer key is the smallest key of the customer's dimension rows, so neither
    lookup multiplies lines. Attributes named by ``of_product`` and ``of_customer`` follow.
    """
    keyed = with_dimension_keys(sd, products_current, customer_key_per_id(customers, *of_customer), True,
                                of_product, of_customer)
    return fact_columns(keyed, *of_product, *of_customer)


def sales_by_source_keys(sd: DataFrame) -> DataFrame:
    """Cleansed sales lines in the fact's columns, keyed by product number and customer id.

    They met no dimension yet. Reports sum them first and look only the sums up.
    """
    return fact_columns(sd.select("*", compare_key(F.col("sls_prd_key")).alias("product_key"),
                                  F.col("sls_cust_id").alias("customer_key")))


def yearly_lines(sd: DataFrame, key: str = "sls_cust_id") -> DataFrame:
    """Cleansed sales lines with one line per order year and ``key``, dated to the first day of the year.

    Amount and quantity are summed; all other columns are NULL. Fewer rows then meet the dimensions.
    """
    sums = sd.groupBy(F.trunc("sls_order_dt", "year").alias("sls_order_dt"), key).agg(
        F.sum("sls_sales").alias("sls_sales"), F.sum("sls_quantity").alias("sls_quantity"))
    return sums.select(*[F.col(f.name) if f.name in sums.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in sd.schema])


class StarSchema:
    """Lazily built silver inputs and gold tables over one set of raw sources.

    Each piece is built once per instance, so reports that share the fact and the
    dimensions number the surrogate keys only once.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of=None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = silver.resolve_as_of(as_of)
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        return self._get(f"raw:{name}", lambda: read_source(self.spark, self.source_dir, name))

    def silver(self, name: str) -> DataFrame:
        return self._get(f"silver:{name}",
                         lambda: silver.SILVER_STEPS[name](self.raw(name), self.as_of))

    @property
    def clean_sales(self) -> DataFrame:
        return self.silver("crm_sales_details")

    @property
    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer", lambda: dim_customer(
            self.silver("crm_cust_info"), self.silver("erp_cust_az12"),
            self.silver("erp_loc_a101")))

    @property
    def dim_products(self) -> DataFrame:
        return self._get("dim_products", lambda: dim_products(
            self.silver("crm_prd_info"), self.silver("erp_px_cat_g1v2")))

    @property
    def current_products(self) -> DataFrame:
        """Current product rows without keys, for reports that need only attributes."""
        return self._get("current_products", lambda: current_product_rows(
            self.silver("crm_prd_info"), self.silver("erp_px_cat_g1v2")))

    @property
    def dim_products_current(self) -> DataFrame:
        return self._get("dim_products_current", lambda: dim_products_current(
            self.silver("crm_prd_info"), self.silver("erp_px_cat_g1v2")))

    # Reports that return no surrogate key take the current-mode star schema with the product
    # number and the customer id as keys. That spares the numbering of both dimensions.

    @property
    def products_by_number(self) -> DataFrame:
        checkpoint_dir(self.spark)
        return self._get("products_by_number", lambda: self.current_products.withColumn(
            "product_key", F.col("_pk")).drop("_pk").checkpoint())

    @property
    def customers_by_id(self) -> DataFrame:
        checkpoint_dir(self.spark)
        return self._get("customers_by_id", lambda: current_customer_rows(
            self.silver("crm_cust_info"), self.silver("erp_cust_az12"), self.silver("erp_loc_a101"),
        ).withColumn("customer_key", F.col("customer_id")).checkpoint())

    @property
    def sales_by_number_and_id(self) -> DataFrame:
        self._prefetch("products_by_number", "customers_by_id")
        return self._get("sales_by_number_and_id", lambda: fact_sales_current(
            self.clean_sales, self.products_by_number, self.customers_by_id))

    def _prefetch(self, *names: str) -> None:
        """Build several dimensions at once; each numbering runs its own Spark jobs."""
        missing = [n for n in names if n not in self._cache]
        if len(missing) > 1:
            from concurrent.futures import ThreadPoolExecutor
            with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                list(pool.map(lambda n: getattr(self, n), missing))

    @property
    def fact_sales(self) -> DataFrame:
        self._prefetch("dim_products", "dim_customer")
        return self._get("fact_sales", lambda: fact_sales(
            self.clean_sales, self.dim_products, self.dim_customer))

    @property
    def fact_sales_current(self) -> DataFrame:
        self._prefetch("dim_products_current", "dim_customer")
        return self._get("fact_sales_current", lambda: fact_sales_current(
            self.clean_sales, self.dim_products_current, self.dim_customer))


def dim_customer_current(customers: DataFrame) -> DataFrame:
    """The customer dimension with one row per customer id, the one with the smallest key."""
    return customers.join(customer_key_per_id(customers), ["customer_id", "customer_key"], "left_semi") \
        .select(customers.columns)


def dim_customer_current_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_customer_current(StarSchema(spark, source_dir).dim_customer)


def dim_products_current_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return StarSchema(spark, source_dir).dim_products_current


def fact_sales_current_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return StarSchema(spark, source_dir).fact_sales_current
