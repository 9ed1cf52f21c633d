"""Schemas of the raw sources, the silver tables and the gold star schema.

Every column is nullable: the source systems declare no keys and no NOT NULL
constraints, and the cleansing keeps the NULLs it is not asked to repair.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw (bronze) tables as the source systems deliver them.
BRONZE = {
    "crm_cust_info": _struct(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_material_status", _S), ("cst_gndr", _S), ("cst_create_date", _D)),
    "crm_prd_info": _struct(
        ("prd_id", _L), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I), ("prd_line", _S),
        ("prd_start_dt", _TS), ("prd_end_dt", _TS)),
    "crm_sales_details": _struct(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L), ("sls_order_dt", _I),
        ("sls_ship_dt", _I), ("sls_due_dt", _I), ("sls_sales", _I), ("sls_quantity", _I),
        ("sls_price", _I)),
    "erp_cust_az12": _struct(("cid", _S), ("bdate", _D), ("gen", _S)),
    "erp_loc_a101": _struct(("cid", _S), ("cntry", _S)),
    "erp_px_cat_g1v2": _struct(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S)),
}

# Raw lines of later CSV extract files.
EXTRACT_LINES = _struct(("file_name", _S), ("line_no", _L), ("line", _S))

SOURCE_TABLES = tuple(BRONZE)

LOAD_STAMP = ("dwh_create_date", _TS)

# Cleansed (silver) tables; each ends with the load time stamp.
SILVER = {
    "crm_cust_info": _struct(*[(f.name, f.dataType) for f in BRONZE["crm_cust_info"]], LOAD_STAMP),
    "crm_prd_info": _struct(
        ("prd_id", _L), ("cat_id", _S), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I),
        ("prd_line", _S), ("prd_start_dt", _D), ("prd_end_dt", _D), LOAD_STAMP),
    "crm_sales_details": _struct(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L), ("sls_order_dt", _D),
        ("sls_ship_dt", _D), ("sls_due_dt", _D), ("sls_sales", _I), ("sls_quantity", _I),
        ("sls_price", _I), LOAD_STAMP),
    "erp_cust_az12": _struct(("cid", _S), ("bdate", _D), ("gen", _S), LOAD_STAMP),
    "erp_loc_a101": _struct(("cid", _S), ("cntry", _S), LOAD_STAMP),
    "erp_px_cat_g1v2": _struct(
        ("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S), LOAD_STAMP),
}

# Published (gold) star schema.
GOLD = {
    "dim_customer": _struct(
        ("customer_key", _L), ("customer_id", _L), ("customer_number", _S), ("first_name", _S),
        ("last_name", _S), ("country", _S), ("martial_status", _S), ("gender", _S),
        ("birth_date", _D), ("create_date", _D)),
    "dim_products": _struct(
        ("product_key", _L), ("product_id", _L), ("product_number", _S), ("product_name", _S),
        ("category_id", _S), ("category", _S), ("subcategory", _S), ("maintenance", _S),
        ("cost", _I), ("product_line", _S), ("start_date", _D)),
    "fact_sales": _struct(
        ("order_number", _S), ("product_key", _L), ("customer_key", _L), ("order_date", _D),
        ("shipping_date", _D), ("due_date", _D), ("sales_amount", _I), ("quantity", _I),
        ("sls_price", _I)),
}
