"""Column-level building blocks of the cleansing rules."""

from starloom.functions.codes import (
    COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS, MISSING, PRODUCT_LINE,
    decode_codes, prefer_source, standardize_values,
)
from starloom.functions.dates import (
    calendar_months, completed_years, int_date_text, invalid_int_date, month_start,
    null_future_dates, parse_int_date, timestamp_to_date,
)
from starloom.functions.repair import (
    expected_amount, fill_missing, repair_amount, repair_price,
)
from starloom.functions.text import (
    compare_key, split_composite_key, strip_prefix, strip_separators, trim_text,
)

__all__ = [
    "COUNTRY_ALIASES", "CRM_GENDER", "ERP_GENDER", "MARITAL_STATUS", "MISSING", "PRODUCT_LINE",
    "calendar_months", "compare_key", "completed_years", "decode_codes", "expected_amount",
    "fill_missing", "int_date_text", "invalid_int_date", "month_start", "null_future_dates",
    "parse_int_date", "prefer_source", "repair_amount", "repair_price", "split_composite_key",
    "standardize_values", "strip_prefix", "strip_separators", "timestamp_to_date", "trim_text",
]
