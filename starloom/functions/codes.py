"""Code decodings and value standardization.

The mappings below are the labels the warehouse publishes; the codes are matched
after removing outer spaces and upper-casing. Anything unknown, blank or NULL
becomes ``n/a``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "n/a"

# Marital status codes of CRM customers: code -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# Gender codes of CRM customers: single letters only; full words decode to n/a.
CRM_GENDER = {"F": "Female", "M": "Male"}

# Gender values of ERP demographics: letters and full words.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Product line codes of CRM products.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Country codes of ERP locations; other non-blank values pass through trimmed.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def decode_codes(c: Column, mapping: dict[str, str], default: str = MISSING) -> Column:
    """Trim, upper-case and map a code to its label; unknown, blank and NULL give ``default``."""
    key = F.upper(F.trim(c))
    expr = None
    for label in dict.fromkeys(mapping.values()):
        codes = [code for code, lab in mapping.items() if lab == label]
        cond = key.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def standardize_values(c: Column, aliases: dict[str, str] = COUNTRY_ALIASES,
                       blank: str = MISSING) -> Column:
    """Map known aliases to a standard name; blank or NULL gives ``blank``; others pass trimmed."""
    t = F.trim(c)
    key = F.upper(t)
    expr = None
    for label in dict.fromkeys(aliases.values()):
        codes = [code for code, lab in aliases.items() if lab == label]
        cond = key.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.coalesce(F.nullif(t, F.lit("")), F.lit(blank)))


def prefer_source(first: Column, second: Column, missing: str = MISSING) -> Column:
    """First value unless it is ``missing``; then the second; then ``missing``."""
    return F.coalesce(F.nullif(first, F.lit(missing)), second, F.lit(missing))
