"""Text column functions used by the cleansing rules.

Every function maps Columns to a Column and stays inside Spark's built-in
expressions, so it runs in whole-stage codegen without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_text(c: Column) -> Column:
    """Remove leading and trailing space characters; tabs and other white space stay."""
    return F.trim(c)


def compare_key(c: Column) -> Column:
    """Form under which the source systems compare text: upper-cased, trailing spaces ignored.

    Joins and de-duplication compare on this key and still output the original text.
    """
    return F.upper(F.rtrim(c))


def split_composite_key(c: Column) -> tuple[Column, Column]:
    """Split a product key ``CC-SS-<number>`` into (category id, product number).

    Characters 1 to 5 with every ``-`` changed to ``_`` are the category id;
    character 7 onward is the product number (empty when the key is shorter).
    """
    category_id = F.replace(F.substring(c, 1, 5), F.lit("-"), F.lit("_"))
    product_number = F.substr(c, F.lit(7))
    return category_id, product_number


def strip_prefix(c: Column, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix`` matched in any letter case; a leading space prevents the match."""
    n = len(prefix)
    starts = F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper())
    return F.when(starts, F.substr(c, F.lit(n + 1))).otherwise(c)


def strip_separators(c: Column, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(c, F.lit(sep), F.lit(""))
