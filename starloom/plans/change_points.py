"""Find the days on which a category's daily revenue moved to another level.

A series is cut into segments of steady revenue. Each further segment has to lower the squared
deviations from the segments' means by more than a penalty, which grows with the variance of the
series. Dynamic programming finds the best of all possible cuts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import compare_key
from starloom.operators.lookup import left_lookup
from starloom.plans import gold
from starloom.session import share_package

#: Costs that differ by less than this share of the whole variation count as equal.
ROUNDING = 1e-10


def best_segments(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each segment, the end excluded.

    Among equal costs the fewest segments win, then the earliest first cut, and so on.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred ** 2))
    penalty = 2 * np.log(n) * squares[-1] / n
    # Best cost and number of segments of the series from each place on, worked out from its end.
    cost, segments, cut = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + penalty + cost[ends]
        equal = np.flatnonzero(total <= total.min() + ROUNDING * squares[-1])
        chosen = equal[np.argmin(segments[ends[equal]])]
        cost[start], segments[start], cut[start] = total[chosen], segments[ends[chosen]] + 1, ends[chosen]
    found, start = [], 0
    while start < n:
        found.append((start, int(cut[start])))
        start = int(cut[start])
    return found


def revenue_change_points(daily: DataFrame) -> DataFrame:
    """Segments of steady revenue per category.

    ``daily`` has category, day and revenue, one row per category and day. A series has at most
    one value per day of the calendar, so each fits one task.
    """
    share_package(daily.sparkSession)

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        revenue = series["revenue"].to_numpy(np.float64)
        return pd.DataFrame([(series["category"][a], series["day"][a], series["day"][b - 1], b - a, revenue[a:b].mean())
                             for a, b in best_segments(revenue)],
                            columns=["category", "first_day", "last_day", "dates", "avg_revenue"])

    return daily.select("category", "day", F.col("revenue").cast("double")).groupBy("category").applyInPandas(
        cut, "category string, first_day date, last_day date, dates bigint, avg_revenue double")


def revenue_change_points_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segments for today's categories; sales without one are a series of their own."""
    star = gold.StarSchema(spark, source_dir)
    sales = left_lookup(star.clean_sales, star.current_products.select("_pk", "category"),
                        compare_key(F.col("sls_prd_key")) == F.col("_pk"))
    daily = (sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_sales").isNotNull())
             .groupBy("category", F.col("sls_order_dt").alias("day")).agg(F.sum("sls_sales").alias("revenue")))
    return revenue_change_points(daily)
