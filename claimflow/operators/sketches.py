"""Approximate aggregates with stated error bounds.

* Distinct counts use the Apache DataSketches HLL sketch (``hll_sketch_agg``)
  with 2^14 buckets, a relative standard error near 0.8%, so a 10% error is a
  twelve-sigma event. Small groups stay exact: the sketch keeps a list of
  hashed coupons until it fills up. The sketch is a partial aggregate (a hot
  group costs one small sketch per task) and sketches merge, so daily sketches
  can be rolled up without rescanning.
* Quantiles use the Greenwald-Khanna summary behind ``percentile_approx``; the
  accuracy parameter bounds the rank error by n / accuracy.
* Frequent codes are counted exactly: a grouped count with map-side combine
  shrinks to one row per code and task before the shuffle, which is already
  cheaper than a heavy-hitter sketch and has no error at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's bucket count: 14 gives a relative standard error near 0.8%.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, group: list[Column | str], value: Column | str,
                              rows_name: str, estimate_name: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact row count and estimated distinct ``value`` count per group (NULL values are not counted)."""
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias(rows_name),
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias(estimate_name),
    )


def approx_quantiles_per_group(df: DataFrame, group: Column, value: str, quantiles: list[float],
                               names: list[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count ``n`` and approximate quantiles of ``value`` per group; each is a value of the group.

    ``group`` is one named column expression.
    """
    q = F.percentile_approx(value, quantiles, accuracy)
    grouped = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return grouped.select(
        *[c for c in grouped.columns if c not in ("n", "_q")],
        "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(names)],
    )


def frequent_values(values: DataFrame, col: str, share: float) -> DataFrame:
    """Values making up at least ``share`` of all rows, with their counts.

    The total is one scalar computed first; the per-value counts are a grouped
    count with map-side combine.
    """
    total = values.count()
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= F.lit(share * total))
