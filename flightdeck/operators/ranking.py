"""Exact running totals and ranks without one task per group.

A window ``partitionBy(model).orderBy(score)`` sends every row of a model to a
single task, and a table of scores has only a handful of models.  These
helpers keep the result exact while spreading the work:

1. cut the ordering key into many order-preserving buckets (value ranges of
   the key, or the top bits of a uniform hash),
2. total each bucket (one small row per group and bucket),
3. take running totals over that small table to get each bucket's offset,
4. join the offsets back and run the window inside each bucket only.

Each task then sorts about ``rows / buckets`` rows, whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_VALUE_BUCKETS = 4096
DEFAULT_HASH_BITS = 12


def _value_bucket(order: str, by: list[str], n_buckets: int, df: DataFrame) -> DataFrame:
    """Add ``_bucket``: an order-preserving bucket of ``order`` within ``by``,
    from equal-width ranges between the group's minimum and maximum."""
    # Computed in doubles: the key may be a 64-bit hash whose range overflows
    # a long; rounding keeps the bucket monotone in the key.
    v = F.col(order).cast("double")
    bounds = df.groupBy(*by).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    raw = F.floor((v - F.col("_lo")) / span * F.lit(float(n_buckets)))
    bucket = F.when(span > 0, F.least(raw, F.lit(n_buckets - 1))).otherwise(F.lit(0)).cast("int")
    return df.join(bounds, by, "inner").withColumn("_bucket", bucket).drop("_lo", "_hi")


def running_totals(
    df: DataFrame,
    by: list[str],
    order: str,
    measures: list[str],
    descending: bool = True,
    n_buckets: int = DEFAULT_VALUE_BUCKETS,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``<prefix><m>`` for each measure: the sum of ``m`` over rows of the
    same group whose ``order`` value is at or beyond this row's (``>=`` when
    ``descending``, ``<=`` otherwise).

    ``df`` must hold one row per group and distinct ``order`` value (aggregate
    first); the result is exact.
    """
    b = _value_bucket(order, by, n_buckets, df)
    totals = b.groupBy(*by, "_bucket").agg(*[F.sum(m).alias(f"_bt_{m}") for m in measures])
    if descending:
        before = Window.partitionBy(*by).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    else:
        before = Window.partitionBy(*by).orderBy(F.col("_bucket").asc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket", *[F.coalesce(F.sum(f"_bt_{m}").over(before), F.lit(0)).alias(f"_off_{m}") for m in measures]
    )
    key = F.col(order).desc() if descending else F.col(order).asc()
    inside = Window.partitionBy(*by, "_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = b.join(offsets, [*by, "_bucket"], "inner")
    out = joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{m}") + F.sum(m).over(inside)).alias(f"{prefix}{m}") for m in measures],
    )
    return out


def seeded_hash(seed: int, cols: list[str]) -> Column:
    """A 64-bit hash of the row's columns mixed with ``seed``; the same input
    gives the same value on any partitioning."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def hash_ranks(
    df: DataFrame,
    by: list[str],
    hash_col: str,
    tie_cols: list[str],
    bits: int = DEFAULT_HASH_BITS,
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based ``rank_col``: the row's position within ``by`` when rows are
    ordered by ``hash_col`` then ``tie_cols``.  Exact, and independent of the
    input partitioning.  Rows equal in every ordering column are
    interchangeable, so which of them gets which rank does not change the
    result.  The top ``bits`` bits of the (uniform) hash form the buckets.
    """
    shift = 64 - bits
    bucket = F.shiftright(F.col(hash_col), shift)
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*by, "_bucket").orderBy(F.col(hash_col), *[F.col(c) for c in tie_cols])
    return (
        b.join(offsets, [*by, "_bucket"], "inner")
        .withColumn(rank_col, (F.col("_off") + F.row_number().over(inside)).cast("long"))
        .drop("_bucket", "_off")
    )
