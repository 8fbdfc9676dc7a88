"""Per-series lag and moving-average features (gold)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.settings import INDICATORS, SERIES_KEYS

ZERO_FILLED = ("sales_lag_1w", "promo") + INDICATORS


def _series(keys) -> Window:
    return Window.partitionBy(*keys).orderBy("date")


def row_features(df: DataFrame, keys=SERIES_KEYS, include_current: bool = True,
                 value: str = "sales") -> DataFrame:
    """Previous row's value and 4- and 8-row means per series.

    Frames count rows, not calendar weeks.  With ``include_current`` (the
    default) the means include the current row, so they contain the label a
    model is trained on; ``include_current=False``
    averages only the rows before it.  All three share one window, so Spark
    plans a single sort per partition.
    """
    w = _series(keys)
    if include_current:
        f4, f8 = w.rowsBetween(-3, 0), w.rowsBetween(-7, 0)
    else:
        f4, f8 = w.rowsBetween(-4, -1), w.rowsBetween(-8, -1)
    return df.withColumns({
        "sales_lag_1w": F.lag(value, 1).over(w),
        "sales_ma_4w": F.avg(value).over(f4),
        "sales_ma_8w": F.avg(value).over(f8),
    })


def lag_features(df: DataFrame, offsets=(1, 4, 8), keys=SERIES_KEYS, value: str = "sales") -> DataFrame:
    """``sales_lag_<k>w``: the value k rows earlier in each series, for every
    k in ``offsets`` (null where the series is shorter), one window."""
    w = _series(keys)
    return df.withColumns({f"{value}_lag_{k}w": F.lag(value, k).over(w) for k in offsets})


def calendar_features(df: DataFrame, keys=SERIES_KEYS, value: str = "sales") -> DataFrame:
    """Lag and means over calendar days instead of rows: the value exactly 7
    days earlier, and means over [d-21, d] and [d-49, d], so a gap in a
    series shortens the windows."""
    w = Window.partitionBy(*keys).orderBy(F.unix_date("date"))
    return df.withColumns({
        "sales_lag_1w": F.max(value).over(w.rangeBetween(-7, -7)),
        "sales_ma_4w": F.avg(value).over(w.rangeBetween(-21, 0)),
        "sales_ma_8w": F.avg(value).over(w.rangeBetween(-49, 0)),
    })


def zero_fill(df: DataFrame, cols=ZERO_FILLED, also=()) -> DataFrame:
    """Replace nulls (only nulls) by 0 in the columns that exist."""
    targets = [c for c in tuple(cols) + tuple(also) if c in df.columns]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in targets})


def build_gold(silver: DataFrame, keys=SERIES_KEYS, include_current: bool = True) -> DataFrame:
    """Silver plus the three row-window features, missing values zero-filled."""
    return zero_fill(row_features(silver, keys, include_current))


def causal_gold(silver: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Gold whose means use only earlier rows; first-row means become 0."""
    return zero_fill(row_features(silver, keys, include_current=False),
                     also=("sales_ma_4w", "sales_ma_8w"))


def calendar_gold(silver: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    return zero_fill(calendar_features(silver, keys))


def latest_snapshot(df: DataFrame, per_key=None, dates: DataFrame | None = None) -> DataFrame:
    """Rows on the table-wide greatest date, or with ``per_key`` each key's
    row on its own greatest date.

    The table-wide date is an uncorrelated scalar subquery, planned once and
    compared as a literal, so it can reach the scan as a pushed filter.
    ``dates`` may name a cheaper frame with the same set of dates (e.g. the
    rows before the one-row-per-key pick) to take the maximum from.
    """
    if per_key is None:
        latest = (df if dates is None else dates).select(F.max("date")).scalar()
        return df.where(F.col("date") == latest)
    w = Window.partitionBy(*per_key)
    return (df.withColumn("_last", F.max("date").over(w))
              .where(F.col("date") == F.col("_last")).drop("_last"))


def store_weekly_totals(silver: DataFrame) -> DataFrame:
    """Item rows rolled up to one row per store and week."""
    return silver.groupBy("store_id", "date").agg(
        F.sum("sales").alias("sales"),
        F.count(F.lit(1)).alias("n_items"),
        F.max("promo").alias("promo"),
        *[F.avg(c).alias(c) for c in INDICATORS],
    )
