"""Landed files whose columns are complete but in another order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import VERSION_KEYS, header_ok, manifest_versions
from shelfcast.settings import ACCEPTED_HEADERS, EXPECTED_HEADER, LANDING_SCHEMA, RAW_COLUMNS

#: Columns read by place with types of their own; only others may have moved.
FIXED = ("Date", "Store", "Item", "Holiday_Flag")


def reordered(header: Column) -> Column:
    """Whether a header has an accepted one's columns, each once, in another
    order that leaves the fixed ones in place."""
    names = F.split(header, ",", -1)
    complete = F.lit(False)
    for accepted in ACCEPTED_HEADERS:
        complete |= F.array_sort(names) == F.array(*map(F.lit, sorted(accepted.split(","))))
    for name in FIXED:
        complete &= F.get(names, F.lit(RAW_COLUMNS.index(name))) == name
    return F.coalesce(complete & ~header_ok(header), F.lit(False))


def straightened_rows(landing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landed rows of reordered files with each value under its own name.

    Values were landed by place, under the expected names.  A column that the
    file lacks is null."""
    files = manifest_versions(manifest).where(reordered(F.col("header"))).withColumn("names", F.split("header", ","))
    by_place = F.array(*(F.lit(None).cast("double") if c in FIXED else F.col(c) for c in RAW_COLUMNS))
    rows = landing.join(files, VERSION_KEYS).withColumn("by_place", by_place)
    return rows.select(*(
        F.get("by_place", (F.array_position("names", F.lit(c)) - 1).cast("int")).alias(c)
        if c in RAW_COLUMNS and c not in FIXED else F.col(c) for c in LANDING_SCHEMA.names))


def straightened_manifest(manifest: DataFrame) -> DataFrame:
    """``manifest`` with reordered headers as their straightened rows have them."""
    header = F.col("header")
    return manifest.withColumn("header", F.when(reordered(header), F.lit(EXPECTED_HEADER)).otherwise(header))
