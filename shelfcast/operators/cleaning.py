"""Landed rows -> silver: newest file versions, canonical names, strict dates,
complete rows, one row per store, item and week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import detect_date, parse_date
from shelfcast.settings import ACCEPTED_HEADERS, COLUMN_MAP, SERIES_KEYS, SILVER_COLUMNS, SILVER_DATE_FORMAT

VERSION_KEYS = ["source_file", "source_mtime"]
LINEAGE_COLUMNS = ("source_file", "source_mtime", "line_no")


def header_ok(header: Column) -> Column:
    """True when a file header is the expected one or its legacy variant."""
    return F.coalesce(header.isin(*ACCEPTED_HEADERS), F.lit(False))


def manifest_versions(manifest: DataFrame) -> DataFrame:
    """One row per landed file version, keyed like landed rows."""
    return (
        manifest.select(
            F.col("file_path").alias("source_file"),
            F.col("modified_at").alias("source_mtime"),
            "header",
        )
        .dropDuplicates(VERSION_KEYS)
    )


def newest_acceptable_versions(landing: DataFrame, manifest: DataFrame,
                               versions: DataFrame | None = None) -> DataFrame:
    """(source_file, source_mtime) of each file's newest version, kept only when
    that version's header is acceptable.

    ``versions`` lists the versions to choose from (default: those of
    ``manifest``, which may have no rows, and of ``landing``).  The aggregate runs
    map-side on two narrow columns, so the result is as small as the number of
    files, whatever the row count.
    """
    seen = (landing.select(*VERSION_KEYS).unionByName(manifest_versions(manifest).select(*VERSION_KEYS))
            if versions is None else versions.select(*VERSION_KEYS))
    newest = seen.groupBy("source_file").agg(F.max("source_mtime").alias("source_mtime"))
    return (
        newest.join(manifest_versions(manifest), VERSION_KEYS, "inner")
        .where(header_ok(F.col("header")))
        .select(*VERSION_KEYS)
    )


def current_rows(landing: DataFrame, manifest: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Landed rows of the newest acceptable version of each file."""
    keep = newest_acceptable_versions(landing, manifest, versions)
    return landing.join(keep, VERSION_KEYS, "left_semi")


def to_canonical(rows: DataFrame, mapping: dict | None = None,
                 date_format: str | tuple[str, ...] = SILVER_DATE_FORMAT) -> DataFrame:
    """Rename raw columns to canonical names (absent ones are skipped, others
    pass through) and parse the date strictly with ``date_format``, or with the
    first of several formats that fits."""
    present = {k: v for k, v in (mapping or COLUMN_MAP).items() if k in rows.columns}
    date = (parse_date(F.col("Date"), date_format) if isinstance(date_format, str)
            else detect_date(F.col("Date"), date_format)["parsed_date"])
    return rows.withColumnsRenamed(present).withColumn("date", date)


def complete(keys=SERIES_KEYS) -> Column:
    """Predicate of a usable row: date, series keys and a real sales number."""
    present = F.col("date").isNotNull()
    for key in keys:
        present &= F.col(key).isNotNull()
    return present & F.col("sales").isNotNull() & ~F.isnan("sales")


def latest_per_key(df: DataFrame, keys=("store_id", "item_id", "date")) -> DataFrame:
    """Keep, per key, the row of the newest file version, then greatest file
    name, then greatest line number.  Rows tied on all three are copies."""
    w = Window.partitionBy(*keys).orderBy(
        F.col("source_mtime").desc(), F.col("source_file").desc(), F.col("line_no").desc()
    )
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def valid_current_rows(landing: DataFrame, manifest: DataFrame, versions: DataFrame | None = None,
                       date_format: str | tuple[str, ...] = SILVER_DATE_FORMAT, keys=SERIES_KEYS) -> DataFrame:
    """Rows passing the version, date and completeness rules, before the
    one-row-per-key step, with canonical names and lineage columns."""
    return to_canonical(current_rows(landing, manifest, versions), date_format=date_format).where(complete(keys))


def build_silver(landing: DataFrame, manifest: DataFrame, lineage: bool = False,
                 versions: DataFrame | None = None, date_format: str | tuple[str, ...] = SILVER_DATE_FORMAT,
                 keys=SERIES_KEYS, columns=SILVER_COLUMNS) -> DataFrame:
    """Silver from landed rows and the file manifest (see ``silver_from_valid``)."""
    valid = valid_current_rows(landing, manifest, versions, date_format, keys)
    return silver_from_valid(valid, lineage, keys, columns)


def silver_from_valid(valid: DataFrame, lineage: bool = False, keys=SERIES_KEYS, columns=SILVER_COLUMNS) -> DataFrame:
    """The one-row-per-key pick over valid rows.

    The pick is a top-1 window per (store, item, week).  Spark runs a partial
    top-1 on each input partition before the shuffle, so copies of a line,
    and rows of superseded versions, collapse map-side: even a group of
    copies holding a large share of all rows sends one row per task."""
    picked = latest_per_key(valid, (*keys, "date"))
    cols = list(columns) + (list(LINEAGE_COLUMNS) if lineage else [])
    return picked.select(*cols)
