"""Gold that is brought up to date equals gold built anew.  Rows are made up."""

import datetime as dt

import pytest

from shelfcast.operators import cleaning
from shelfcast.settings import EXPECTED_HEADER
from shelfcast.sources import lake as lk
from tests.fixtures import landing_df, manifest_df

START = dt.date(2020, 1, 3)


def _file(name, day, weeks, stores=(1, 2, 3), sales=10.0):
    """Rows of one file version: one item per store and week."""
    when = dt.datetime(2021, 1, day)
    return [(name, when, 2 + i, (START + dt.timedelta(weeks=w)).strftime("%d-%m-%Y"), s, 1, sales + w * s, 0, None, 3.0, 200.0, 7.0)
            for i, (w, s) in enumerate((w, s) for w in weeks for s in stores)]


def _changes(old, new):
    old, new = ({tuple(r[:3]): tuple(r) for r in rows} for rows in (old, new))
    return sorted([("insert", *r) for k, r in new.items() if k not in old] + [("delete", *r) for k, r in old.items() if k not in new]
                  + [("update", *r) for k, r in new.items() if k in old and old[k] != r], key=str)


@pytest.fixture
def landed():
    return _file("a", 1, range(12)) + _file("b", 1, range(12, 14)) + _file("late", 1, [20], stores=[3]) + _file("copy", 1, [12], stores=[1], sales=77.0)


def test_a_newer_empty_version_takes_its_rows_away(spark, landed):
    manifest = manifest_df(spark, {(r[0], r[1]) for r in landed} | {("a", dt.datetime(2021, 2, 1))}, EXPECTED_HEADER)
    silver = cleaning.build_silver(landing_df(spark, landed), manifest)
    assert silver.where("date < '2020-03-27'").count() == 0 and silver.count() == 7


def test_written_layers_take_less_room_than_with_spark_defaults(spark):
    """Each layer holds most rows of the one before it again."""
    rows = spark.range(200_000).selectExpr("id div 100 store_id", "id % 100 / 7 sales", "cast(id % 9 as string) item")
    root, size = lk.new_lake(spark).root, []
    rows.write.parquet(f"{root}/default")
    lk.overwrite(rows, f"{root}/layer")
    lk.append(rows, f"{root}/appended")
    for name in ("default", "layer", "appended"):
        files = spark.read.option("recursiveFileLookup", True).parquet(f"{root}/{name}").select("_metadata.file_path", "_metadata.file_size")
        size.append(sum(r.file_size for r in files.distinct().collect()))
    assert max(size[1:]) < 0.9 * size[0]
