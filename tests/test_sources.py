import datetime as dt
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_date
from shelfcast.sources import lake as lk


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_latest_forecast_folder(spark):
    lake = lk.new_lake(spark)
    assert lk.read_latest_forecast_folder(spark, lake.forecasts).count() == 0
    s = "date date, store_id bigint, forecast_sales double"
    lk.overwrite_partitions(spark.createDataFrame([(dt.date(2024, 1, 12), 1, 1.0)], s), lake.forecasts, ["date"])
    lk.overwrite_partitions(spark.createDataFrame([(dt.date(2024, 1, 5), 1, 2.0)], s), lake.forecasts, ["date"])
    lk.append(spark.createDataFrame([(dt.date(2024, 1, 12), 2, 3.0)], s), lake.forecasts, ["date"])
    rows = sorted((r.store_id, r.forecast_sales) for r in lk.read_latest_forecast_folder(spark, lake.forecasts).collect())
    assert rows == [(1, 1.0), (2, 3.0)]


def test_replacing_a_layer_keeps_the_old_one_until_the_new_one_is_complete(spark):
    lake = lk.new_lake(spark)
    lk.overwrite(spark.range(3), lake.gold)
    old = lk.read_layer(spark, lake.gold)
    with pytest.raises(Exception):
        lk.overwrite(old.select(F.raise_error(F.lit("made up for the test")).alias("id")), lake.gold)
    assert lk.read_layer(spark, lake.gold).count() == 3
    lk.overwrite(old.where("id > 0"), lake.gold)
    assert lk.read_layer(spark, lake.gold).count() == 2 and old.count() == 3


@pytest.mark.parametrize("text,fmt,day", [
    ("01/31/2020", "MM/dd/yyyy", dt.date(2020, 1, 31)), ("1/31/2020", "MM/dd/yyyy", None), ("2020.1.3", "yyyy.M.d", dt.date(2020, 1, 3)),
    ("03 Feb 2020", "dd MMM yyyy", dt.date(2020, 2, 3)), ("30-02-2020", "dd-MM-yyyy", None), ("20200203", "yyyyMMdd", dt.date(2020, 2, 3))])
def test_dates_of_any_pattern(spark, text, fmt, day):
    assert spark.createDataFrame([(text,)], "t string").select(parse_date(F.col("t"), fmt)).first()[0] == day


def test_shuffle_partitions_scale_with_input():
    from shelfcast.sources.sizing import shuffle_partitions

    gib = 1024 ** 3
    assert shuffle_partitions(10 * 1024 ** 2, cores=8) == 16
    assert shuffle_partitions(100 * 1024 ** 4, cores=8000) == 100 * 1024 * 4
    assert shuffle_partitions(gib, cores=1, target_bytes=gib // 4) == 4
