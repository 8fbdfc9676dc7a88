import datetime as dt

from shelfcast.operators.replay import replayed_inputs
from shelfcast.settings import EXPECTED_HEADER, LANDING_SCHEMA


def test_series_unknown_when_the_forecast_was_written(spark):
    """Invented rows: the file of store 2 arrives after the forecast, so the
    forecast had no row of that store at all."""
    early, late = dt.datetime(2024, 1, 6), dt.datetime(2024, 1, 20)
    line = lambda file, time, store, sales: (file, time, 1, "05-01-2024", store, 1, sales, 0, 1.0, 1.0, 1.0, 1.0)
    landing = spark.createDataFrame([line("a", early, 1, 10.0), line("b", late, 2, 20.0)], LANDING_SCHEMA)
    manifest = spark.createDataFrame([("a", early, EXPECTED_HEADER), ("b", late, EXPECTED_HEADER)],
                                     "file_path string, modified_at timestamp, header string")
    day = dt.date(2024, 1, 5)
    written = spark.createDataFrame([(day, 1, 1, dt.datetime(2024, 1, 7), 11.0), (day, 2, 1, dt.datetime(2024, 1, 7), 12.0)],
                                    "forecast_date date, store_id long, item_id long, written_at timestamp, prediction double")
    silver = spark.createDataFrame([(day, 1, 1, 10.0), (day, 2, 1, 20.0)], "date date, store_id long, item_id long, sales double")
    found = replayed_inputs(landing, manifest, written, silver).collect()
    assert [(r.store_id, r.prediction, r.sales_then, r.sales_now) for r in found] == [(1, 11.0, 10.0, 10.0)]
