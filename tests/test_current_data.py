"""Reports see files that land while a session is open."""

import datetime as dt

import pytest

from shelfcast.plans import layers, reports
from shelfcast.settings import ACCEPTED_HEADERS


def _land(folder, name, week, sales):
    """Made-up landing tables, written without Spark like another process would."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    when = dt.datetime(2023, 1, 10)
    landed = {"source_file": [name], "source_mtime": [when], "line_no": [1], "Date": [week], "Store": [1], "Item": [1],
              "Weekly_Sales": [sales], "Holiday_Flag": [0], "Temperature": [1.0], "Fuel_Price": [1.0], "CPI": [1.0], "Unemployment": [1.0]}
    entry = {"file_path": [name], "modified_at": [when], "size_bytes": [1], "header": [sorted(ACCEPTED_HEADERS)[0]],
             "declared_rows": [1], "source_system": ["pos_export"]}
    for table, columns in (("sales_landing", landed), ("landing_files", entry)):
        (folder / f"{table}.parquet").mkdir(exist_ok=True)
        narrow = {c: pa.array(v, pa.int32()) for c, v in columns.items() if c in ("line_no", "Holiday_Flag")}
        pq.write_table(pa.table(columns | narrow), folder / f"{table}.parquet" / f"{name}.parquet", coerce_timestamps="us")


def test_new_files_show_in_the_same_session(spark, tmp_path):
    _land(tmp_path, "a", "06-01-2023", 10.0)
    assert layers.build_silver(spark, str(tmp_path)).count() == 1
    assert reports.dataset_summary(spark, str(tmp_path)).first().n_rows == 1
    _land(tmp_path, "b", "13-01-2023", 20.0)
    assert layers.build_silver(spark, str(tmp_path)).count() == 2
    summary = reports.dataset_summary(spark, str(tmp_path)).first()
    assert summary.n_rows == 2 and summary.mean_sales == pytest.approx(15)
