import os

import pytest

from shelfcast.plans import layers
from shelfcast.plans import layers_sql as q
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    (layers.build_silver, q.SILVER_SQL, ["store_id", "item_id", "date"]),
    (layers.build_gold, q.GOLD_SQL, ["store_id", "item_id", "date"]),
    (layers.latest_week_features, q.LATEST_WEEK_FEATURES_SQL, ["store_id", "item_id"]),
    (layers.per_store_latest_features, q.PER_STORE_LATEST_FEATURES_SQL, ["store_id", "item_id"]),
    (layers.causal_gold_features, q.CAUSAL_GOLD_FEATURES_SQL, ["store_id", "item_id", "date"]),
    (layers.calendar_window_features, q.CALENDAR_WINDOW_FEATURES_SQL, ["store_id", "item_id", "date"]),
    (layers.store_weekly_totals, q.STORE_WEEKLY_TOTALS_SQL, ["store_id", "date"]),
    (layers.store_gold_features, q.STORE_GOLD_FEATURES_SQL, ["store_id", "date"]),
    (layers.weekly_lag_features, q.WEEKLY_LAG_FEATURES_SQL, ["store_id", "item_id", "date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_layer_matches_sql(spark, scale, fn, sql, key):
    folder = os.path.join(data_root(), scale)
    assert_matches(fn(spark, folder), folder, sql, key, rel=1e-9, abs_=1e-6)
