import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import analytics, cleaning, features
from tests.fixtures import FILE, MTIME, landed_rows, landing_df, manifest_df


@pytest.fixture(scope="module")
def silver(spark):
    landing = landing_df(spark, landed_rows())
    return cleaning.build_silver(landing, manifest_df(spark, [(FILE, MTIME)])).cache()


def d(day, month):
    return dt.date(2014, month, day)


def test_silver_drops_incomplete_rows(silver):
    assert silver.count() == 11
    assert silver.where(F.col("store_id") == 2).count() == 2


def test_gold_features_by_hand(silver):
    gold = {(r.store_id, r.date): r for r in features.build_gold(silver).collect()}
    s1 = [gold[(1, dt.date(2014, 1, 3) + dt.timedelta(days=7 * k))] for k in range(9)]
    assert [r.sales_lag_1w for r in s1] == [0, 100, 200, 300, 400, 500, 600, 700, 800]
    assert [r.sales_ma_4w for r in s1] == [100, 150, 200, 250, 350, 450, 550, 650, 750]
    assert [r.sales_ma_8w for r in s1] == [100, 150, 200, 250, 300, 350, 400, 450, 550]
    s2 = [gold[(2, d(3, 1))], gold[(2, d(24, 1))]]
    assert [r.sales_lag_1w for r in s2] == [0, 50]
    assert [r.sales_ma_4w for r in s2] == [50, 100]
    assert gold[(1, d(17, 1))].temperature == 0 and gold[(1, d(24, 1))].promo == 0


def test_causal_features_exclude_current_row(silver):
    gold = {(r.store_id, r.date): r for r in features.causal_gold(silver).collect()}
    assert gold[(1, d(3, 1))].sales_ma_4w == 0
    assert gold[(1, d(31, 1))].sales_ma_4w == 250  # (100+200+300+400)/4
    assert gold[(1, d(28, 2))].sales_ma_8w == 450  # mean of 100..800


def test_calendar_features_shorten_over_gaps(silver):
    gold = {(r.store_id, r.date): r for r in features.calendar_gold(silver).collect()}
    # Store 2 has 03-01 and 24-01: three weeks apart, so no lag and a 4-week mean of both.
    assert gold[(2, d(24, 1))].sales_lag_1w == 0
    assert gold[(2, d(24, 1))].sales_ma_4w == 100


def test_latest_snapshot(silver):
    rows = features.latest_snapshot(silver).collect()
    assert [(r.store_id, r.date) for r in rows] == [(1, d(28, 2))]


def test_summary_and_coverage(silver):
    s = analytics.dataset_summary(silver).first()
    assert (s.n_rows, s.n_stores, s.n_series) == (11, 2, 2)
    assert s.mean_sales == pytest.approx(427.2727, abs=1e-4)
    c = analytics.date_coverage(silver).first()
    assert (c.first_date, c.last_date, c.days_between) == (d(3, 1), d(28, 2), 56)


def test_holiday_stats_and_uplift(silver):
    st = {r.promo: r for r in analytics.holiday_stats(silver).collect()}
    assert set(st) == {0, 1}
    assert (st[0].label, st[0].n) == ("Regular Days", 8)
    assert st[0].mean_sales == pytest.approx(425) and st[0].sd_sales == pytest.approx(342.2614, abs=1e-4)
    assert (st[1].label, st[1].n) == ("Holiday Periods", 2)
    assert st[1].mean_sales == pytest.approx(450) and st[1].sd_sales == pytest.approx(212.1320, abs=1e-4)
    u = analytics.holiday_uplift(silver).first()
    assert u.difference == pytest.approx(25) and u.uplift_pct == pytest.approx(5.8824, abs=1e-4)


def test_month_counts(silver):
    got = {(r.month_name, r.promo): r.n_rows for r in analytics.holiday_month_counts(silver).collect()}
    assert got == {("Jan", 0): 5, ("Jan", 1): 1, ("Feb", 0): 3, ("Feb", 1): 1}


def test_indicator_correlation_and_stats(silver):
    r = {x.indicator: x.r for x in analytics.indicator_correlation(silver).collect()}
    assert r["temperature"] == pytest.approx(-0.138379, abs=1e-6)
    assert r["fuel_price"] == pytest.approx(0.967456, abs=1e-6)
    assert r["cpi"] == pytest.approx(0.584862, abs=1e-6)
    unemp = analytics.indicator_correlation(silver, ("unemployment",)).first()
    assert unemp.r is None  # constant column
    s = {x.indicator: x for x in analytics.indicator_stats(silver).collect()}
    assert (s["temperature"].min_value, s["temperature"].max_value, s["temperature"].mean_value) == (30, 62, 43)
    assert s["fuel_price"].mean_value == pytest.approx(3.354545, abs=1e-6)
    assert (s["cpi"].min_value, s["cpi"].max_value, s["cpi"].mean_value) == (130, 204, 189)


def test_histogram_three_bins(silver):
    rows = analytics.sales_histogram(silver, bins=3).collect()
    assert [r.n for r in rows] == [5, 3, 3]
    assert rows[-1].upper == 900


def test_top_stores(silver):
    rows = analytics.top_stores(silver).collect()
    assert [(r.rank, r.store_id, r.total_sales) for r in rows] == [(1, 1, 4500), (2, 2, 200)]


def test_constant_sales_and_ties(spark):
    text = "\n".join(f"{day:02d}-01-2014,{s},10.0,0,1.0,2.0,3.0,4.0" for s in (3, 1, 2) for day in (3, 10))
    landing = landing_df(spark, landed_rows(text))
    silver = cleaning.build_silver(landing, manifest_df(spark, [(FILE, MTIME)]))
    hist = analytics.sales_histogram(silver).collect()
    assert [(r.bin, r.n) for r in hist] == [(1, 6)]
    assert analytics.indicator_correlation(silver).where(F.col("r").isNotNull()).count() == 0
    assert [r.store_id for r in analytics.top_stores(silver, k=2).collect()] == [1, 2]


def test_header_only_input_gives_empty_reports(spark):
    landing = landing_df(spark, [])
    silver = cleaning.build_silver(landing, manifest_df(spark, [(FILE, MTIME)]))
    s = analytics.dataset_summary(silver).first()
    assert (s.n_rows, s.n_stores, s.n_series, s.mean_sales) == (0, 0, 0, None)
    assert analytics.sales_histogram(silver).count() == 0
    assert analytics.holiday_uplift(silver).first().uplift_pct is None
    assert analytics.date_coverage(silver).first().days_between is None


def test_newest_version_replaces_and_bad_header_drops(spark):
    old = landed_rows()
    later = MTIME + dt.timedelta(days=1)
    # The newer version of the same file keeps only its first two lines.
    new = [(r[0], later) + r[2:] for r in landed_rows()[:2]]
    landing = landing_df(spark, old + new)
    silver = cleaning.build_silver(landing, manifest_df(spark, [(FILE, MTIME), (FILE, later)]))
    assert silver.count() == 2
    swapped = "Date,Store,Item,Weekly_Sales,Holiday_Flag,Fuel_Price,Temperature,CPI,Unemployment"
    bad = cleaning.build_silver(landing, manifest_df(spark, [(FILE, MTIME), (FILE, later)], header=swapped))
    assert bad.count() == 0


def test_strict_dates(spark):
    from shelfcast.functions.dates import detect_date, parse_date

    df = spark.createDataFrame([("31-02-2014",), ("7-3-2014",), ("2014-03-07",), (" 07-03-2014 ",), ("07-03-2014",)], "t string")
    strict = [r[0] for r in df.select(parse_date(F.col("t"))).collect()]
    assert strict == [None, None, None, None, dt.date(2014, 3, 7)]
    det = [(r[0].parsed_date, r[0].format) for r in df.select(detect_date(F.col("t"))).collect()]
    assert det == [(None, None), (dt.date(2014, 3, 7), "d-M-yyyy"), (dt.date(2014, 3, 7), "yyyy-MM-dd"),
                   (dt.date(2014, 3, 7), "dd-MM-yyyy"), (dt.date(2014, 3, 7), "dd-MM-yyyy")]


def test_sturges_bins_exact_on_powers_of_two(spark):
    from shelfcast.functions.stats import sturges_bins

    ns = [1, 2, 3, 4, 5, 8, 9, 1024, 1025, 2 ** 40]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in ns], "n long").select(sturges_bins(F.col("n"))).collect()]
    assert got == [1 if n == 1 else math.ceil(math.log2(n) - 1e-12) + 1 for n in ns]


def test_one_or_no_holiday_rows(spark):
    one = "03-01-2014,1,10.0,1,1.0,2.0,3.0,4.0\n10-01-2014,1,30.0,0,1.0,2.0,3.0,4.0\n17-01-2014,1,50.0,0,1.0,2.0,3.0,4.0"
    silver = cleaning.build_silver(landing_df(spark, landed_rows(one)), manifest_df(spark, [(FILE, MTIME)]))
    st = {r.promo: r for r in analytics.holiday_stats(silver).collect()}
    assert st[1].n == 1 and st[1].sd_sales is None
    u = analytics.holiday_uplift(silver).first()
    assert (u.holiday_mean, u.regular_mean, u.difference) == (10.0, 40.0, -30.0) and u.uplift_pct == -75.0
    none = silver.where(F.col("promo") == 0)
    u0 = analytics.holiday_uplift(none).first()
    assert u0.holiday_mean is None and u0.difference is None and u0.uplift_pct is None


def test_zero_regular_mean_gives_null_uplift(spark):
    text = "03-01-2014,1,10.0,1,1.0,2.0,3.0,4.0\n10-01-2014,1,0.0,0,1.0,2.0,3.0,4.0"
    silver = cleaning.build_silver(landing_df(spark, landed_rows(text)), manifest_df(spark, [(FILE, MTIME)]))
    u = analytics.holiday_uplift(silver).first()
    assert u.difference == 10.0 and u.uplift_pct is None
