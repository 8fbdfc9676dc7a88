"""Small invented landed tables for hand-checked tests."""

import datetime as dt

from shelfcast.settings import EXPECTED_HEADER, LANDING_SCHEMA

# Invented weekly sales for two stores (one item each), written as they
# would land: text dates, blanks, one junk date and one row without a store.
GOLDEN_CSV = """\
03-01-2014,1,100.0,0,30.0,3.0,200.0,7.0
10-01-2014,1,200.0,0,32.0,3.1,200.5,7.0
17-01-2014,1,300.0,1,,3.2,201.0,7.0
24-01-2014,1,400.0,,36.0,3.3,201.5,7.0
31-01-2014,1,500.0,0,38.0,3.4,202.0,7.0
07-02-2014,1,600.0,1,40.0,3.5,202.5,7.0
14-02-2014,1,700.0,0,42.0,3.6,203.0,7.0
21-02-2014,1,800.0,0,44.0,3.7,203.5,7.0
28-02-2014,1,900.0,0,46.0,3.8,204.0,7.0
03-01-2014,2,50.0,0,60.0,3.0,130.0,7.0
24-01-2014,2,150.0,0,62.0,3.3,131.0,7.0
31-01-2014,2,,0,63.0,3.4,131.5,7.0
junk,2,70.0,0,61.0,3.1,130.5,7.0
07-02-2014,,80.0,0,61.0,3.5,130.5,7.0"""

MTIME = dt.datetime(2014, 3, 1, 12, 0, 0)
FILE = "landing/pos/golden.csv"


def _num(text, cast):
    return cast(text) if text != "" else None


def landed_rows(csv_text=GOLDEN_CSV, file=FILE, mtime=MTIME, item=1):
    rows = []
    for i, line in enumerate(csv_text.splitlines(), start=2):
        d, s, sales, flag, temp, fuel, cpi, unemp = line.split(",")
        rows.append((file, mtime, i, d, _num(s, int), item, _num(sales, float), _num(flag, int),
                     _num(temp, float), _num(fuel, float), _num(cpi, float), _num(unemp, float)))
    return rows


def landing_df(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def manifest_df(spark, versions, header=EXPECTED_HEADER):
    """One manifest row per (file, mtime) with the given header."""
    return spark.createDataFrame(
        [(f, m, 100, header, None, "pos_export") for f, m in versions],
        "file_path string, modified_at timestamp, size_bytes bigint, header string, declared_rows bigint, "
        "source_system string")
