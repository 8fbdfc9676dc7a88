"""Fixed names, schemas and defaults shared by every job.

The landed CSV exports carry a fixed header; cleaned layers use lower-case
canonical names.  Everything a deployment might want to change (paths, model
name and stage, tree settings) is a parameter of the functions that use it;
the values here are only their defaults.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The header every landed sales export is expected to carry, and the legacy
# variant without the Unemployment column.  Any other header is quarantined.
EXPECTED_HEADER = "Date,Store,Item,Weekly_Sales,Holiday_Flag,Temperature,Fuel_Price,CPI,Unemployment"
LEGACY_HEADER = "Date,Store,Item,Weekly_Sales,Holiday_Flag,Temperature,Fuel_Price,CPI"
ACCEPTED_HEADERS = (EXPECTED_HEADER, LEGACY_HEADER)

# Raw CSV columns in header order.
RAW_COLUMNS = (
    "Date", "Store", "Item", "Weekly_Sales", "Holiday_Flag",
    "Temperature", "Fuel_Price", "CPI", "Unemployment",
)

# Columns of a landed row: the CSV columns plus where the row came from.
LANDING_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_mtime", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Store", T.LongType()),
    T.StructField("Item", T.LongType()),
    T.StructField("Weekly_Sales", T.DoubleType()),
    T.StructField("Holiday_Flag", T.IntegerType()),
    T.StructField("Temperature", T.DoubleType()),
    T.StructField("Fuel_Price", T.DoubleType()),
    T.StructField("CPI", T.DoubleType()),
    T.StructField("Unemployment", T.DoubleType()),
])

# Declared CSV schema (header order) used when reading landed files directly.
CSV_SCHEMA = T.StructType([f for f in LANDING_SCHEMA.fields if f.name in RAW_COLUMNS])

# Raw name -> canonical name.
COLUMN_MAP = {
    "Store": "store_id",
    "Item": "item_id",
    "Weekly_Sales": "sales",
    "Holiday_Flag": "promo",
    "Temperature": "temperature",
    "Fuel_Price": "fuel_price",
    "CPI": "cpi",
    "Unemployment": "unemployment",
}

SERIES_KEYS = ("store_id", "item_id")
INDICATORS = ("temperature", "fuel_price", "cpi", "unemployment")
# Reports analyse these three indicators; unemployment is not analysed.
ANALYSED_INDICATORS = ("temperature", "fuel_price", "cpi")
SILVER_COLUMNS = ("date", "store_id", "item_id", "sales", "promo") + INDICATORS
FEATURE_COLUMNS = ("sales_lag_1w", "sales_ma_4w", "sales_ma_8w")
GOLD_COLUMNS = SILVER_COLUMNS + FEATURE_COLUMNS
# Model inputs in their fixed order: base features, then optional indicators.
BASE_FEATURES = ("promo", "sales_lag_1w", "sales_ma_4w", "sales_ma_8w")
OPTIONAL_FEATURES = ("fuel_price", "cpi", "unemployment", "temperature")
FEATURE_ORDER = BASE_FEATURES + OPTIONAL_FEATURES

# Date formats tried, in order, by format detection.
DATE_FORMATS = ("dd-MM-yyyy", "d-M-yyyy", "yyyy-MM-dd")
# The one format the silver cleaning accepts.
SILVER_DATE_FORMAT = "dd-MM-yyyy"

# Model registry defaults.
MODEL_NAME = "demand_gbt"
MODEL_STAGE = "Production"
DEFAULT_EXPERIMENT = "0"
FINISHED = "FINISHED"
FAILED = "FAILED"

# Gradient-boosted tree settings of the training job.
GBT_MAX_ITER = 150
GBT_MAX_DEPTH = 6
GBT_STEP_SIZE = 0.1
GBT_SEED = 42

# Deterministic 80/20 split: md5 prefix of "42|<key>" below this hex string.
SPLIT_SALT = "42"
SPLIT_THRESHOLD = "cccd"

# A landed row counts as late when it arrives more than this many days after its week.
LATE_AFTER_DAYS = 9
