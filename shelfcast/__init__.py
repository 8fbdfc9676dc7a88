"""Retail weekly-sales analytics and demand forecasting on Spark.

Landed CSV sales exports flow into an append-only bronze table, a cleaned
silver table (one row per store, item and week) and a gold feature table
(previous-week sales and moving averages).  Gold feeds a gradient-boosted
tree model whose store-level forecasts are written per date.  Reports over
silver, forecasts and the model registry are plain DataFrame aggregates.

Sub-packages:
  functions  column expressions (date parsing, binning, correlation, split keys)
  operators  DataFrame -> DataFrame building blocks
  sources    table readers and writers (landing tables, CSV, the lake folders)
  plans      whole jobs and reports over a folder of input tables
  streaming  Structured Streaming versions of the ingest and upkeep jobs
"""
