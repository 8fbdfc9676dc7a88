"""Whole jobs and reports over a folder of input tables.

Each public function here takes ``(spark, folder)`` where ``folder`` holds the
input tables as ``<name>.parquet`` and returns a DataFrame.  Jobs that write
(bronze, silver, gold, forecasts, models) write into a fresh lake under the
session's shared folder and return what they wrote, read back.
"""
