"""Feature jobs and table-level reports.

Each public function of the report modules takes ``(spark, data_dir)``:
``data_dir`` is the folder holding the input tables as
``<name>.parquet``.  The functions return lazy DataFrames.
"""
