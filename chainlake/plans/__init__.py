"""Jobs over a dataset root: each reads the feeds it needs and returns a DataFrame.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
feeds as ``<feed>.parquet``. Where a job's result can be stated in SQL, the
module carries that SQL (DuckDB dialect, tables as views under their feed
names) as a constant next to the job; the tests compare the two.
"""
