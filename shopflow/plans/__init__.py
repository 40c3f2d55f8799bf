"""Named queries. Each is ``fn(spark, tables_dir) -> DataFrame`` over the
stored tables in ``tables_dir``; none collects data to the driver.

Where a query's result can be stated in plain SQL, the module beside it
carries that SQL as a constant (DuckDB dialect, tables registered as views
under their names). The tests run both and compare.
"""
