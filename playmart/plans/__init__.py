"""Table builders, jobs and reports composed from the operators.

Each module has pure builders (DataFrames in, DataFrame out) and runnable
functions of ``(spark, tables_dir)`` that read the raw tables and return the
result. Where a result can be stated in SQL, the module carries that SQL as a
constant; the tests run it in DuckDB over the same tables and compare.
"""
