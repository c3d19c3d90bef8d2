"""Named jobs: each reads a folder of rental tables and returns one DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.  Jobs that
can be stated in SQL keep that statement beside them as ``<job>.sql``; the
test suite runs it on DuckDB over the same tables and compares results.
"""
