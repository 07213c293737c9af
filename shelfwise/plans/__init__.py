"""Ready-to-run jobs: ``job(spark, folder, ...) -> DataFrame`` over a folder of tables.

The ``*_sql`` modules beside them hold, for every job with an exact answer,
a DuckDB statement over the same tables that states what the job returns;
the tests compare both.
"""
