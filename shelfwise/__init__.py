"""Distributed book-ratings analytics and collaborative filtering on Spark.

The package turns a raw book catalog and a raw ratings export into a clean
ratings table, fits a matrix-factorization recommender, measures it, and
answers the catalog questions a reader front end asks (title search,
"readers also liked", leaderboards, per-user lists). Every operator is a plain
function from DataFrames to DataFrames, so Catalyst plans each job end to end.

Sub-packages:

* ``sources``   -- typed table readers and CSV readers/writers.
* ``functions`` -- column expressions: text parsing, search patterns, hashing,
  ranking-metric arithmetic.
* ``operators`` -- the DataFrame operators (preparation, statistics, search,
  splitting, model fitting, metrics, recommendation shaping, data quality).
* ``plans``     -- ready-to-run jobs that read a folder of tables and return a
  result DataFrame, plus reference SQL for those with an exact answer.
* ``streaming`` -- incremental versions of ingestion and counting jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
