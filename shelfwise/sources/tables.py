"""Typed readers for the tables the jobs consume.

Each reader selects its columns by name, so extra or reordered columns in the
stored files do not matter, and a missing required column is reported by name
before any work starts. Only the selected columns reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "input") -> None:
    """Raise ``ValueError`` naming every required column that ``df`` lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{table} is missing required column(s): {', '.join(missing)}")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def _typed(df: DataFrame, spec: dict[str, str], table: str) -> DataFrame:
    require_columns(df, spec, table)
    return df.select([F.col(c).cast(t).alias(c) for c, t in spec.items()])


RATING_LINES = {"seq": "bigint", "user_id": "string", "isbn": "string", "rating": "string", "rated_at": "timestamp"}
BOOK_CATALOG = {"isbn": "string", "title": "string"}
EDITIONS = {"isbn": "string", "title": "string", "author": "string"}
BOOK_RATINGS = {"user_id": "bigint", "book_id": "bigint", "rating": "float", "title": "string"}
TITLE_SEARCHES = {"search_id": "bigint", "query": "string", "searched_at": "timestamp"}
SEARCH_USERS = {"search_id": "bigint", "user_id": "bigint"}
REC_REQUESTS = {"request_id": "bigint", "user_id": "bigint", "requested_at": "timestamp"}


def read_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rating lines: ``seq`` plus the typed-text fields of the export."""
    return _typed(read_table(spark, folder, "rating_lines"), RATING_LINES, "rating_lines")


def read_book_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog's ISBN and title; other catalog columns are not read."""
    return _typed(read_table(spark, folder, "book_catalog"), BOOK_CATALOG, "book_catalog")


def read_editions(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog's ISBN, title and author."""
    return _typed(read_table(spark, folder, "book_catalog"), EDITIONS, "book_catalog")


def read_book_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared ratings: ``user_id, book_id, rating float, title``."""
    return _typed(read_table(spark, folder, "book_ratings"), BOOK_RATINGS, "book_ratings")


def read_title_searches(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(read_table(spark, folder, "title_searches"), TITLE_SEARCHES, "title_searches")


def read_search_users(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(read_table(spark, folder, "search_users"), SEARCH_USERS, "search_users")


def read_rec_requests(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(read_table(spark, folder, "rec_requests"), REC_REQUESTS, "rec_requests")
