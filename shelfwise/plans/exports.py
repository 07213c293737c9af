"""CSV exports in the formats the front end reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import new_work_dir
from shelfwise.sources.csv import read_ratings_csv, write_ratings_csv
from shelfwise.sources.tables import read_book_ratings


def csv_roundtrip_book_ratings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the prepared ratings as ``userId,bookId,rating,title`` CSV and read them back by header."""
    path = output or new_work_dir(spark, "book-ratings-csv")
    write_ratings_csv(read_book_ratings(spark, folder), path)
    return read_ratings_csv(spark, path)
