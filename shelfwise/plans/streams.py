"""Streaming jobs run to completion over the tables present in a folder.

Each run takes fresh sink and checkpoint folders under the shared root,
processes every available file (``files_per_batch`` in each micro-batch) and returns the
resulting table. Pointing a later run at the same folders resumes from the
recorded progress instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import new_work_dir
from shelfwise.streaming import ingest as I
from shelfwise.streaming import sessions as R


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_clean_rating_lines(spark: SparkSession, folder: str, work: str | None = None,
                              files_per_batch: int = 100) -> DataFrame:
    """Stream rating lines into a clean explicit-ratings table (unreadable lines quarantined)."""
    root = work or new_work_dir(spark, "clean-rating-lines")
    _finish(I.start_clean_rating_lines(I.rating_lines_stream(spark, folder, files_per_batch), f"{root}/clean",
                                       f"{root}/quarantine", f"{root}/_checkpoint"))
    return I.read_batches(spark, f"{root}/clean", I.CLEAN_SCHEMA)


def stream_book_rating_counts(spark: SparkSession, folder: str, work: str | None = None,
                              files_per_batch: int = 100) -> DataFrame:
    """Running explicit lines and raters per ISBN."""
    root = work or new_work_dir(spark, "book-rating-counts")
    _finish(I.start_book_rating_counts(I.rating_lines_stream(spark, folder, files_per_batch), f"{root}/counts",
                                       f"{root}/_checkpoint"))
    return I.read_book_rating_counts(spark, f"{root}/counts")


def stream_daily_rating_counts(spark: SparkSession, folder: str, work: str | None = None,
                               files_per_batch: int = 100) -> DataFrame:
    """Explicit lines, raters and mean rating per UTC day, late lines included."""
    root = work or new_work_dir(spark, "daily-rating-counts")
    _finish(I.start_daily_rating_counts(I.rating_lines_stream(spark, folder, files_per_batch), f"{root}/days",
                                        f"{root}/_checkpoint"))
    return I.read_daily_rating_counts(spark, f"{root}/days")


def incremental_book_stats(spark: SparkSession, folder: str, work: str | None = None,
                           files_per_batch: int = 100) -> DataFrame:
    """Book statistics kept current: after every batch the published table has one row per group."""
    root = work or new_work_dir(spark, "incremental-book-stats")
    _finish(I.start_incremental_book_stats(I.book_ratings_stream(spark, folder, files_per_batch), f"{root}/stats",
                                           f"{root}/_checkpoint", table=f"{root}/published"))
    return I.read_published_book_stats(spark, f"{root}/published")


def stream_reading_sessions(spark: SparkSession, folder: str, work: str | None = None,
                            files_per_batch: int = 100) -> DataFrame:
    """Every user's reading sessions, separated by more than seven days without a rating."""
    root = work or new_work_dir(spark, "reading-sessions")
    _finish(R.start_reading_sessions(I.rating_lines_stream(spark, folder, files_per_batch), root, f"{root}/_checkpoint"))
    return R.read_reading_sessions(spark, root)
