"""Jobs over the raw catalog and rating lines.

Each job takes a session and the folder holding the tables and returns a
lazy result DataFrame (``prepare_book_ratings`` also writes its table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import editions as E
from shelfwise.operators import prepare as P
from shelfwise.operators import quality as Q
from shelfwise.operators import rating_reports as R
from shelfwise.session import cut_lineage, new_work_dir
from shelfwise.sources.csv import read_books_csv, read_ratings_csv, read_raw_ratings_csv, write_ratings_csv
from shelfwise.sources.tables import read_book_catalog, read_editions, read_rating_lines

LINE_COLUMNS = ["seq", "user_id", "isbn", "rating"]


def coerce_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Readable rating lines with typed user id and rating."""
    return P.coerce_rating_lines(read_rating_lines(spark, folder)).select(LINE_COLUMNS)


def rejected_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable rating lines with the first reason they fail."""
    return P.rejected_rating_lines(read_rating_lines(spark, folder))


def _explicit(spark: SparkSession, folder: str) -> DataFrame:
    return P.explicit_ratings(P.coerce_rating_lines(read_rating_lines(spark, folder))).select(LINE_COLUMNS)


def explicit_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Readable lines with a rating other than 0."""
    return _explicit(spark, folder)


def user_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Explicit lines per user."""
    return P.user_rating_counts(_explicit(spark, folder))


def active_user_ratings(spark: SparkSession, folder: str, min_user: int = 20) -> DataFrame:
    """Explicit lines of users with at least ``min_user`` of them."""
    return P.active_user_ratings(_explicit(spark, folder), min_user)


def book_rating_counts(spark: SparkSession, folder: str, min_user: int = 20) -> DataFrame:
    """Active lines and distinct users per exact ISBN."""
    return P.book_rating_counts(active_user_ratings(spark, folder, min_user))


def supported_ratings(spark: SparkSession, folder: str, min_user: int = 20, min_book: int = 20) -> DataFrame:
    """Lines surviving both support filters; fails when none survive."""
    return P.supported_ratings(active_user_ratings(spark, folder, min_user), min_book, strict=True)


def dense_book_ids(spark: SparkSession, folder: str, min_user: int = 20, min_book: int = 20) -> DataFrame:
    """Numbers 1..N for surviving ISBNs by first appearance in the file."""
    return P.dense_book_ids(active_user_ratings(spark, folder, min_user), min_book)


def users_below_min_after_filter(spark: SparkSession, folder: str, min_user: int = 20,
                                 min_book: int = 20) -> DataFrame:
    """Users kept by the single-pass filter who end below ``min_user`` lines."""
    return P.users_below_min_after_filter(read_rating_lines(spark, folder), min_user, min_book)


def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One title per catalog ISBN."""
    return P.clean_catalog(read_book_catalog(spark, folder))


def prepare_book_ratings(spark: SparkSession, folder: str, min_user: int = 20, min_book: int = 20,
                         output: str | None = None, csv_output: str | None = None) -> DataFrame:
    """Build the prepared ratings table, write it (Parquet) and return the written table.

    Writing cuts the lineage, so training and the query front end start from
    stored rows instead of re-running preparation. ``output`` defaults to a
    fresh folder under the shared checkpoint root. With ``csv_output`` the
    table is also exported in the external CSV form
    (``userId,bookId,rating,title``), replacing earlier output.
    """
    prepared = P.prepare_ratings(read_book_catalog(spark, folder), read_rating_lines(spark, folder),
                                 min_user, min_book, strict=True)
    path = output or new_work_dir(spark, "prepared-ratings")
    prepared.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    if csv_output:
        write_ratings_csv(stored, csv_output)
    return stored


def store_book_ids(lines: DataFrame, book_ids: str, min_user: int = 20, min_book: int = 20) -> None:
    """Store under ``book_ids`` the id of every ISBN that preparing ``lines`` would number; an empty table if none."""
    ids = P.dense_book_ids(P.active_lines(lines, min_user), min_book)
    ids.select("isbn", "book_id").write.mode("overwrite").parquet(book_ids)


def prepare_later_export(spark: SparkSession, folder: str, book_ids: str | None = None, output: str | None = None,
                         min_user: int = 20, min_book: int = 20, first_run_before: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Prepare the ratings of a later export; every book of an earlier run keeps its id.

    ``book_ids`` is the table of ids that earlier runs stored; new ISBNs are
    added to it. They are stored before the ratings are written, so a run that
    is repeated gives the same ids. Without ``book_ids``, a first run over the
    lines rated before ``first_run_before`` makes the table. The result
    replaces earlier output; the job fails when no line survives.
    """
    catalog, lines = read_book_catalog(spark, folder), read_rating_lines(spark, folder)
    if book_ids is None:
        book_ids = new_work_dir(spark, "book-ids")
        store_book_ids(lines.where(F.col("rated_at") < F.lit(first_run_before).cast("timestamp")), book_ids, min_user, min_book)
    active = P.active_lines(lines, min_user)
    surviving = cut_lineage(P.dense_book_ids(active, min_book).select("isbn", "first_seq"))
    P.ensure_not_empty(surviving, "the support filters")
    new = cut_lineage(P.extend_book_ids(surviving, spark.read.parquet(book_ids)))
    new.write.mode("append").parquet(book_ids)
    ids = spark.read.parquet(book_ids).join(surviving, "isbn", "left_semi")
    path = output or new_work_dir(spark, "prepared-ratings")
    P.with_ids_and_titles(active, ids, catalog).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prepare_csv_exports(spark: SparkSession, folder: str, min_user: int = 20, min_book: int = 20,
                        output: str | None = None) -> DataFrame:
    """Prepare the exported files ``Books.csv`` and ``Ratings.csv`` in ``folder`` and return the written CSV.

    Columns are found by header name, and a missing one fails with its name. A
    record's position in the ratings file decides "first appearance". The
    result replaces earlier output.
    """
    prepared = P.prepare_ratings(read_books_csv(spark, f"{folder}/Books.csv"),
                                 read_raw_ratings_csv(spark, f"{folder}/Ratings.csv"), min_user, min_book)
    path = output or new_work_dir(spark, "prepared-ratings-csv")
    write_ratings_csv(prepared, path)
    return read_ratings_csv(spark, path)


def prepare_stage_counts(spark: SparkSession, folder: str, min_user: int = 20, min_book: int = 20) -> DataFrame:
    """Rows, users and books left after each preparation stage."""
    return P.prepare_stage_counts(read_book_catalog(spark, folder), read_rating_lines(spark, folder),
                                  min_user, min_book)


def rating_value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and users per parsed rating value."""
    return Q.rating_value_distribution(coerce_rating_lines(spark, folder))


def repeated_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeating an earlier line field for field."""
    return Q.repeated_rating_lines(read_rating_lines(spark, folder))


def late_rating_lines(spark: SparkSession, folder: str, delay_days: int = 7) -> DataFrame:
    """Lines more than ``delay_days`` behind the latest earlier rating time."""
    return Q.late_rating_lines(read_rating_lines(spark, folder), delay_days)


def uncatalogued_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """Explicitly rated ISBNs with no titled catalog entry of the same text."""
    return Q.uncatalogued_isbns(_explicit(spark, folder), read_book_catalog(spark, folder))


def catalog_isbn_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog ISBNs listed under two or more titles."""
    return Q.catalog_isbn_conflicts(read_book_catalog(spark, folder))


def editions_of_a_work(spark: SparkSession, folder: str) -> DataFrame:
    """For every catalog ISBN the work it is an edition of, and the work's number of editions."""
    return E.editions_of_a_work(read_editions(spark, folder))


def monthly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Explicit lines, raters and mean rating per UTC month of rating time."""
    explicit = P.explicit_ratings(P.coerce_rating_lines(read_rating_lines(spark, folder)))
    return Q.monthly_rating_trend(explicit)


def rating_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and raters by year, score and ISBN, with all subtotals."""
    return R.rating_cube(P.explicit_ratings(P.coerce_rating_lines(read_rating_lines(spark, folder))))


def daily_raters(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store a mergeable summary of each UTC day's raters, replacing earlier ones, and return them."""
    path = output or new_work_dir(spark, "daily-raters")
    explicit = P.explicit_ratings(P.coerce_rating_lines(read_rating_lines(spark, folder)))
    R.daily_raters(explicit).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def raters_in_any_period(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """Estimated raters from the start of any month to the end of any later one, from stored daily summaries.

    ``summaries`` names the folder that ``daily_raters`` wrote; without it they
    are made first. The rating lines are not read again.
    """
    stored = spark.read.parquet(summaries) if summaries else daily_raters(spark, folder)
    return R.raters_between(stored, R.month_pairs(stored))
