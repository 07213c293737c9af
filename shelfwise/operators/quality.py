"""Data-quality reports over the raw and prepared tables.

They explain what preparation removes or merges: unreadable or repeated
lines, late timestamps, the rating scale actually used, ISBNs without a
catalog title, and ids listed under several titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordering import prefix_max_before
from shelfwise.session import cut_lineage

_LINE_FIELDS = ("user_id", "isbn", "rating", "rated_at")


def repeated_rating_lines(lines: DataFrame) -> DataFrame:
    """Lines that repeat an earlier line field for field: ``seq, first_seq``.

    Fields compare as raw text, two NULLs counting as equal. The first line of
    each group of copies comes from an aggregation (partial per task, so a
    huge group of copies costs one row per task), joined back null-safely.
    """
    firsts = lines.groupBy(*_LINE_FIELDS).agg(F.min("seq").alias("first_seq"))
    f = firsts.alias("f")
    l = lines.alias("l")
    cond = [F.col(f"l.{c}").eqNullSafe(F.col(f"f.{c}")) for c in _LINE_FIELDS]
    return (
        l.join(f, cond)
        .where(F.col("l.seq") > F.col("f.first_seq"))
        .select(F.col("l.seq").alias("seq"), F.col("f.first_seq").alias("first_seq"))
    )


def late_rating_lines(lines: DataFrame, delay_days: int = 7) -> DataFrame:
    """Lines whose ``rated_at`` is more than ``delay_days`` behind every earlier line's maximum.

    ``max_before`` is the largest non-null ``rated_at`` among lines with a
    smaller ``seq``; a day is 24 hours whatever the session time zone; ``lateness_seconds`` is the whole seconds between them.
    """
    timed = lines.select("seq", "rated_at")
    with_max = prefix_max_before(timed, "seq", "rated_at", "max_before")
    late = with_max.where(
        F.col("rated_at").isNotNull()
        & (F.unix_micros("rated_at") < F.unix_micros("max_before") - int(delay_days) * 86_400_000_000)
    )
    seconds = F.floor(
        (F.unix_micros(F.col("max_before")) - F.unix_micros(F.col("rated_at"))) / F.lit(1_000_000)
    ).cast("bigint")
    return late.select("seq", "rated_at", "max_before", seconds.alias("lateness_seconds"))


def rating_value_distribution(coerced: DataFrame) -> DataFrame:
    """Lines and distinct users per parsed rating value, zeros included."""
    return coerced.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("user_id").alias("n_users")
    )


def uncatalogued_isbns(explicit: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explicitly rated ISBNs with no titled catalog row of exactly the same text.

    Aggregated per ISBN before the anti-join, so the join sees one row per
    ISBN rather than one per line.
    """
    per_isbn = explicit.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("user_id").alias("n_users")
    )
    titled = catalog.where(F.col("isbn").isNotNull() & F.col("title").isNotNull()).select("isbn").distinct()
    return per_isbn.join(titled, "isbn", "left_anti")


def _multi_title(df: DataFrame, key: str) -> DataFrame:
    """Per key, its distinct non-null titles (code-point order) when there are two or more."""
    distinct_titles = df.where(F.col("title").isNotNull()).select(key, "title").distinct()
    return (
        distinct_titles.groupBy(key)
        .agg(F.array_sort(F.collect_list("title")).alias("titles"))
        .where(F.size("titles") >= 2)
    )


def book_title_variants(ratings: DataFrame) -> DataFrame:
    """Prepared book ids carried under two or more titles, with rows and users."""
    variants = cut_lineage(_multi_title(ratings, "book_id"))
    sizes = ratings.join(variants.select("book_id"), "book_id", "left_semi").groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users")
    )
    return variants.join(sizes, "book_id").select("book_id", "titles", "n_rows", "n_users")


def catalog_isbn_conflicts(catalog: DataFrame) -> DataFrame:
    """Catalog ISBNs listed under two or more distinct titles."""
    variants = _multi_title(catalog, "isbn")
    rows = catalog.join(variants.select("isbn"), "isbn", "left_semi").groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return variants.join(rows, "isbn").select("isbn", "n_rows", "titles")


def monthly_rating_trend(explicit: DataFrame) -> DataFrame:
    """Per UTC calendar month of ``rated_at``: explicit lines, distinct raters and mean rating.

    Lines without a time are left out. The month is derived from the instant,
    so the session time zone does not matter.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("rated_at")) / F.lit(86400)).cast("int"))
    timed = explicit.where(F.col("rated_at").isNotNull()).withColumn("month", F.trunc(day, "month"))
    return timed.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"))
