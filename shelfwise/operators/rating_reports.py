"""Counts of ratings and raters at several levels at once, and for any period."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

# Base-2 logarithm of a summary's registers: an error of about 0.7 % (one standard deviation) in at most 16 kB.
SUMMARY_PRECISION = 14

LEVELS = ("year", "rating", "isbn")


def _utc_date(at: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(at)) / F.lit(86400)).cast("int"))


def rating_cube(explicit: DataFrame) -> DataFrame:
    """Lines and distinct users for every combination of year, rating and ISBN, with all subtotals.

    A level that is summed over is null and its flag ``all_years``,
    ``all_ratings`` or ``all_isbns`` is true; lines without a time have the year
    null and the flag false. A user's lines are counted together first, and each
    of the eight groupings is formed by itself: no task holds the users of all
    groupings at once.
    """
    lines = explicit.select(F.year(_utc_date("rated_at")).alias("year"), "rating", "isbn", "user_id")
    lines = cut_lineage(lines.groupBy(*LEVELS, "user_id").agg(F.count(F.lit(1)).alias("n")))
    kinds = dict(lines.dtypes)

    def grouping(kept: tuple[str, ...]) -> DataFrame:
        per_user = lines.groupBy(*kept, "user_id").agg(F.sum("n").alias("n"))
        groups = per_user.groupBy(*kept).agg(F.sum("n").alias("n_lines"), F.count("user_id").alias("n_users"))
        return groups.where("n_lines IS NOT NULL").select(
            *[F.col(c) if c in kept else F.lit(None).cast(kinds[c]).alias(c) for c in LEVELS],
            *[F.lit(c not in kept).alias(f"all_{c}s") for c in LEVELS], "n_lines", "n_users")

    kept = [c for size in range(len(LEVELS) + 1) for c in combinations(LEVELS, size)]
    return reduce(DataFrame.unionByName, map(grouping, kept))


def daily_raters(explicit: DataFrame) -> DataFrame:
    """``day, raters``: a mergeable summary of the users with a timed line on each UTC day."""
    timed = explicit.where(F.col("rated_at").isNotNull())
    return timed.groupBy(_utc_date("rated_at").alias("day")).agg(
        F.hll_sketch_agg("user_id", F.lit(SUMMARY_PRECISION)).alias("raters"))


def raters_between(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``first_day, last_day, approx_raters`` for every distinct period that has a day with a summary.

    ``summaries`` comes from ``daily_raters``, ``periods`` has ``first_day`` and
    ``last_day``, both included. Summaries are first merged by month; a period
    reads whole months where it can and single days at its ends.
    """
    month = F.trunc("day", "month")
    days = summaries.select("day", F.lit(False).alias("whole"), "raters")
    months = summaries.groupBy(month.alias("day")).agg(F.hll_union_agg("raters").alias("raters")).select(
        "day", F.lit(True).alias("whole"), "raters")
    stored = cut_lineage(days.unionByName(months))
    first, last = F.col("first_day"), F.col("last_day")
    # The whole months run from the first month start in the period to the day before ``rest``.
    start = F.when(F.trunc(first, "month") == first, first).otherwise(F.add_months(F.trunc(first, "month"), 1))
    rest = F.trunc(F.date_add(last, 1), "month")
    one_day, one_month = F.expr("INTERVAL 1 DAY"), F.expr("INTERVAL 1 MONTH")

    def span(a: F.Column, b: F.Column, step: F.Column) -> F.Column:
        """The days from ``a`` to before ``b``."""
        return F.when(a < b, F.sequence(a, F.date_sub(b, 1), step)).otherwise(F.array().cast("array<date>"))

    end = F.date_add(last, 1)
    parts = periods.select("first_day", "last_day").distinct().select(
        "first_day", "last_day", F.when(start < rest, span(start, rest, one_month)).alias("months"),
        F.when(start < rest, F.concat(span(first, start, one_day), span(rest, end, one_day))).otherwise(
            span(first, end, one_day)).alias("days"))
    needed = parts.select("first_day", "last_day", F.explode("months").alias("day"), F.lit(True).alias("whole")).unionByName(
        parts.select("first_day", "last_day", F.explode("days").alias("day"), F.lit(False).alias("whole")))
    return needed.join(stored, ["day", "whole"]).groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("approx_raters"))


def month_pairs(summaries: DataFrame) -> DataFrame:
    """``first_day, last_day`` from the start of each month with a summary to the end of the same or any later one."""
    months = summaries.select(F.trunc("day", "month").alias("month")).distinct().agg(F.array_sort(F.collect_list("month")).alias("months"))
    first = months.select("months", F.explode("months").alias("first_day"))
    later = F.filter("months", lambda m: m >= F.col("first_day"))
    return first.select("first_day", F.explode(later).alias("last")).select("first_day", F.last_day("last").alias("last_day"))
