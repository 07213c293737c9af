"""Reading sessions: a user's ratings grouped by pauses, kept current while lines stream in.

A line more than ``pause`` after the user's line before it starts a new
session. Lines may arrive in any order and however late, so one of them can
lengthen a session or join two. No session is therefore ever final, and there
is no watermark.

What is stored are cells: per user, UTC day and ISBN the first and last time
and the number of lines. Cells of different batches add up, so a batch only
appends its own. With a pause of at least a day, the lines of one day belong
to one session, and a user has at most one row a day when sessions are formed,
however many lines they wrote.

Each batch forms the sessions of its users anew and writes them; they replace
all earlier sessions of these users. Every so many batches all cells and
sessions are written together, and older batches are not read again. A batch
that is repeated after a failure overwrites what it had written.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.session import cut_lineage
from shelfwise.streaming.ingest import SNAPSHOT_EVERY, BatchWriter, explicit_lines, run_stream, utc_day, write_batch

PAUSE = timedelta(days=7)
CELLS = "user_id bigint, day date, isbn string, first_at timestamp, last_at timestamp, n_lines bigint"
SESSIONS = "user_id bigint, started_at timestamp, ended_at timestamp, n_lines bigint, n_isbns bigint"


def _merged(cells: DataFrame, *keys: str) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n_lines").alias("n_lines"))


def rating_cells(explicit: DataFrame) -> DataFrame:
    """The cells of typed rating lines; lines without a time have none."""
    timed = explicit.where(F.col("rated_at").isNotNull())
    cells = timed.select("user_id", utc_day("rated_at").alias("day"), "isbn", F.col("rated_at").alias("first_at"),
                         F.col("rated_at").alias("last_at"), F.lit(1).cast("bigint").alias("n_lines"))
    return _merged(cells, "user_id", "day", "isbn")


def sessions_of(cells: DataFrame, pause: timedelta = PAUSE) -> DataFrame:
    """``user_id, started_at, ended_at, n_lines, n_isbns``: one row per session, from cells of any number of batches."""
    if pause < timedelta(days=1):
        raise ValueError("sessions are formed from whole days; the pause must be a day or more")
    in_order = Window.partitionBy("user_id").orderBy("day")
    gap = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(in_order))
    starts = F.coalesce(gap > pause // timedelta(microseconds=1), F.lit(True)).cast("int")
    days = _merged(cells, "user_id", "day").withColumn("starts", starts)
    days = cut_lineage(days.withColumn("session", F.sum("starts").over(in_order)))
    isbns = cells.join(days.select("user_id", "day", "session"), ["user_id", "day"]).groupBy("user_id", "session").agg(
        F.countDistinct("isbn").alias("n_isbns"))
    return _merged(days, "user_id", "session").join(isbns, ["user_id", "session"]).select(
        "user_id", F.col("first_at").alias("started_at"), F.col("last_at").alias("ended_at"), "n_lines", "n_isbns")


def _stored(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows written since the last full batch, with their ``batch``; with ``before``, only by earlier batches."""
    try:
        rows = spark.read.schema(f"{schema}, batch bigint").parquet(root)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch bigint")
    if before is None:
        before = (rows.agg(F.max("batch")).first()[0] or 0) + 1
    full = max(0, before - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    return rows.where((F.col("batch") >= full) & (F.col("batch") < before))


def sessions_writer(spark: SparkSession, root: str, pause: timedelta = PAUSE) -> BatchWriter:
    """Per batch: add its cells under ``root/cells`` and replace its users' sessions under ``root/sessions``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new = cut_lineage(rating_cells(explicit_lines(batch)))
        known = _stored(spark, f"{root}/cells", CELLS, batch_id).drop("batch")
        if batch_id % SNAPSHOT_EVERY:
            write_batch(new, f"{root}/cells", batch_id)
            known = known.join(cut_lineage(new.select("user_id").distinct()), "user_id", "left_semi")
            cells = cut_lineage(known.unionByName(new))
        else:
            cells = cut_lineage(_merged(known.unionByName(new), "user_id", "day", "isbn"))
            write_batch(cells, f"{root}/cells", batch_id)
        write_batch(sessions_of(cells, pause), f"{root}/sessions", batch_id)

    return write


def start_reading_sessions(lines: DataFrame, root: str, checkpoint: str, pause: timedelta = PAUSE,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the sessions table under ``root`` current as rating lines stream in."""
    return run_stream(lines.writeStream, checkpoint, sessions_writer(lines.sparkSession, root, pause), available_now)


def read_reading_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The current sessions, one row each: those that the newest batch with the user has written."""
    rows = _stored(spark, f"{root}/sessions", SESSIONS)
    newest = cut_lineage(rows.groupBy("user_id").agg(F.max("batch").alias("batch")))
    return rows.join(newest, ["user_id", "batch"], "left_semi").drop("batch")
