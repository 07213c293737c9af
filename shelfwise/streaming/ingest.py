"""Incremental ingestion and counting with Structured Streaming.

All jobs follow one pattern for exactly-once output without a transactional
table format:

* progress (source offsets, and aggregation state where there is any) lives
  in the query's checkpoint folder, so a restarted query resumes where the
  last committed batch ended;
* each micro-batch writes only its own folder ``batch=<id>`` in overwrite
  mode, so a batch replayed after a failure replaces its earlier partial
  output instead of duplicating it.

Counting jobs keep running totals per key (rows, distinct users, value sum
and count). Spark's streaming de-duplication on (key, user) flags each
user's first row per key, so every batch computes per-key deltas, adds them
to the changed keys' previous totals and writes those keys: the table is
current after every batch, and readers take the newest row per key. Late
rows need no special path: their key's totals simply change again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import prepare as P
from shelfwise.sources.tables import BOOK_RATINGS, RATING_LINES

BatchWriter = Callable[[DataFrame, int], None]


def _ddl(spec: dict[str, str]) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in spec.items())


def table_stream(spark: SparkSession, folder: str, name: str, spec: dict[str, str],
                 max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files of table ``name`` (``<name>.parquet`` or a folder of parts).

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch.
    """
    return (
        spark.readStream.schema(_ddl(spec))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{folder.rstrip('/')}/{name}*.parquet")
    )


def utc_day(ts: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(root, batch_id))


def run_stream(query_builder, checkpoint: str, writer: BatchWriter, available_now: bool) -> StreamingQuery:
    w = query_builder.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# --- clean explicit lines with a quarantine ----------------------------------------------


def clean_lines_writer(output: str, quarantine: str) -> BatchWriter:
    """Per batch: parsed explicit lines to ``output``, unreadable lines with a reason to ``quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            clean = P.explicit_ratings(P.coerce_rating_lines(batch)).select("seq", "user_id", "isbn", "rating")
            write_batch(clean, output, batch_id)
            write_batch(P.rejected_rating_lines(batch), quarantine, batch_id)
        finally:
            batch.unpersist()

    return write


def start_clean_rating_lines(lines: DataFrame, output: str, quarantine: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Append each batch's explicit lines to ``output``; unreadable ones go to ``quarantine``."""
    return run_stream(lines.writeStream, checkpoint, clean_lines_writer(output, quarantine), available_now)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows written by a batch writer under ``root`` (without the batch column)."""
    return spark.read.schema(schema).parquet(root).drop("batch")


CLEAN_SCHEMA = "seq bigint, user_id bigint, isbn string, rating double"
REJECTED_SCHEMA = "seq bigint, user_id string, isbn string, rating string, reason string"


# --- running totals per key, upserted per batch ----------------------------------------------


def _schema_of(df: DataFrame, cols: list[str]) -> str:
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return ", ".join(f"`{c}` {fields[c]}" for c in cols)


def _latest(spark: SparkSession, root: str, schema: str, keys: list[str], values: list[str],
            before: int | None = None) -> DataFrame:
    """Newest emitted row per key under ``root`` (optionally only from earlier batches), from the last snapshot on."""
    rows = spark.read.schema(f"{schema}, batch bigint").parquet(root)
    if before is None:
        before = (rows.agg(F.max("batch")).first()[0] or 0) + 1
    snapshot = max(0, before - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    rows = rows.where((F.col("batch") >= snapshot) & (F.col("batch") < before))
    return rows.groupBy(*keys).agg(*[F.max_by(F.col(v), F.col("batch")).alias(v) for v in values])


_TOTALS = ["n", "users", "s", "c"]

# Every so many batches the totals of all groups are written, not only the changed ones.
SNAPSHOT_EVERY = 20


def totals_writer(spark: SparkSession, root: str, keys: list[str], key_schema: str) -> BatchWriter:
    """Per batch: add the batch's deltas to the changed keys' totals and write those keys."""
    schema = f"{key_schema}, n bigint, users bigint, s double, c bigint"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            is_row = F.col("kind") == "row"
            deltas = batch.groupBy(*keys).agg(
                F.count(F.when(is_row, 1)).alias("dn"),
                F.count(F.when(F.col("kind") == "first", 1)).alias("du"),
                F.sum(F.when(is_row, F.col("value").cast("double"))).alias("ds"),
                F.count(F.when(is_row, F.col("value"))).alias("dc"),
            )
            try:
                prev = _latest(spark, root, schema, keys, _TOTALS, before=batch_id)
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
                prev = spark.createDataFrame([], schema)
            # A snapshot takes over every group, so earlier batches are never read again.
            snapshot = batch_id % SNAPSHOT_EVERY == 0
            if not snapshot:
                prev = prev.join(deltas.select(*keys), keys, "left_semi")
            totals = deltas.join(prev, keys, "outer" if snapshot else "left").select(
                *keys,
                (F.coalesce("n", F.lit(0)) + F.coalesce("dn", F.lit(0))).alias("n"),
                (F.coalesce("users", F.lit(0)) + F.coalesce("du", F.lit(0))).alias("users"),
                (F.coalesce("s", F.lit(0.0)) + F.coalesce("ds", F.lit(0.0))).alias("s"),
                (F.coalesce("c", F.lit(0)) + F.coalesce("dc", F.lit(0))).alias("c"),
            )
            write_batch(totals, root, batch_id)
        finally:
            batch.unpersist()

    return write


def start_running_totals(rows: DataFrame, keys: list[str], user: str, value: str, root: str, checkpoint: str,
                         available_now: bool = True, after: Callable[[int], None] | None = None) -> StreamingQuery:
    """Keep, per key, rows seen, distinct users, and the sum and count of ``value``.

    The stream carries every row ('row') plus, from Spark's streaming
    de-duplication on (key, user), the first row of each user per key
    ('first'). A batch therefore knows its new users per key without reading
    any per-user table; it reads only the changed keys' previous totals and
    upserts their new totals under ``root``. The de-duplication state is the
    only per-(key, user) data, and Spark keeps it in the checkpoint. ``after``
    is called with each batch's number once its totals are written.
    """
    base = rows.select(*keys, F.col(user).alias("user"), F.col(value).alias("value"))
    tagged = base.withColumn("kind", F.lit("row")).unionByName(
        base.dropDuplicates([*keys, "user"]).withColumn("kind", F.lit("first")))
    totals = totals_writer(rows.sparkSession, root, keys, _schema_of(rows, keys))

    def write(batch: DataFrame, batch_id: int) -> None:
        totals(batch, batch_id)
        if after:
            after(batch_id)

    return run_stream(tagged.writeStream, checkpoint, write, available_now)


def read_running_totals(spark: SparkSession, root: str, key_schema: str, keys: list[str]) -> DataFrame:
    """Current totals per key: ``keys..., n, users, s, c``."""
    schema = f"{key_schema}, n bigint, users bigint, s double, c bigint"
    return _latest(spark, root, schema, keys, _TOTALS)


def explicit_lines(lines: DataFrame) -> DataFrame:
    return P.explicit_ratings(P.coerce_rating_lines(lines))


def start_book_rating_counts(lines: DataFrame, output: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Explicit lines and distinct users per exact ISBN, as lines stream in."""
    return start_running_totals(explicit_lines(lines), ["isbn"], "user_id", "rating", output, checkpoint,
                                available_now)


def read_book_rating_counts(spark: SparkSession, output: str) -> DataFrame:
    t = read_running_totals(spark, output, "isbn string", ["isbn"])
    return t.select("isbn", F.col("n").alias("n_lines"), F.col("users").alias("n_users"))


def start_daily_rating_counts(lines: DataFrame, output: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Explicit lines, distinct users and rating sums per UTC day of ``rated_at``.

    No watermark: a line counts in its own day however late it arrives, so
    earlier days are updated when late lines come in.
    """
    timed = explicit_lines(lines).where(F.col("rated_at").isNotNull()).withColumn("day", utc_day("rated_at"))
    return start_running_totals(timed, ["day"], "user_id", "rating", output, checkpoint, available_now)


def read_daily_rating_counts(spark: SparkSession, output: str) -> DataFrame:
    t = read_running_totals(spark, output, "day date", ["day"])
    return t.select("day", F.col("n").alias("n_lines"), F.col("users").alias("n_users"),
                    (F.col("s") / F.col("c")).alias("avg_rating"))


# Folders that the published statistics are spread over; a batch rewrites those in which a group has changed.
PUBLISHED_BUCKETS = 64
BOOK_STATS = "book_id bigint, title string, rated_by_users bigint, avg_rating double"


def publish_book_stats(spark: SparkSession, stats_root: str, table: str, batch_id: int) -> None:
    """Bring ``table``, with one row per (book, title), up to date with the groups that a batch has changed."""
    bucket = F.pmod(F.xxhash64("book_id", "title"), F.lit(PUBLISHED_BUCKETS)).alias("bucket")
    changed = spark.read.parquet(_batch_path(stats_root, batch_id)).select(bucket).distinct()
    current = read_book_stats(spark, stats_root).select("*", bucket).join(changed, "bucket", "left_semi")
    current.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "bucket").parquet(table)


def read_published_book_stats(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(f"{BOOK_STATS}, bucket bigint").parquet(table).drop("bucket")


def start_incremental_book_stats(ratings: DataFrame, stats_root: str, checkpoint: str,
                                 available_now: bool = True, table: str | None = None) -> StreamingQuery:
    """Per-(book, title) distinct raters and rating sums, upserted for the groups each batch changes.

    With ``table`` the statistics are also published there after every batch.
    """
    titled = ratings.where(F.col("title").isNotNull())
    spark = ratings.sparkSession
    publish = (lambda batch_id: publish_book_stats(spark, stats_root, table, batch_id)) if table else None
    return start_running_totals(titled, ["book_id", "title"], "user_id", "rating", stats_root, checkpoint,
                                available_now, publish)


def read_book_stats(spark: SparkSession, stats_root: str) -> DataFrame:
    """The current stats table: distinct raters and mean rating (NULL without ratings) per group."""
    t = read_running_totals(spark, stats_root, "book_id bigint, title string", ["book_id", "title"])
    return t.select("book_id", "title", F.col("users").alias("rated_by_users"),
                    F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("avg_rating"))


def rating_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    return table_stream(spark, folder, "rating_lines", RATING_LINES, max_files_per_trigger)


def book_ratings_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    return table_stream(spark, folder, "book_ratings", BOOK_RATINGS, max_files_per_trigger)
