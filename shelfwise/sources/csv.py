"""CSV sources and sinks in the external formats of the recommender.

The exported files use RFC 4180 quoting: a quote inside a field is doubled,
so ``escape='"'`` is set both ways. Titles may hold commas, quotes,
backslashes, line breaks and outer spaces, so writers keep white space as is
and readers parse multi-line records. Only an empty unquoted field is null; an
empty title is written quoted and reads back as an empty string.

Columns are always bound by header name and cast to declared types; an
explicit CSV schema would bind by position instead.

``multiLine`` makes a file unsplittable, so it is used only where titles are
read. Prefer Parquet between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.sources.tables import require_columns

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field is NULL; a quoted "" stays an empty string. The
    # reader maps unquoted empties to this sentinel, which Spark then nulls.
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    "inferSchema": "false",
}

# External header of the prepared ratings file and the internal name of each column.
RATINGS_HEADER = {"userId": "user_id", "bookId": "book_id", "rating": "rating", "title": "title"}
RATINGS_TYPES = {"user_id": "bigint", "book_id": "bigint", "rating": "float", "title": "string"}

# Header of the stored recommendations file, in the documented column order.
RECS_TYPES = {"user_id": "bigint", "book_id": "bigint", "score": "double", "title": "string"}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with a header CSV folder; one part file only on request."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV folder with every column as text."""
    return spark.read.options(**_READ_OPTIONS).csv(path)


def _bind(df: DataFrame, names: dict[str, str], types: dict[str, str], table: str) -> DataFrame:
    require_columns(df, names.keys(), table)
    return df.select([F.col(f"`{ext}`").try_cast(types[name]).alias(name) for ext, name in names.items()])


def write_ratings_csv(ratings: DataFrame, path: str) -> None:
    """Write prepared ratings with header ``userId,bookId,rating,title``."""
    out = ratings.select([F.col(name).alias(ext) for ext, name in RATINGS_HEADER.items()])
    write_csv(out, path)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read prepared ratings by header name: ``user_id, book_id, rating float, title``."""
    return _bind(read_csv_text(spark, path), RATINGS_HEADER, RATINGS_TYPES, "ratings CSV")


def write_recs_csv(recs: DataFrame, path: str, single_file: bool = False) -> None:
    """Write recommendations with header ``user_id,book_id,score,title``."""
    write_csv(recs.select(*RECS_TYPES), path, single_file=single_file)


def read_recs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read stored recommendations by header name with typed ids and score."""
    names = {c: c for c in RECS_TYPES}
    return _bind(read_csv_text(spark, path), names, RECS_TYPES, "recommendations CSV")


def read_books_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog export (``ISBN,Book-Title,...``) as ``isbn, title`` text."""
    return _bind(read_csv_text(spark, path), {"ISBN": "isbn", "Book-Title": "title"},
                 {"isbn": "string", "title": "string"}, "catalog CSV")


def read_raw_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings export (``User-ID,ISBN,Book-Rating``) as text, with a file-order ``seq``.

    ``seq`` (bigint, 0-based) numbers lines by file path, then by position in
    the file, so "first appearance" is well defined across splits. Each split
    is numbered locally; split offsets come from a table with one row per
    split (joined without a forced broadcast, since it grows with the number
    of splits), so no task ever sees more than its own split.
    """
    raw = spark.read.options(**{**_READ_OPTIONS, "multiLine": "false"}).csv(path)
    require_columns(raw, ["User-ID", "ISBN", "Book-Rating"], "ratings CSV")
    lines = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("`User-ID`").alias("user_id"),
        F.col("ISBN").alias("isbn"),
        F.col("`Book-Rating`").alias("rating"),
    )
    splits = lines.groupBy("_file", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return lines.join(offsets, ["_file", "_block"]).select(
        (F.col("_offset") + F.col("_pos") - F.col("_first")).alias("seq"), "user_id", "isbn", "rating"
    )
