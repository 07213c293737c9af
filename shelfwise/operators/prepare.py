"""From raw catalog and rating lines to the prepared ratings table.

Pipeline (lazy, except for the key tables that are materialized):

    rating lines --parse--> coerced --rating != 0--> explicit
        --users with >= min_user lines--> active
        --isbns with >= min_book active lines--> supported
        --dense ids by first appearance, one catalog title per isbn--> prepared

Support filtering is a single pass: users first, then books, counting lines
with repeats. Users are not re-checked after books are removed, and lines of
books missing from the catalog count toward user activity.

Hot users and bestseller ISBNs are handled by aggregating first (partial
aggregation before the shuffle) and then semi-joining the qualifying keys,
never by a window over the hot key. Each key table is materialized before it is
joined: adaptive execution cannot split a hot key whose other join side is an
aggregation, but it splits one that meets a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_finite, parse_integral
from shelfwise.operators.ordering import number_by_seq
from shelfwise.session import cut_lineage
from shelfwise.sources.tables import require_columns

RATING_FIELDS = ("user_id", "isbn", "rating")


def _parsed(lines: DataFrame) -> DataFrame:
    require_columns(lines, RATING_FIELDS, "rating lines")
    return lines.select(
        "seq",
        F.col("user_id").alias("raw_user_id"),
        F.col("isbn"),
        F.col("rating").alias("raw_rating"),
        parse_integral("user_id").alias("user_id"),
        parse_finite("rating").alias("rating"),
        *[c for c in lines.columns if c not in ("seq", *RATING_FIELDS)],
    )


def coerce_rating_lines(lines: DataFrame) -> DataFrame:
    """Lines whose user id, rating and ISBN can be read, with typed values.

    Columns ``seq, user_id bigint, isbn, rating double`` plus any extra input
    columns (such as ``rated_at``). The ISBN is kept exactly as typed.
    """
    p = _parsed(lines)
    extra = [c for c in p.columns if c not in ("seq", "raw_user_id", "isbn", "raw_rating", "user_id", "rating")]
    return p.where(F.col("user_id").isNotNull() & F.col("rating").isNotNull() & F.col("isbn").isNotNull()).select(
        "seq", "user_id", "isbn", "rating", *extra
    )


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read, with raw text and the first failing check.

    ``reason`` is 'user', then 'isbn', then 'rating'. Every line is either
    here or in ``coerce_rating_lines``.
    """
    p = _parsed(lines)
    reason = (
        F.when(F.col("user_id").isNull(), "user")
        .when(F.col("isbn").isNull(), "isbn")
        .when(F.col("rating").isNull(), "rating")
    )
    return p.select(
        "seq",
        F.col("raw_user_id").alias("user_id"),
        "isbn",
        F.col("raw_rating").alias("rating"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def explicit_ratings(coerced: DataFrame) -> DataFrame:
    """Typed lines that carry a score (rating other than 0); out-of-range values stay."""
    return coerced.where(F.col("rating") != 0)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct non-null values of ``key`` (users, ISBNs, books), as a one-column table."""
    return df.where(F.col(key).isNotNull()).select(key).distinct()


def user_rating_counts(explicit: DataFrame) -> DataFrame:
    """Explicit lines per user, repeats included: ``user_id, n_lines``."""
    return explicit.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_lines"))


def active_user_ratings(explicit: DataFrame, min_user: int = 20) -> DataFrame:
    """Explicit lines of users with at least ``min_user`` explicit lines."""
    active = user_rating_counts(explicit).where(F.col("n_lines") >= min_user).select("user_id")
    return explicit.join(cut_lineage(active), "user_id", "left_semi").select(explicit.columns)


def book_rating_counts(active: DataFrame) -> DataFrame:
    """Per exact ISBN: active lines (repeats included) and distinct users."""
    return active.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("user_id").alias("n_users")
    )


def _book_support(active: DataFrame, min_book: int) -> DataFrame:
    """Per supported ISBN: its active line count and first (smallest) seq."""
    return (
        active.groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("seq").alias("first_seq"))
        .where(F.col("n_lines") >= min_book)
    )


def ensure_not_empty(df: DataFrame, what: str) -> None:
    """Raise ``ValueError`` when ``df`` has no rows (reads at most one row)."""
    if df.isEmpty():
        raise ValueError(f"no rows left after {what}; lower the support thresholds")


def supported_ratings(active: DataFrame, min_book: int = 20, strict: bool = True) -> DataFrame:
    """Active lines of ISBNs with at least ``min_book`` active lines.

    The qualifying ISBNs (a table with one row per ISBN) are materialized to
    the shared checkpoint folder first, so a bestseller's lines can be split
    over tasks. With ``strict`` an empty table raises ``ValueError``.
    """
    books = cut_lineage(_book_support(active, min_book).select("isbn"))
    if strict:
        ensure_not_empty(books, "the support filters")
    return active.join(books, "isbn", "left_semi").select(active.columns)


def dense_book_ids(active: DataFrame, min_book: int = 20) -> DataFrame:
    """Numbers 1..N for the ISBNs that pass the book support filter.

    Numbered by ascending first appearance (smallest ``seq`` among the ISBN's
    surviving lines), ties by ISBN. Columns ``isbn, book_id, first_seq``.
    """
    support = _book_support(active, min_book).select("isbn", "first_seq")
    return number_by_seq(support, "first_seq", ["isbn"], out_col="book_id").select("isbn", "book_id", "first_seq")


def extend_book_ids(books: DataFrame, known: DataFrame) -> DataFrame:
    """``isbn, book_id`` of the ISBNs in ``books`` that ``known`` lacks, numbered on from its largest id.

    ``books`` has ``isbn, first_seq``, and new ids follow ``first_seq``;
    ``known`` has ``isbn, book_id`` and may be empty.
    """
    last = known.agg(F.max("book_id")).first()[0] or 0
    new = number_by_seq(books.join(known, "isbn", "left_anti"), "first_seq", ["isbn"], out_col="n")
    return new.select("isbn", (F.col("n") + last).alias("book_id"))


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """One title per ISBN: the smallest non-null title in code-point order.

    ISBN and title are kept exactly as stored; 'NA' and '' are real titles.
    A catalog ISBN listed twice therefore never multiplies its ratings.
    """
    require_columns(catalog, ["isbn", "title"], "catalog")
    return (
        catalog.where(F.col("isbn").isNotNull() & F.col("title").isNotNull())
        .groupBy("isbn")
        .agg(F.min("title").alias("title"))
    )


def active_lines(lines: DataFrame, min_user: int = 20) -> DataFrame:
    """``seq, user_id, isbn, rating``: explicit lines of active users, from raw lines that are read and parsed once."""
    explicit = cut_lineage(explicit_ratings(coerce_rating_lines(lines)).select("seq", "user_id", "isbn", "rating"))
    return active_user_ratings(explicit, min_user)


def with_ids_and_titles(active: DataFrame, ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """``user_id, book_id, rating float, title`` for the lines whose ISBN has an id and a title."""
    per_isbn = cut_lineage(ids.join(clean_catalog(catalog), "isbn").select("isbn", "book_id", "title"))
    return active.join(per_isbn, "isbn").select(
        "user_id", "book_id", F.col("rating").cast("float").alias("rating"), "title")


def prepare_ratings(catalog: DataFrame, lines: DataFrame, min_user: int = 20, min_book: int = 20,
                    strict: bool = True) -> DataFrame:
    """The prepared ratings table ``user_id, book_id, rating float, title``.

    The lines are read and parsed once; everything else starts from the stored
    explicit ones. One row per surviving line, repeats kept. Lines whose ISBN has no titled
    catalog entry are dropped after numbering, so ids may have gaps.

    The per-ISBN side (support count, first appearance, id and title) is a
    small keyed table built by aggregation; a single join on ISBN then both
    applies the book filter and attaches id and title to the lines.
    """
    active = active_lines(lines, min_user)
    ids = dense_book_ids(active, min_book)
    if strict:
        ids = cut_lineage(ids)
        ensure_not_empty(ids, "the support filters")
    return with_ids_and_titles(active, ids, catalog)


STAGES = ("lines", "parsed", "explicit", "active_users", "supported", "titled")


def prepare_stage_counts(catalog: DataFrame, lines: DataFrame, min_user: int = 20,
                         min_book: int = 20) -> DataFrame:
    """Rows, users and books surviving each preparation stage, one row per stage.

    Each line is flagged with the deepest stage it survives (user counts and
    per-ISBN support come from aggregations joined back). Because the stages
    are nested, a stage's rows are the lines at that depth or deeper, and its
    users and books are those whose deepest line is that deep or deeper: one
    partial aggregation by line depth, user and ISBN, then suffix sums over
    the six depths. Books are counted as distinct ISBNs; at 'titled' these
    correspond one to one with the prepared table's book ids.
    """
    p = _parsed(lines)
    parsed = F.col("user_id").isNotNull() & F.col("rating").isNotNull() & F.col("isbn").isNotNull()
    flagged = p.select("seq", "user_id", "isbn", "rating", parsed.alias("_parsed"))
    flagged = flagged.withColumn("_explicit", F.col("_parsed") & (F.col("rating") != 0))
    users = (
        flagged.where("_explicit").groupBy("user_id").agg(F.count(F.lit(1)).alias("_u"))
        .where(F.col("_u") >= min_user).select("user_id", F.lit(True).alias("_active_user"))
    )
    flagged = flagged.join(cut_lineage(users), "user_id", "left").withColumn(
        "_active", F.col("_explicit") & F.coalesce(F.col("_active_user"), F.lit(False)))
    # Surviving ISBNs and book ids correspond one to one, so distinct ISBNs of
    # titled lines count the books of the prepared table without numbering them.
    support = _book_support(flagged.where("_active"), min_book).select("isbn")
    titled = clean_catalog(catalog).select("isbn", F.lit(True).alias("_has_title"))
    per_isbn = support.join(titled, "isbn", "left").select(
        "isbn", F.lit(True).alias("_in_support"), F.coalesce(F.col("_has_title"), F.lit(False)).alias("_titled"))
    flagged = flagged.join(cut_lineage(per_isbn), "isbn", "left")
    supported = F.col("_active") & F.coalesce(F.col("_in_support"), F.lit(False))
    # Stages are nested, so each line has a deepest stage (0 = lines ... 5 = titled).
    depth = (
        F.when(supported & F.col("_titled"), 5).when(supported, 4).when(F.col("_active"), 3)
        .when(F.col("_explicit"), 2).when(F.col("_parsed"), 1).otherwise(0)
    )
    deep = flagged.select("user_id", "isbn", depth.alias("depth"))

    def entry(kind: str, key: F.Column) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), key.cast("string").alias("key"), F.col("depth"))

    # One row per line for its depth, and one per user and per ISBN reached by a parsed line;
    # users and ISBNs keep the deepest stage any of their lines reaches.
    tagged = deep.select(F.explode(F.array_compact(F.array(
        entry("rows", F.col("depth")),
        F.when(F.col("depth") >= 1, entry("users", F.col("user_id"))),
        F.when(F.col("depth") >= 1, entry("books", F.col("isbn"))),
    ))).alias("t")).select("t.*")
    per_key = tagged.groupBy("kind", "key").agg(F.max("depth").alias("depth"), F.count(F.lit(1)).alias("n"))
    per_depth = per_key.groupBy("kind", "depth").agg(
        F.sum(F.when(F.col("kind") == "rows", F.col("n")).otherwise(F.lit(1))).alias("n"))
    zeros = lines.sparkSession.range(len(STAGES)).select(
        F.col("id").cast("int").alias("depth"),
        F.explode(F.array(F.lit("rows"), F.lit("users"), F.lit("books"))).alias("kind"),
        F.lit(0).cast("bigint").alias("n"))
    totals = per_depth.select("kind", "depth", "n").unionByName(zeros).groupBy("kind", "depth").agg(
        F.sum("n").alias("n"))
    at_least = Window.partitionBy("kind").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    reached = totals.withColumn("reached", F.sum("n").over(at_least))
    table = reached.groupBy("depth").pivot("kind", ["rows", "users", "books"]).agg(F.first("reached"))
    stage = F.element_at(F.array(*[F.lit(s) for s in STAGES]), F.col("depth") + 1)
    blank = F.col("depth") == 0
    return table.select(
        stage.alias("stage"),
        F.col("rows").cast("bigint").alias("n_rows"),
        F.when(blank, F.lit(None)).otherwise(F.col("users")).cast("bigint").alias("n_users"),
        F.when(blank, F.lit(None)).otherwise(F.col("books")).cast("bigint").alias("n_books"),
    )


def users_below_min_after_filter(lines: DataFrame, min_user: int = 20, min_book: int = 20) -> DataFrame:
    """Users kept by the single-pass filter who end below ``min_user`` lines."""
    active = active_user_ratings(explicit_ratings(coerce_rating_lines(lines)), min_user)
    supported = supported_ratings(active, min_book, strict=False)
    before = active.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_before"))
    after = supported.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_after"))
    return (
        after.where(F.col("n_after") < min_user)
        .join(before, "user_id")
        .select("user_id", "n_before", "n_after")
    )
