"""Title search and "readers who liked this also liked" lists.

A search pattern is a Java regular expression found anywhere in a title,
ignoring case (non-ASCII letters included). Matching rows are grouped by
(book_id, title) with ``rating_count`` = distinct users and ``avg_rating`` =
mean rating over rows. The target of a search is its first group by
rating_count, then avg_rating (NULLs last), then book_id and title.

The target's *high raters* are the rows of the target book (with a matching
title) rated at least ``min_rating``; every one of them counts toward the
also-liked list, not only the ``k`` shown.

Co-liking is a sparse product (likers x likes over users). The pairs of an
anchor and a book are formed and counted in one task (see ``pairing``), so they
are never shuffled; of each anchor, a task passes on its first books. Users who
like many books have several lists, so no task multiplies a hot user's full lists.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import pattern_is_valid, strip_text, title_contains, title_matches
from shelfwise.operators.ordering import top_k, top_k_per_group
from shelfwise.operators.pairing import DEFAULT_SLICE, pairs_in_blocks
from shelfwise.operators.stats import book_stats
from shelfwise.session import cut_lineage


def match_order() -> list[Column]:
    """Order of matching groups on the search page."""
    return [F.desc("rating_count"), F.desc_nulls_last("avg_rating"), F.asc("book_id"), F.asc("title")]


def liked_order() -> list[Column]:
    """Order of also-liked groups."""
    return [F.desc("rated_by_users"), F.desc("avg_rating"), F.asc("book_id"), F.asc("title")]


def normalize_query(spark: SparkSession, query: str | None) -> str:
    """Strip outer white space; raise ``ValueError`` for a blank or invalid pattern."""
    q = (query or "").strip()
    if not q:
        raise ValueError("the search text is blank")
    ok = spark.range(1).select(pattern_is_valid(F.lit(q)).alias("ok")).first()["ok"]
    if not ok:
        raise ValueError(f"the search text is not a valid regular expression: {q!r}")
    return q


def title_match_stats(ratings: DataFrame, pattern: str, count_name: str = "rating_count") -> DataFrame:
    """Groups whose title matches ``pattern``; the filter runs before the aggregation."""
    matching = ratings.where(title_matches("title", pattern))
    return book_stats(matching, count_name)


def title_match_stats_literal(ratings: DataFrame, text: str, count_name: str = "rating_count") -> DataFrame:
    """Groups whose lower-cased title contains ``text`` lower-cased, as plain text."""
    return book_stats(ratings.where(title_contains("title", text)), count_name)


def top_matches(match_stats: DataFrame, k: int = 10) -> DataFrame:
    return top_k(match_stats, match_order(), k).select("rank", "book_id", "title", "rating_count", "avg_rating")


def target_book(match_stats: DataFrame) -> DataFrame:
    """The first matching group, as a one-row (or empty) DataFrame."""
    return match_stats.orderBy(*match_order()).limit(1)


def high_rater_rows(ratings: DataFrame, pattern: str, book_id: int, min_rating: float = 8.0) -> DataFrame:
    """Rows of ``book_id`` whose title matches and whose rating is at least ``min_rating``."""
    return ratings.where(
        (F.col("book_id") == F.lit(book_id)) & (F.col("rating") >= min_rating) & title_matches("title", pattern)
    )


def co_liked_stats(likers: DataFrame, ratings: DataFrame, exclude_book: int, min_rating: float = 8.0) -> DataFrame:
    """Other books liked by ``likers`` (a ``user_id`` table): distinct co-likers and mean liked rating."""
    liked = ratings.where(
        (F.col("rating") >= min_rating) & (F.col("book_id") != F.lit(exclude_book)) & F.col("title").isNotNull()
    ).join(cut_lineage(likers.select("user_id").distinct()), "user_id", "left_semi")
    return book_stats(liked)


def co_liked_book_stats(ratings: DataFrame, book: int, min_rating: float = 8.0) -> DataFrame:
    """For one book: every other (book, title) its likers also liked."""
    likers = ratings.where((F.col("book_id") == F.lit(book)) & (F.col("rating") >= min_rating)).select("user_id")
    return co_liked_stats(likers, ratings, book, min_rating)


def similar_books(ratings: DataFrame, book: int, k: int = 10, min_rating: float = 8.0) -> DataFrame:
    stats = co_liked_book_stats(ratings, book, min_rating)
    return top_k(stats, liked_order(), k).select("rank", "book_id", "title", "rated_by_users", "avg_rating")


@dataclass
class SearchReport:
    """The four tables of one search page; all empty when nothing matches."""

    query: str
    target: DataFrame
    top_matches: DataFrame
    high_raters: DataFrame
    also_liked: DataFrame


def search_report(ratings: DataFrame, query: str, k: int = 10, min_rating: float = 8.0,
                  stats: DataFrame | None = None) -> SearchReport:
    """Answer one title search. The target's id is resolved eagerly (one row).

    ``stats`` may be a persisted ``book_stats`` table; because the title is
    part of its key, filtering it by the pattern gives exactly the matching
    groups, so a front end answering many searches aggregates only once.
    """
    spark = ratings.sparkSession
    q = normalize_query(spark, query)
    if stats is None:
        stats = title_match_stats(ratings, q)
    else:
        stats = stats.where(title_matches("title", q)).withColumnRenamed("rated_by_users", "rating_count")
    target_df = target_book(stats).select("book_id", "title", "rating_count", "avg_rating")
    first: Row | None = target_df.first()
    if first is None:
        empty = ratings.limit(0)
        raters = empty.select("user_id", "rating").withColumn("rank", F.lit(1)).select("rank", "user_id", "rating")
        liked = book_stats(empty).withColumn("rank", F.lit(1)).select(
            "rank", "book_id", "title", "rated_by_users", "avg_rating")
        return SearchReport(q, target_df, top_matches(stats, k), raters, liked)
    rows = high_rater_rows(ratings, q, first["book_id"], min_rating)
    raters = top_k(rows.select("user_id", "rating"), [F.desc("rating"), F.asc("user_id")], k)
    liked = co_liked_stats(rows, ratings, first["book_id"], min_rating)
    also = top_k(liked, liked_order(), k).select("rank", "book_id", "title", "rated_by_users", "avg_rating")
    return SearchReport(q, target_df, top_matches(stats, k), raters.select("rank", "user_id", "rating"), also)


def co_liked_lists(anchors: DataFrame, likes: DataFrame, anchor_cols: Sequence[str], exclude_col: str, k: int,
                   slice_size: int = DEFAULT_SLICE) -> DataFrame:
    """The ``k`` (book, title) groups that the users of each anchor liked most.

    ``anchors``: distinct (anchor..., user_id) -- user liked the anchor.
    ``likes``: (user_id, book_id, title, rating) rows already filtered to likes.
    Returns (anchor..., rank, book_id, title, rated_by_users, avg_rating) where
    ``rated_by_users`` counts distinct users and ``avg_rating`` averages their
    liked ratings over rows; books equal to ``exclude_col`` are left out.

    Likes are pre-aggregated per (user, book, title). Titles are numbered within
    their book, in their own order, so that pairs hold numbers only.
    """
    likes = cut_lineage(likes)
    by_title = Window.partitionBy("book_id").orderBy("title")
    titles = cut_lineage(likes.select("book_id", "title").distinct().withColumn("_nth", F.row_number().over(by_title)))
    liked = likes.join(titles, ["book_id", "title"]).groupBy("user_id", "book_id", "_nth").agg(
        F.sum(F.col("rating").cast("double")).alias("_sum"), F.count("rating").alias("_cnt"))
    pairs = pairs_in_blocks(anchors, liked, "user_id", anchor_cols, ["book_id"], slice_size).where(
        F.col("book_id") != F.col(exclude_col))
    groups = pairs.groupBy("block", *anchor_cols, "book_id", "_nth").agg(
        F.count(F.lit(1)).alias("rated_by_users"), (F.sum("_sum") / F.sum("_cnt")).alias("avg_rating"))
    order = [F.desc("rated_by_users"), F.desc("avg_rating"), F.asc("book_id"), F.asc("_nth")]
    first = cut_lineage(top_k_per_group(groups, ["block", *anchor_cols], order, k))
    ranked = cut_lineage(top_k_per_group(first, anchor_cols, order, k))
    return ranked.join(titles, ["book_id", "_nth"]).select(
        *anchor_cols, "rank", "book_id", "title", "rated_by_users", "avg_rating")


def also_liked_all_books(ratings: DataFrame, k: int = 10, min_rating: float = 8.0,
                         slice_size: int = DEFAULT_SLICE) -> DataFrame:
    """For every liked book, the ``k`` other (book, title) groups its likers liked most."""
    likes = ratings.where((F.col("rating") >= min_rating))
    anchors = likes.select(F.col("book_id").alias("anchor_book"), "user_id").distinct()
    titled = likes.where(F.col("title").isNotNull()).select("user_id", "book_id", "title", "rating")
    ranked = co_liked_lists(anchors, titled, ["anchor_book"], "anchor_book", k, slice_size)
    return ranked.select(
        F.col("anchor_book").alias("book_id"), "rank", F.col("book_id").alias("other_book_id"),
        F.col("title").alias("other_title"), "rated_by_users", "avg_rating",
    )


# --- a whole log of searches at once ---------------------------------------------

# Distinct patterns, and bytes of pattern text (at up to 4 bytes per
# character), broadcast to every title-scanning task in one join. Above either,
# the patterns are processed in several broadcast rounds.
MAX_BROADCAST_PATTERNS = 20_000
MAX_BROADCAST_BYTES = 8 << 20


def classify_searches(searches: DataFrame) -> DataFrame:
    """Add ``q`` (stripped query) and ``status``: 'blank', 'invalid' or 'valid'."""
    q = strip_text("query")
    return searches.withColumn("q", q).withColumn(
        "status",
        F.when(F.col("q").isNull() | (F.col("q") == ""), "blank")
        .when(~pattern_is_valid(F.col("q")), "invalid")
        .otherwise("valid"),
    )


# Patterns of plain ASCII text with no regular-expression metacharacters. Such a
# pattern matches exactly the titles containing it, ignoring case.
_PLAIN_ASCII = r"^[A-Za-z0-9 ,:;'!\"#%&/<>=@_`~-]{3,}$"

# Non-ASCII characters that match an ASCII letter under Java's Unicode
# case-insensitive matching, and that letter: capital I with dot above,
# dotless i, long s, Kelvin sign.
_FOLD_FROM = "\u0130\u0131\u017f\u212a"
_FOLD_TO = "iisk"


def _folded(c: Column) -> Column:
    """Lower-case text in which every character that can match an ASCII letter is that letter."""
    return F.lower(F.translate(c, _FOLD_FROM, _FOLD_TO))


def _trigrams(c: Column) -> Column:
    """Distinct 3-character substrings of ``c`` (empty for shorter text).

    The text is bound to a name first: used as it stands inside the inner
    function, its expression would be evaluated again for every substring.
    """
    def of(text: Column) -> Column:
        n = F.length(text)
        grams = F.transform(F.sequence(F.lit(1), n - 2), lambda i: text.substr(i, F.lit(3)))
        return F.when(n >= 3, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))

    return F.element_at(F.transform(F.array(c), of), 1)


def _match_by_trigram(patterns: DataFrame, titles: DataFrame) -> DataFrame:
    """Plain-text patterns: candidate titles share the pattern's rarest trigram, then the regex decides.

    A title containing the pattern contains every trigram of it, so the
    candidate join on the rarest one never misses a match; it is an
    equi-join, so no pattern is tested against every title.
    """
    title_grams = titles.select("*", F.explode(_trigrams(_folded(F.col("title")))).alias("gram"))
    freq = title_grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    pattern_grams = patterns.select("q", F.explode(_trigrams(F.lower(F.col("q")))).alias("gram"))
    rarest = pattern_grams.join(freq, "gram", "left").groupBy("q").agg(
        F.min_by("gram", F.coalesce(F.col("n"), F.lit(0))).alias("gram"))
    candidates = rarest.join(title_grams, "gram").where(title_matches(F.col("title"), F.col("q")))
    return candidates.select("q", *titles.columns)


def _match_by_broadcast(patterns: DataFrame, titles: DataFrame, max_broadcast: int,
                        max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Any pattern: broadcast the patterns in rounds and test each title against them.

    Each round holds at most ``max_broadcast`` patterns and about
    ``max_bytes`` of pattern text, measured before anything is broadcast.
    """
    size = patterns.agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("q")).alias("chars")).first()
    n, chars = size["n"], size["chars"] or 0
    rounds = max(1, -(-n // max_broadcast), -(-(4 * chars) // max_bytes))

    def one(p: DataFrame) -> DataFrame:
        return titles.join(F.broadcast(p), title_matches(F.col("title"), F.col("q"))).select("q", *titles.columns)

    if rounds == 1:
        return one(patterns)
    keyed = patterns.withColumn("_round", F.pmod(F.xxhash64("q"), F.lit(rounds)))
    out = None
    for r in range(rounds):
        part = one(keyed.where(F.col("_round") == r).drop("_round"))
        out = part if out is None else out.unionByName(part)
    return out


def match_titles(patterns: DataFrame, titles: DataFrame, max_broadcast: int = MAX_BROADCAST_PATTERNS) -> DataFrame:
    """``q`` and the columns of ``titles`` where ``title`` matches pattern ``q``; both inputs distinct.

    Plain ASCII-text patterns of three or more characters go through a trigram
    index of the titles (an equi-join). Other patterns have no join key: they
    are broadcast, in rounds of bounded size, and every title is tested
    against them. Both inputs are read several times, so they are stored.
    """
    patterns, titles = cut_lineage(patterns), cut_lineage(titles)
    plain = F.col("q").rlike(_PLAIN_ASCII)
    indexed = _match_by_trigram(patterns.where(plain), titles)
    return indexed.unionByName(_match_by_broadcast(patterns.where(~plain), titles, max_broadcast))


def _valid_patterns(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "valid").select("q").distinct()


def _best_matches(classified: DataFrame, ratings: DataFrame, k: int) -> DataFrame:
    """The ``k`` first matching groups of every valid pattern.

    No pattern can list more than the ``k`` first groups of one title, so each
    title carries only those. A pattern is tested once per title, and of its
    matches each task passes on the ``k`` first.
    """
    group = ["book_id", "rating_count", "avg_rating"]
    first = top_k_per_group(book_stats(ratings, "rating_count"), ["title"], match_order(), k)
    titles = first.groupBy("title").agg(F.collect_list(F.struct(*group)).alias("groups"))
    matches = match_titles(_valid_patterns(classified), titles).select("q", "title", F.inline("groups"))
    return top_k_per_group(matches, ["q"], match_order(), k)


def search_query_outcomes(searches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every search with outcome blank / invalid / no_match / matched and its matching group count."""
    classified = classify_searches(searches)
    titles = ratings.select("book_id", "title").where("title IS NOT NULL").distinct().groupBy("title").agg(
        F.count(F.lit(1)).alias("n"))
    # Stored, so that the searches for a popular text can be split over tasks.
    counts = match_titles(_valid_patterns(classified), titles).groupBy("q").agg(F.sum("n").alias("n_groups"))
    joined = classified.join(cut_lineage(counts), "q", "left")
    outcome = (
        F.when(F.col("status") != "valid", F.col("status"))
        .when(F.col("n_groups").isNull(), "no_match")
        .otherwise("matched")
    )
    return joined.select(
        "search_id", outcome.alias("outcome"),
        F.when(F.col("status") == "valid", F.coalesce("n_groups", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_groups"),
    )


def _per_search(classified: DataFrame, per_q: DataFrame) -> DataFrame:
    """Each valid search with its query's rows, which are stored so that a popular query can be split over tasks."""
    return classified.where(F.col("status") == "valid").select("search_id", "q").join(cut_lineage(per_q), "q")


def batch_search_targets(searches: DataFrame, ratings: DataFrame) -> DataFrame:
    classified = classify_searches(searches)
    targets = _best_matches(classified, ratings, 1)
    return _per_search(classified, targets).select("search_id", "book_id", "title", "rating_count", "avg_rating")


def batch_search_top_matches(searches: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    classified = classify_searches(searches)
    ranked = _best_matches(classified, ratings, k)
    return _per_search(classified, ranked).select(
        "search_id", "rank", "book_id", "title", "rating_count", "avg_rating")


def batch_search_also_liked(searches: DataFrame, ratings: DataFrame, k: int = 10,
                            min_rating: float = 8.0, slice_size: int = DEFAULT_SLICE) -> DataFrame:
    """Also-liked lists for every logged search.

    A search's high raters follow from its target book and from which of that
    book's titles match. Searches that agree in both share one list.
    """
    classified = classify_searches(searches)
    targets = _best_matches(classified, ratings, 1).select("q", F.col("book_id").alias("target_book"))
    likes = ratings.where((F.col("rating") >= min_rating) & F.col("title").isNotNull())
    titles = likes.select(F.col("book_id").alias("target_book"), "title").distinct()
    matching = targets.join(titles, "target_book").where(title_matches(F.col("title"), F.col("q")))
    matching = matching.groupBy("q", "target_book").agg(F.array_sort(F.collect_list("title")).alias("titles"))
    matching = cut_lineage(matching.withColumn("choice", F.md5(F.to_json("titles").cast("binary"))))
    choices = matching.groupBy("target_book", "choice").agg(F.first("titles").alias("titles"))
    choices = cut_lineage(choices.select("target_book", "choice", F.explode("titles").alias("title")))
    likers = likes.withColumnRenamed("book_id", "target_book").join(choices, ["target_book", "title"]).select(
        "target_book", "choice", "user_id").distinct()
    ranked = co_liked_lists(likers, likes.select("user_id", "book_id", "title", "rating"), ["target_book", "choice"],
                            "target_book", k, slice_size)
    per_q = matching.select("q", "target_book", "choice").join(ranked, ["target_book", "choice"])
    return _per_search(classified, per_q).select(
        "search_id", "rank", "book_id", "title", "rated_by_users", "avg_rating")


def title_word_index(ratings: DataFrame) -> DataFrame:
    """``word, book_id, title``: each group under every word of its lower-cased title.

    Words are the longest runs of letters, combining marks and numerals.
    """
    groups = ratings.where(F.col("title").isNotNull()).select("book_id", "title").distinct()
    words = F.array_distinct(F.split(F.lower("title"), r"[^\p{L}\p{M}\p{N}]+"))
    return groups.select(F.explode(words).alias("word"), "book_id", "title").where("word != ''")


def search_volume_by_day(searches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Searches per UTC day of ``searched_at`` and outcome, with distinct stripped queries."""
    outcomes = search_query_outcomes(searches, ratings)
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("searched_at")) / F.lit(86400)).cast("int"))
    tagged = searches.select("search_id", day.alias("day"), strip_text("query").alias("q")).join(
        outcomes.select("search_id", "outcome"), "search_id")
    return tagged.groupBy("day", "outcome").agg(
        F.count(F.lit(1)).alias("n_searches"), F.countDistinct("q").alias("n_queries"))


def searches_followed_by_ratings(searches: DataFrame, search_users: DataFrame, explicit: DataFrame,
                                 titles: DataFrame) -> DataFrame:
    """For each valid search of a known user, the matching books that the user rated later.

    ``explicit`` holds typed rating lines, ``titles`` one title per ISBN. One
    row per search with ``n_ratings`` (repeated lines counted), ``n_isbns``
    and the earliest such rating; zeros and NULLs if none follows. Each distinct
    query is matched with the titles once, and from there on only titles that
    the searching user has rated count: a search never meets all the books that
    match it. Joined tables are stored first, so that Spark can split a heavy
    user or a popular query.
    """
    signed = classify_searches(searches).where("status = 'valid'").join(
        search_users.where("user_id IS NOT NULL"), "search_id")
    signed = cut_lineage(signed.select("search_id", "user_id", "q", "searched_at"))
    titles = cut_lineage(titles.select("isbn", "title"))
    matches = cut_lineage(match_titles(signed.select("q").distinct(), titles.select("title").distinct()).select("q", "title"))
    rated = explicit.where("rated_at IS NOT NULL").select("seq", "user_id", "isbn", "rated_at").join(
        cut_lineage(signed.select("user_id").distinct()), "user_id", "left_semi")
    rated = cut_lineage(rated.join(titles, "isbn"))
    sought = rated.select("user_id", "title").distinct().join(matches, "title").join(
        cut_lineage(signed.select("user_id", "q").distinct()), ["user_id", "q"])
    later = signed.join(cut_lineage(sought), ["user_id", "q"]).join(rated, ["user_id", "title"]).where(
        F.col("rated_at") > F.col("searched_at"))
    found = later.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.countDistinct("isbn").alias("n_isbns"),
        F.min(F.struct("rated_at", "seq", "isbn")).alias("first"))
    return signed.join(found, "search_id", "left").select(
        "search_id", "user_id", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
        F.coalesce("n_isbns", F.lit(0)).alias("n_isbns"), F.col("first.isbn").alias("first_isbn"),
        F.col("first.rated_at").alias("first_rated_at"))
