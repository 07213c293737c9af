"""Which catalog ISBNs are editions of the same book.

Catalog rows are compared by their authors' last word, the numerals in their
titles and the titles' words. Rows alike in all three are one entry, so a book
listed many times is compared once. Two entries can only share enough words if
they share one of the few longest words of either title; they are joined on
these, within one author name and one set of numerals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.operators.title_search import words_of
from shelfwise.session import cut_lineage

MIN_SHARED = 0.8


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """``isbn, author, numerals, words`` of every comparable row: last author word, title words with a numeral, all title words."""
    words = F.array_sort(F.array_distinct(words_of("title")))
    rows = catalog.select("isbn", F.try_element_at(words_of("author"), F.lit(-1)).alias("author"), words.alias("words"))
    rows = rows.where(F.col("isbn").isNotNull() & F.col("author").isNotNull() & (F.size("words") > 0))
    return rows.withColumn("numerals", F.filter("words", lambda w: w.rlike(r"\p{N}")))


def similar_entries(entries: DataFrame, min_shared: float = MIN_SHARED) -> DataFrame:
    """``isbn, other_isbn``: one link for every two entries that share at least ``min_shared`` of their words.

    ``entries`` has one row per author, numerals and words, with its smallest
    ISBN. Of n words at least ``min_shared * n`` are shared, so one of the
    other words and one more must be: the longest ones are tried.
    """
    size = F.size("words")
    by_length = F.array_sort("words", lambda a, b: F.when(F.length(a) != F.length(b), F.length(b) - F.length(a)).when(
        a < b, -1).when(a > b, 1).otherwise(0))
    # The margin keeps products such as 0.8 * 5 from being rounded up.
    tried = F.slice(by_length, 1, size - F.ceil(size * min_shared - 1e-9).cast("int") + 1)
    # Sets of words that differ need a union of at least 1 / (1 - min_shared) words, and one word less in common.
    keyed = entries.where((size + 1) * (1 - min_shared) >= 1 - 1e-9)
    keyed = cut_lineage(keyed.select("author", "numerals", "isbn", "words", F.explode(tried).alias("word")))
    other = keyed.select("author", "numerals", "word", F.col("isbn").alias("other_isbn"), F.col("words").alias("other_words"))
    pairs = keyed.join(other, ["author", "numerals", "word"]).where((F.col("words") < F.col("other_words")))
    shared = F.size(F.array_intersect("words", "other_words"))
    together = F.size("words") + F.size("other_words") - shared
    return pairs.where(shared >= together * min_shared - 1e-9).select("isbn", "other_isbn").distinct()


def editions_of_a_work(catalog: DataFrame, min_shared: float = MIN_SHARED) -> DataFrame:
    """``isbn, work_isbn, n_editions`` for every distinct ISBN of ``catalog`` (``isbn, title, author``).

    Rows belong to one work when their authors end with the same word, their
    titles hold the same numerals, and at least ``min_shared`` of the titles'
    words are in both; so do rows with the same ISBN, and whatever is connected
    by a chain of such rows. ``work_isbn`` is the smallest ISBN of the work. A
    row without a title or author is linked by its ISBN only.
    """
    rows = cut_lineage(catalog_entries(catalog).distinct())
    key = ["author", "numerals", "words"]
    entries = cut_lineage(rows.groupBy(*key).agg(F.min("isbn").alias("isbn")))
    same = rows.join(entries.withColumnRenamed("isbn", "other_isbn"), key).select("isbn", "other_isbn")
    works = connected_components(same.unionByName(similar_entries(entries, min_shared)))
    isbns = catalog.where(F.col("isbn").isNotNull()).select("isbn").distinct()
    found = cut_lineage(isbns.join(works.withColumnRenamed("node", "isbn"), "isbn", "left").select(
        "isbn", F.coalesce("root", "isbn").alias("work_isbn")))
    sizes = cut_lineage(found.groupBy("work_isbn").agg(F.count(F.lit(1)).alias("n_editions")))
    return found.join(sizes, "work_isbn").select("isbn", "work_isbn", "n_editions")
