"""Language identification for texts that may mix languages.

Each language has a profile: the probabilities of letter trigrams in its
words. A document is modelled as a mixture. Every word comes from one of the
languages, with the likelihood that the word's trigrams have in it, and
expectation-maximisation finds the shares of the languages. More languages
always fit a little better, so the set is chosen by penalised likelihood: a
further language has to earn its place.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import beside
from shelfwise.session import cut_lineage

UNKNOWN = "und"
MOST_TRIGRAMS = 100_000
LABELLED_DOCUMENTS = 5_000
HASHES = 1 << 40
KNOWN_WORDS = 1 << 20
ROUNDS = 8
PENALTY = 3.0
WORDS_AT_ONCE = 200_000


def letters(word: bytes) -> str:
    """The word's letters in lower case."""
    text = word.decode().lower()
    return text if text.isalpha() else "".join(filter(str.isalpha, text))


def _trigrams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + 3] for i in range(len(word))]


@dataclass
class LanguageProfiles:
    """Log probabilities of trigrams: a row per language, column 0 for unseen trigrams, then one for each."""

    languages: list[str]
    columns: dict[str, int]
    log_probabilities: np.ndarray


def _distinct_texts(docs: DataFrame, most_documents: int) -> DataFrame:
    """``lang, text``: about ``most_documents`` different texts of each language, or all it has, chosen by a hash."""
    labelled = docs.where((docs["lang"] != UNKNOWN) & docs["text"].isNotNull()).select(docs["lang"], docs["text"])
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("text", 0.02).alias("n")).where(F.col("n") > most_documents)
    limits = [F.lit(x) for lang, n in sizes.collect() for x in (lang, int(most_documents / n * HASHES))]
    if limits:
        limit = F.coalesce(F.create_map(*limits)[F.col("lang")], F.lit(HASHES))
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(HASHES)) < limit)
    return labelled.distinct()


def _is_frequent(counts: DataFrame, most_trigrams: int) -> Column:
    """Whether a row of ``lang, gram, n`` is among the ``most_trigrams`` most frequent of its language."""
    frequent = F.lit(True)
    for lang, _ in counts.groupBy("lang").count().where(F.col("count") > most_trigrams).collect():
        top = counts.where(F.col("lang") == lang).orderBy(F.desc("n"), "gram").limit(most_trigrams)
        gram, n = top.agg(F.max_by(F.struct("gram", "n"), F.struct(-F.col("n"), "gram"))).first()[0]
        frequent &= (F.col("lang") != lang) | (F.col("n") > n) | ((F.col("n") == n) & (F.col("gram") <= gram))
    return frequent


def fit_profiles(docs: DataFrame, most_documents: int = LABELLED_DOCUMENTS,
                 most_trigrams: int = MOST_TRIGRAMS) -> LanguageProfiles:
    """Profiles from rows of ``docs`` that have both ``text`` and ``lang``; ``und`` names no language.

    Both bounds hold for each language by itself, so a rare language is learned
    from all its texts however large the others are. Of a language with more
    than ``most_documents`` different texts about that many are taken; copies
    of a text count once. The ``most_trigrams`` most frequent trigrams of every
    language make up the profiles.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words[lang].update(text.split())
            for lang, counts in words.items():
                grams: Counter = Counter()
                for word, n in counts.items():
                    for gram in _trigrams(letters(word)):
                        grams[gram] += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.keys(), pa.string()),
                     pa.array(grams.values(), pa.int64())], ["lang", "gram", "n"])

    texts = _distinct_texts(docs, most_documents).select("lang", F.col("text").cast("binary"))
    counts = texts.mapInArrow(count, "lang string, gram string, n bigint")
    counts = cut_lineage(counts.groupBy("gram", "lang").agg(F.sum("n").alias("n")))
    by_gram = counts.withColumn("frequent", _is_frequent(counts, most_trigrams)).groupBy("gram").agg(
        F.max("frequent").alias("frequent"), F.collect_list(F.struct("lang", "n")).alias("by"))
    top = by_gram.where("frequent").select("gram", "by").collect()
    languages = sorted({lang for row in top for lang, _ in row["by"]})
    column = {lang: i for i, lang in enumerate(languages)}
    table = np.zeros((len(top) + 1, len(languages)))
    for i, row in enumerate(top, 1):
        for lang, n in row["by"]:
            table[i, column[lang]] += n
    # Brought to the size of the largest, so that an unseen trigram does not speak for the language with the fewest texts.
    sizes = table.sum(0)
    table = table * (sizes.max(initial=0) / sizes) + 0.5
    return LanguageProfiles(languages, {row["gram"]: i for i, row in enumerate(top, 1)}, np.log(table / table.sum(0)).T.copy())


class WordLikelihoods:
    """Log likelihoods of words under each language, kept for words seen before."""

    def __init__(self, profiles: LanguageProfiles):
        self.profiles, self.columns = profiles, {}
        self.table = np.zeros((len(profiles.languages), 0))

    def of(self, words: list[bytes]) -> np.ndarray:
        """Columns of ``table`` for the words; -1 for a word without letters."""
        if len(self.columns) > KNOWN_WORDS:
            self.columns, self.table = {}, self.table[:, :0]
        # Both a word as written and its letters alone are remembered; many words share the letters.
        columns, ids, starts, row = self.columns, [], [], self.profiles.columns.get
        for word in [w for w in dict.fromkeys(words) if w not in columns]:
            text = letters(word)
            if text and text not in columns:
                columns[text] = self.table.shape[1] + len(starts)
                starts.append(len(ids))
                ids += [row(gram, 0) for gram in _trigrams(text)]
            columns[word] = columns[text] if text else -1
        if starts:
            added = np.add.reduceat(self.profiles.log_probabilities[:, ids], starts, 1)
            self.table = np.concatenate([self.table, added], 1)
        return np.fromiter(map(columns.__getitem__, words), np.int64, len(words))


def _mixture(likelihood: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each document, and the documents' log likelihoods."""
    starts, shares = np.cumsum(sizes) - sizes, allowed / allowed.sum(0)
    for _ in range(ROUNDS):
        parts = likelihood * np.repeat(shares, sizes, 1)
        parts /= parts.sum(0)
        shares = np.add.reduceat(parts, starts, 1) / sizes
    total = (likelihood * np.repeat(shares, sizes, 1)).sum(0)
    return shares, np.add.reduceat(np.log(total), starts)


def language_shares(logs: np.ndarray, sizes: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Language shares (a row per language) of documents whose words' log likelihoods stand one after the other.

    The languages are ranked by their shares in a mixture of all. To the first
    the next ones are added in turn, as long as each raises the log likelihood
    by more than ``penalty * log(words)``.
    """
    # No word is ruled out in any language by more than a factor of e^60.
    logs = np.maximum(logs - logs.max(0), -60)
    alone = np.add.reduceat(logs, np.cumsum(sizes) - sizes, 1)
    score, cost = alone.max(0), penalty * np.log(sizes + 1.0)
    shares = (np.arange(len(logs))[:, None] == alone.argmax(0)) * 1.0
    # A mixture gains at most what every word gains under its own best language.
    open_ = np.flatnonzero(-score > cost)
    if not len(open_):
        return shares
    likelihood = np.exp(logs[:, np.isin(np.repeat(np.arange(len(sizes)), sizes), open_)])
    sizes = sizes[open_]
    everything, _ = _mixture(likelihood, sizes, np.ones((len(logs), len(open_))))
    rank = (-everything).argsort(0).argsort(0)
    for n in range(2, len(logs) + 1):
        mixed, fit = _mixture(likelihood, sizes, np.where(rank < n, 1.0, 1e-300))
        better = fit - score[open_] > cost[open_]
        if not better.any():
            break
        open_, rank, fit = open_[better], rank[:, better], fit[better]
        shares[:, open_], score[open_] = mixed[:, better], fit
        likelihood, sizes = likelihood[:, np.repeat(better, sizes)], sizes[better]
    return shares


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, penalty: float = PENALTY) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_shares`` for every whole text.

    ``lang_pred`` is the language of most words and ``score`` its share, from 0
    to 1; ``lang_shares`` maps every language found to its share. A text that
    is null or has no letters gets ``und``, score 0 and no shares, as does
    every text when there are no profiles.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    known: list[WordLikelihoods] = []

    def identify(texts: pa.Array) -> pa.Array:
        languages = shared.value.languages
        if not known:
            known.append(WordLikelihoods(shared.value))
        result: list[tuple] = [(UNKNOWN, 0.0, [])] * len(texts)
        words, owners = [], []

        def settle():
            rows, owner = known[0].of(words), np.repeat([n for n, _ in owners], [size for _, size in owners])
            rows, owner = rows[rows >= 0], owner[rows >= 0]
            if len(rows):
                docs, sizes = np.unique(owner, return_counts=True)
                for n, share in zip(docs.tolist(), language_shares(known[0].table[:, rows], sizes, penalty).T):
                    found = [(languages[i], float(share[i])) for i in np.flatnonzero(share > 1e-6)]
                    result[n] = languages[share.argmax()], min(1.0, float(share.max())), found
            words.clear()
            owners.clear()

        for n, text in enumerate(texts.to_pylist() if languages else ()):
            if text:
                own = text.split()
                words += own
                owners.append((n, len(own)))
                if len(words) > WORDS_AT_ONCE:
                    settle()
        if owners:
            settle()
        preds, scores, shares = zip(*result) if result else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(preds, pa.string()), pa.array(scores, pa.float64()), pa.array(shares, pa.map_(pa.string(), pa.float64()))],
            ["lang_pred", "score", "lang_shares"])

    udf = F.arrow_udf(identify, "lang_pred string, score double, lang_shares map<string, double>").asNondeterministic()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), udf(docs["text"].cast("binary")).alias("r"))
    return beside(rows.select("doc", "r.*"), "lang_pred", "score", "lang_shares")
