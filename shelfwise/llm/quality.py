"""Quality rules: boosted trees over statistics of whole documents.

A few fixed rules reject documents that are too short or mostly repetition.
All others are judged by gradient-boosted trees that are fitted to labelled
documents. For statistics that only ever speak against a text, such as the
share of symbols, the trees are constrained: more of it never raises the score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import pyarrow as pa

from shelfwise.llm.boosting import Trees, fit_trees
from shelfwise.llm.text import per_text
from shelfwise.session import cut_lineage

MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50
LABELLED_ROWS = 20_000
REPEAT_WINDOW = 3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower",
          "n_digits", "n_marks", "n_distinct_words")
# Features of the trees; the score never rises with those marked -1.
FEATURES = {"log_words": 0, "mean_word_chars": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
            "words_per_line": 0, "upper_share": -1, "digit_share": 0, "mark_share": -1, "distinct_share": 0}

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_UPPER, _LOWER, _DIGIT = ((_BYTES >= ord(a)) & (_BYTES <= ord(z)) for a, z in ("AZ", "az", "09"))
_CHAR = (_BYTES & 0xC0) != 0x80
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_UPPER & ~_LOWER & ~_DIGIT
_GROUPS = np.stack([_CHAR & ~_SPACE, _SYMBOL, _UPPER, _LOWER, _DIGIT, _MARK], 1).astype(np.int64)


def _repeated_words(ids: np.ndarray, kinds: int) -> int:
    """Words inside runs of three that occur twice or more, the first occurrence included."""
    if len(ids) < REPEAT_WINDOW + 1:
        return 0
    runs = ids[:-2] * kinds + ids[1:-1]
    if kinds > 1 << 20:
        runs = np.unique(runs, return_inverse=True)[1]
    runs = runs * kinds + ids[2:]
    _, where, counts = np.unique(runs, return_inverse=True, return_counts=True)
    twice = counts[where] > 1
    covered = np.zeros(len(ids), bool)
    for shift in range(REPEAT_WINDOW):
        covered[shift:shift + len(twice)] |= twice
    return int(covered.sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one whole text; all zero for a null."""
    text = text or b""
    words = text.split()
    chars = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _GROUPS
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), int(chars[0]), int(chars[1]), len(lines) - len(set(lines)), _repeated_words(ids, len(numbers)),
            len(lines), *chars[2:].tolist(), len(numbers))


def document_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts in ``COUNTS`` for every row of ``docs``."""
    counts = per_text(", ".join(f"{n} bigint" for n in COUNTS),
                      lambda texts: np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS)).T)
    return docs.select(docs["doc_id"], counts(docs["text"]).alias("c")).select("doc_id", "c.*")


def features(counts: np.ndarray) -> np.ndarray:
    """The trees' features from rows of counts."""
    c = dict(zip(COUNTS, counts.astype(float).T))
    words, chars, lines = (np.maximum(c[n], 1) for n in ("n_words", "word_chars", "n_lines"))
    return np.stack([np.log(words), chars / words, c["n_symbols"] / chars, c["n_dup_lines"] / lines,
                     c["n_repeat_words"] / words, words / lines, c["n_upper"] / np.maximum(c["n_upper"] + c["n_lower"], 1),
                     c["n_digits"] / chars, c["n_marks"] / chars, c["n_distinct_words"] / words], 1)


def fit_quality(counts: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> Trees:
    """Trees for ``quality`` in ``labels`` (``doc_id, quality``), fitted to at most ``most_rows`` labelled documents.

    The sample is the same in every run. Rows without an id or a label are
    left out; of several labels or rows for an id, each pairing counts.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", F.col("quality").cast("int"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_rows)
    rows = counts.join(known, "doc_id").select("quality", *COUNTS).orderBy(F.xxhash64("quality", *COUNTS))
    table = np.stack([c.to_numpy() for c in rows.limit(most_rows).toArrow().columns], 1)
    return fit_trees(features(table[:, 1:]), table[:, 0], list(FEATURES.values()))


def judge_quality(docs: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``quality_score`` and ``kept`` for every row of ``docs``.

    ``base_failed`` marks texts with fewer than 50 words or with over half of
    their words in repeated runs; they are never kept. Of the others, those
    with a positive score (log odds of good quality) are. Null and empty texts
    fail. Without any labels every text that passes the fixed rules is kept.
    """
    counts = cut_lineage(document_counts(docs))
    trees = docs.sparkSession.sparkContext.broadcast(fit_quality(counts, labels, most_rows))

    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(trees.value.score(features(np.stack([c.to_numpy() for c in columns], 1))))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = counts.withColumn("base_failed", failed)
    rows = rows.withColumn("quality_score", F.arrow_udf(score, "double")(*COUNTS))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= 0))
