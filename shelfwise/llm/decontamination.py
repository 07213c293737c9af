"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are reduced to templates: numbers (in digits or words), units and capitalised words become
typed placeholders, other words lose case and outer punctuation. Documents and
benchmark items share a question when a run of template words occurs in both.
Each such match is then checked slot by slot: within the run, equal values in
the item must be equal in the document and different values different, so a
question with "Ann" and "Tom" exchanged for "Eva" and "Max" is caught, while
an unrelated text of the same shape is not.

Items that are too short for a telling template are matched against whole
sentences and lines, without regard to case; only numbers and units may differ.
Items of a few words or with too many placeholders are
also looked up by their words as they stand and found where all of them occur
in a row; items of fewer words are not, so "yes" is not in every text with that
word.

The benchmark is a set of queries against all documents. It is indexed in
blocks of bounded size; each block is broadcast and every text is looked up in
it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.repeats import run_hashes

RUN_WORDS = 10
LEAST_RUN = 6
LEAST_PLAIN = 0.5
LEAST_LITERAL = 4
LEAST_PLAIN_WORDS = 2
BLOCK_BYTES = 16 << 20
KNOWN_WORDS = 1 << 19
FILTER_BITS = 1 << 22
NUMBER, UNIT, NAME, SPELLED = 1, 2, 3, 4
NUMERIC = regex.compile(r"[+\-(]*[$€£]?\d[\d.,:/%]*\p{L}{0,4}")
SENTENCE_END = regex.compile(rb"(?<=[.!?])\s+")
OUTER = regex.compile(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$")
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds ounce "
    "ounces ton tons ml cl l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days "
    "week weeks month months year years cent cents dollar dollars euro euros percent degree degrees".split())

NUMBER_WORDS = frozenset(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion "
    "trillion".split())


def _bare(word: bytes) -> str:
    return OUTER.sub("", word.decode()).lower()


class Words(dict):
    """Codes of words as they stand, but for case and outer punctuation: 0 without letters or digits, else a hash."""

    def code(self, word: bytes) -> int:
        bare = _bare(word)
        return max(xxhash.xxh64_intdigest(bare), SPELLED + 1) if bare else 0

    def __missing__(self, word: bytes) -> int:
        code = self.code(word)
        if len(self) < KNOWN_WORDS:
            self[word] = code
        return code

    def of(self, text: bytes) -> tuple[np.ndarray, list[bytes]]:
        """The codes of a text, without zeros, and the words that they stand for."""
        words = text.split()
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        if codes.all():
            return codes, words
        return codes[codes > 0], [w for w, c in zip(words, codes) if c]


class Templates(Words):
    """Template codes of words: as in ``Words``, but a small number for a placeholder."""

    def code(self, word: bytes) -> int:
        text = word.decode()
        bare = OUTER.sub("", text)
        if bare and NUMERIC.match(text):
            return NUMBER
        if bare and NUMBER_WORDS.issuperset(bare.lower().split("-")):
            return SPELLED
        if bare.lower() in UNITS:
            return UNIT
        if bare and bare[0].isupper() and not bare[1:].isupper():
            return NAME
        return super().code(word)

    def of(self, text: bytes) -> tuple[np.ndarray, list[bytes]]:
        """The template of a text and the words that its codes stand for; "two hundred" is one number."""
        codes, words = super().of(text)
        spelled = codes == SPELLED
        if not spelled.any():
            return codes, words
        codes, first = np.where(spelled, np.uint64(NUMBER), codes), np.ones(len(codes), bool)
        for at in np.flatnonzero(spelled[1:] & spelled[:-1]) + 1:
            first[at] = not words[at - 1][-1:].isalpha()
        starts = np.flatnonzero(first).tolist()
        return codes[first], [b" ".join(words[a:b]) for a, b in zip(starts, [*starts[1:], len(words)])]


def same_slots(codes: np.ndarray, item: list[bytes], text: list[bytes]) -> bool:
    """Whether the placeholders of two equal templates can be filled by exchanging values one for one."""
    there, back = {}, {}
    for code, a, b in zip(codes.tolist(), item, text):
        if code <= NAME:
            a, b = (code, _bare(a)), (code, _bare(b))
            if there.setdefault(a, b) != b or back.setdefault(b, a) != a:
                return False
    return True


class BenchmarkIndex:
    """Runs of template words of a block of benchmark items, and the words of items that runs could miss."""

    def __init__(self, items: list[tuple[int | None, str | None]], run_words: int = RUN_WORDS):
        self.runs: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        self.literal: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        self.sentences: dict[int, list] = defaultdict(list)
        self.words, templates = Words(), Templates()
        for item_id, text in items:
            text, indexed = (text or "").strip(), False
            for form in dict.fromkeys((text, text.lower())):
                codes, words = templates.of(form.encode())
                length = min(run_words, len(codes))
                if length < LEAST_RUN:
                    continue
                plain = np.convolve(codes > NAME, np.ones(length, int), "valid")
                for at, run in enumerate(run_hashes(codes, length).tolist()):
                    if plain[at] >= LEAST_PLAIN * length:
                        self.runs[length][run].append((item_id, codes[at:at + length], words[at:at + length]))
                        indexed |= form == text
            codes, words = templates.of(text.lower().encode())
            if 0 < len(codes) < LEAST_RUN:
                self.sentences[int(run_hashes(codes, len(codes))[0])].append((item_id, codes, words))
                if len(words) < LEAST_LITERAL:
                    continue
            codes, words = self.words.of(text.encode())
            # A number word at an end of the item could join one next to it in a document.
            if words and (not indexed or SPELLED in (templates[words[0]], templates[words[-1]])):
                length = min(run_words, len(codes))
                self.literal[length][int(run_hashes(codes[:length], length)[0])].append((item_id, codes))
        self.sentences = dict(self.sentences)
        self.runs = {length: dict(runs) for length, runs in self.runs.items()}
        self.literal = {length: dict(starts) for length, starts in self.literal.items()}
        self.filters = {length: self._filter(runs) for length, runs in self.runs.items()}
        self.literal_filters = {length: self._filter(starts) for length, starts in self.literal.items()}

    @staticmethod
    def _filter(hashes: dict[int, list]) -> np.ndarray:
        bits = np.zeros(FILTER_BITS, bool)
        bits[np.fromiter(hashes, np.uint64, len(hashes)) % np.uint64(FILTER_BITS)] = True
        return bits

    def _whole_sentences(self, text: bytes, templates: Templates) -> Iterator[int | None]:
        """Items that make up a whole line or sentence of the text."""
        for line in text.decode().lower().encode().splitlines():
            for piece in {line, *SENTENCE_END.split(line)}:
                codes, words = templates.of(piece) if piece.strip() else ((), ())
                if 0 < len(codes) < LEAST_RUN:
                    for item_id, template, item in self.sentences.get(int(run_hashes(codes, len(codes))[0]), ()):
                        telling = (template > NAME).sum() >= LEAST_PLAIN_WORDS
                        if same_slots(template, item, words) if telling else [*map(_bare, item)] == [*map(_bare, words)]:
                            yield item_id

    def matches(self, text: bytes, templates: Templates) -> dict[int | None, int]:
        """Matching runs by item; an item found by its words as they stand counts once more for each such place."""
        found: dict = {}
        codes, _ = self.words.of(text) if self.literal else (None, None)
        for length, starts in self.literal.items():
            hashes = run_hashes(codes, length)
            for at in np.flatnonzero(self.literal_filters[length][hashes % np.uint64(FILTER_BITS)]):
                for item_id, item in starts.get(int(hashes[at]), ()):
                    if np.array_equal(item, codes[at:at + len(item)]):
                        found[item_id] = found.get(item_id, 0) + 1
        for item_id in self._whole_sentences(text, templates) if self.sentences else ():
            found[item_id] = found.get(item_id, 0) + 1
        if not self.runs:
            return found
        codes, words = templates.of(text)
        for length, runs in self.runs.items():
            hashes = run_hashes(codes, length)
            for at in np.flatnonzero(self.filters[length][hashes % np.uint64(FILTER_BITS)]):
                for item_id, template, item in runs.get(int(hashes[at]), ()):
                    if same_slots(template, item, words[at:at + length]):
                        found[item_id] = found.get(item_id, 0) + 1
        return found


def _lookup(items: list, run_words: int):
    index = BenchmarkIndex(items, run_words)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("n_runs", pa.int64())]))

    def make(shared):
        templates = Templates()

        def search(texts: pa.Array) -> pa.Array:
            found = [shared.value.matches(t or b"", templates) for t in texts.to_pylist()]
            return pa.array([[{"item_id": i, "n_runs": n} for i, n in f.items()] for f in found], kind)
        return F.arrow_udf(search, "array<struct<item_id: bigint, n_runs: bigint>>").asNondeterministic()
    return index, make


def leaks(docs: DataFrame, benchmark: DataFrame, run_words: int = RUN_WORDS, block_bytes: int = BLOCK_BYTES) -> Column:
    """For a text column of ``docs``: the benchmark items it contains, as an array of ``item_id, n_runs``.

    ``benchmark`` has ``item_id`` and ``text``. An item is found by
    ``run_words`` template words in a row, at least half of them plain words;
    an item with fewer words (but six or more) is found as a whole. Shorter
    items are found where they make up a whole sentence or line. Those of four
    words or more, and longer ones with mostly numbers, units and names, are
    also found wherever their words stand in a row unchanged. Repeated items are found once for every row. Null texts and items
    without letters or digits match nothing, and an empty benchmark matches no
    text. A text without a match has an empty array.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    blocks = max(1, -(-(benchmark.agg(F.sum(size)).first()[0] or 0) // block_bytes))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for block in range(blocks):
        rows = benchmark.where(number == block).select(F.col("item_id").cast("bigint"), "text").collect()
        index, make = _lookup([tuple(r) for r in rows], run_words)
        found.append(make(docs.sparkSession.sparkContext.broadcast(index))(docs["text"].cast("binary")))
    return F.concat(*found)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``doc_id, item_id, n_runs`` for every document and each benchmark item found in it."""
    rows = docs.select(docs["doc_id"], F.explode(leaks(docs, benchmark, **options)).alias("leak"))
    return rows.select("doc_id", "leak.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all their columns."""
    return docs.where(F.size(leaks(docs, benchmark, **options)) == 0)
