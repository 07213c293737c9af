"""The jobs over stored tables, column by column, on tables with nulls and repeated rows."""

import hashlib
import os
import re
import zlib

import pytest
from tokenizers import Tokenizer

from shelfwise.llm import queries, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def by_id(df):
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_mix_takes_no_document_more_than_twice(spark, folder, texts):
    found = by_id(queries.mix_sources(spark, folder))
    assert {i: r["size"] for i, r in found.items()} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    assert all(0 <= r.taken <= 2 * r["size"] for r in found.values())


def test_fingerprints_cover_every_document(spark, folder, texts):
    found = by_id(queries.near_duplicates(spark, folder))
    assert found.keys() == texts.keys()
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) and r.component_id <= i for i, r in found.items())


def test_archived_pages_keep_size_and_digest(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = by_id(queries.archive_pages(spark, folder))
    last = {payload: max(i for i, p in pages.items() if p == payload) for payload in set(pages.values())}
    for i, payload in pages.items():
        response = last[payload] == i
        assert tuple(found[i])[:5] == (i, len(payload), warc.sha1_base32(payload), "response" if response else "revisit",
                                       None if response else last[payload])


def test_quality_rejects_short_and_repetitive_texts(spark, folder, texts):
    found = by_id(queries.judge_documents(spark, folder))
    for i, text in texts.items():
        words, r = WORD.findall(text), found[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.base_failed == (len(words) < 50 or 100 * r.n_repeat_words > 50 * len(words)) and not (r.base_failed and r.kept)


def test_shards_are_even_and_gapless(spark, folder, texts):
    found = by_id(queries.shard_by_bytes(spark, folder))
    shards = {}
    for i, text in texts.items():
        r = found[i]
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        shards.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values()) and max(shards) <= 23


def test_token_counts_are_those_of_the_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = by_id(queries.count_tokens(spark, folder))
    for i, text in texts.items():
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len(text.encode()), n, n > 2048)


def test_repeated_passages_are_cut_out(spark, folder, texts):
    words = {i: WORD.findall(t) for i, t in texts.items()}
    places = {}
    for i, held in words.items():
        for at in range(len(held) - 34):
            places.setdefault(tuple(held[at:at + 35]), []).append((i, at))
    gone = {i: set() for i in words}
    for group in places.values():
        for i, at in group if len(group) > 1 else ():
            gone[i].update(range(at, at + 35))
    found = by_id(queries.remove_repeated_passages(spark, folder))
    for i, held in words.items():
        kept = " ".join(w for at, w in enumerate(held) if at not in gone[i])
        assert tuple(found[i])[1:4] == (len(held), len(gone[i]), hashlib.sha256(kept.encode()).hexdigest())
