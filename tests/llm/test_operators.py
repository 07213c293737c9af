"""Each operator against a brute-force version, an exact round trip or held-out labels, on small and odd rows."""

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from shelfwise.llm import (
    boosting, components, decontamination, language, mixing, quality, queries, repeats, sharding, simhash, token_counts,
    training_order, warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, size int, DOC int"


def prose(seed, n, vocabulary="ba be bo da de do ka ke ko la le lo ma me mo na ne no".split()):
    rng = random.Random(seed)
    return " ".join(rng.choice(vocabulary) + rng.choice(vocabulary) for _ in range(n))


def odd_texts():
    """Made-up texts: nulls, blanks, repeats, copies, near copies and a long one."""
    long = prose(1, 3000)
    passage = prose(2, 60)
    return [None, None, "", " \t\n", "one", "one two", "a b c", *["a " * 40] * 2, long, long.replace("ba", "BA", 1), long,
            prose(3, 80) + " " + passage, passage + "\n" + prose(4, 80), "é \x85 x", prose(5, 100), prose(5, 99) + " zz"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, [None, "b", "a"][i % 3], 0, 0) for i, t in enumerate(odd_texts())]
    rows += [(None, "no id", None, None, None, None), rows[9], rows[9]]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return WORD.findall(text or "")


def test_fingerprints_and_groups_match_brute_force(docs):
    def fingerprint(text):
        found = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        found = words(found)
        shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = docs.collect()
    prints = [fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 3) for p in prints]
    ids = defaultdict(list)
    for row, g in zip(rows, group):
        ids[g] += [row.doc_id] if row.doc_id is not None else []
    expected = Counter((r.doc_id, f"{p:016x}", min(ids[g], default=None)) for r, p, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash.near_duplicate_groups(docs).collect())) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(
        min(v) for v in ids.values() if v)


@pytest.mark.parametrize("node_size", [8, 2048])
def test_index_finds_every_close_pair(spark, node_size):
    rng = random.Random(7)
    codes = {rng.getrandbits(64) for _ in range(150)}
    for code in list(codes)[:60]:
        for _ in range(5):
            code ^= 1 << rng.randrange(64)
            codes.add(code)
    codes = sorted(codes)
    ranks = simhash.gray_rank(np.array(codes, np.uint64)).view(np.int64).tolist()
    links = simhash.link_fingerprints(spark.createDataFrame([(r,) for r in ranks], "r bigint"), 3, node_size)
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    parent = list(range(len(codes)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= 3:
                parent[find(i)] = find(j)
    groups = lambda key: {frozenset(g) for g in _group(range(len(codes)), key)}
    assert groups(lambda i: roots.get(ranks[i], ranks[i])) == groups(find)


def _group(items, key):
    found = defaultdict(list)
    for item in items:
        found[key(item)].append(item)
    return found.values()


def test_components_of_chains_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(2, 1), (5, 5), (100, 90), (90, 100), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.node: r.root for r in found.collect()} == {**{i: 1 for i in range(1, 41)}, 90: 90, 100: 90}


def test_mix_meets_targets_and_repeats_itself(spark, docs):
    rows = [r.asDict(recursive=True) for r in mixing.mix(docs, block_words=4).collect()]
    assert len(rows) == docs.count()
    size, target, taken = Counter(), {}, Counter()
    for r in rows:
        source = r["doc"]["source"]
        assert r["size"] == len(words(r["doc"]["text"]))
        assert 0 <= r["first_pass"] <= r["size"] and r["second_pass"] <= r["first_pass"]
        size[source] += r["size"]
        taken[source] += r["first_pass"] + r["second_pass"]
        target[source] = r["target"]
    total, weights = 1.5 * sum(size.values()), {"a": 5, "b": 2, None: 1}
    open_, rest = set(size), total
    while full := {s for s in open_ if rest * weights[s] / sum(weights[o] for o in open_) > 2 * size[s]}:
        open_ -= full
        rest = total - sum(2 * size[s] for s in size if s not in open_)
    for s in size:
        expected = rest * weights[s] / sum(weights[o] for o in open_) if s in open_ else 2 * size[s]
        assert target[s] == pytest.approx(expected)
        assert abs(taken[s] - expected) <= 4
    again = mixing.mix(docs.repartition(5), block_words=4).select("doc.doc_id", "first_pass", "second_pass")
    assert Counter(map(tuple, again.collect())) == Counter((r["doc"]["doc_id"], r["first_pass"], r["second_pass"]) for r in rows)
    mixed = mixing.mixed_documents(docs, block_words=4)
    assert mixed.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_every_shard_is_mixed_to_the_weights(spark):
    docs = spark.createDataFrame([(i, prose(i, 1 + i % 50), "abc"[i % 7 % 3]) for i in range(300)], "doc_id bigint, text string, source string")
    rows = mixing.mix(docs, block_words=4, shards=5).collect()
    assert all(sum(p.words for p in r.pieces) == r.first_pass + r.second_pass for r in rows)
    targets = {r.doc.source: r.target for r in rows}
    got = Counter()
    for r in rows:
        for piece in r.pieces:
            got[r.doc.source, piece.shard] += piece.words
    assert {shard for _, shard in got} == set(range(5))
    assert all(abs(got[source, shard] - target / 5) <= 8 for source, target in targets.items() for shard in range(5))


def test_block_quotas_follow_highest_quotients(spark):
    targets = {"a": 503.0, "b": 211.0, "c": 97.0, "d": 3.0, "e": 0.0}
    quotas = mixing.block_quotas(spark.createDataFrame(list(targets.items()), "source string, target double"), 10, 4)
    got = {(r.source, r.shard): r.blocks for r in quotas.collect()}
    ranked = sorted(((t / (2 * k - 1), s) for s, t in targets.items() for k in range(1, 90)), reverse=True)
    for upto in range(1, 5):
        house = round(sum(targets.values()) / 10 * upto / 4)
        won = Counter(s for _, s in ranked[:house])
        assert {s: sum(got.get((s, i), 0) for i in range(upto)) for s in "abcd"} == {s: won[s] for s in "abcd"}


def test_archives_round_trip(spark):
    rows = [(1, "http://a/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "v", ""),
            (None, "w", "w"), (5, "l", "long " * 9000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = warc.archive_round_trip(pages).collect()
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    assert Counter((r.page_id, r.payload_digest, r.record_type, r.refers_to, r.payload_bytes) for r in got) == Counter(
        (i, digest(h), "revisit" if ref else "response", ref, len((h or "").encode()))
        for i, h, ref in [(1, rows[0][2], 2), (2, rows[0][2], 2), (2, rows[0][2], None), (3, None, 4), (4, "", None),
                          (None, "w", None), (5, rows[-1][2], None)])
    assert {r.payload.decode() for r in got if r.record_type == "response"} == {h or "" for _, _, h in rows}
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_archives_are_bounded_by_bytes(spark, tmp_path):
    pages = spark.createDataFrame([(i, None, prose(i, 400)) for i in range(200)], "page_id bigint, url string, html string").coalesce(1)
    warc.write_archives(pages, f"{tmp_path}/archives", pack_bytes=2000)
    sizes = [f.stat().st_size for f in (tmp_path / "archives").glob("part-*")]
    assert len(sizes) > 3 and max(sizes) < warc.PACKS_PER_FILE * 4000
    assert {(r.page_id, r.payload.decode()) for r in warc.read_archives(spark, f"{tmp_path}/archives").collect()} == {
        (r.page_id, r.html) for r in pages.collect()}


def test_long_records_are_joined_and_damage_is_found():
    payload = random.Random(1).randbytes(5000)
    archive = warc.record_members(1, "u", payload, segment_bytes=700) + warc.record_members(2, "v", b"x")
    found = list(warc.read_records(archive))
    assert [f["page-id"] for f, _ in found] == ["1", "2"] and found[0][1].endswith(payload)
    with pytest.raises(ValueError):
        list(warc.read_records(archive[:-5]))


def test_counts_match_brute_force():
    def brute(text):
        found = words(text)
        runs = Counter(tuple(found[i:i + 3]) for i in range(len(found) - 2))
        inside = {k for i in range(len(found) - 2) if runs[tuple(found[i:i + 3])] > 1 for k in range(i, i + 3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(inside))
    texts = odd_texts() + ["x y\nx y\n\n \n x y", "a b c a b c", "<#>$ é"]
    assert [quality.text_counts(t if t is None else t.encode())[:5] for t in texts] == [brute(t) for t in texts]


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3))
    y = (x[:, 0] - x[:, 1] + 0.3 * np.sin(9 * x[:, 2]) > 0) * 1
    trees = boosting.fit_trees(x[:2000], y[:2000], [1, -1, 0])
    assert ((trees.score(x[2000:]) > 0) == y[2000:]).mean() > 0.9
    for feature, direction in ((0, 1), (1, -1)):
        grid = x[:100].repeat(20, 0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 20), 100)
        assert (np.diff(trees.score(grid).reshape(100, 20)) * direction >= -1e-9).all()
    assert len(set(boosting.fit_trees(x[:0], y[:0], [0, 0, 0]).score(x))) == 1


def test_quality_rules_separate_labelled_texts(spark):
    """Shouted and symbol-laden texts are made up for the test."""
    rows = [(i, prose(i, 90) if i % 2 else prose(i, 90).replace(" ", "### ").upper(), i % 2) for i in range(80)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(100, None), (101, "short"), (102, "x y z " * 30)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:50]] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    kept = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge_quality(docs, labels).collect()}
    assert all(kept[i] == (False, bool(q)) for i, _, q in rows)
    assert kept[100] == kept[101] == kept[102] == (True, False)
    free = quality.judge_quality(docs, labels.limit(0)).where("not base_failed")
    assert free.where("kept").count() == free.count() == 80


def test_shards_have_equal_bytes_and_gapless_slots(spark, docs):
    many = spark.createDataFrame([(i, prose(i, 5 + i % 40)) for i in range(900)] + [(0, "same")] * 9 + [(None, None)],
                                 "doc_id bigint, text string")
    for table, shards in ((many, 6), (docs, 24), (docs.limit(0), 3)):
        rows = sharding.shard_documents(table, shards).collect()
        assert Counter(r.doc.doc_id for r in rows) == Counter(r.doc_id for r in table.collect())
        for of in _group(rows, lambda r: r.shard):
            assert sorted(r.slot for r in of) == list(range(len(of)))
        if table is many:
            sizes = [sum(r["size"] for r in of) for of in _group(rows, lambda r: r.shard)]
            assert len(sizes) == shards and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)


def test_training_order_is_a_permutation_of_all_tokens(spark, docs, tmp_path):
    for total in (1, 2, 3, 100, 4097):
        slots = training_order.feistel_slots(np.arange(total), total, 5)
        assert sorted(slots.tolist()) == list(range(total))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    folder = str(tmp_path / "shards")
    total = training_order.write_training_order(docs, folder, ranks, sequence_tokens=64, rows_per_shard=16)
    manifest = training_order.training_manifest(spark, folder, sequence_tokens=64, rows_per_shard=16)
    assert sorted(r.slot for r in manifest.collect()) == list(range(total))
    encoding = training_order.bpe_encoding(ranks)
    expected = Counter(t for r in docs.collect() for t in encoding.encode_ordinary(r.text or ""))
    got = Counter()
    for name in os.listdir(folder):
        if name.startswith("part-"):
            rows = training_order.read_sequences((tmp_path / "shards" / name).read_bytes(), 64)
            got.update(rows.ravel().tolist())
    del got[training_order.END_OF_TEXT]
    assert got == expected


def test_long_documents_have_one_end(spark, tmp_path):
    """Sequences put back from their slots give every document whole and in order."""
    ranks = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    encoding, texts = training_order.bpe_encoding(ranks), [prose(1, 4000), "short", prose(2, 3000)]
    folder = str(tmp_path / "shards")
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    total = training_order.write_training_order(docs, folder, ranks, sequence_tokens=64, rows_per_shard=16)
    shards = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    stored = np.concatenate([training_order.read_sequences((tmp_path / "shards" / n).read_bytes(), 64) for n in shards])
    tokens = stored[training_order.feistel_slots(np.arange(total), total, 1)].ravel().tolist()
    expected = [t for text in texts for t in [*encoding.encode_ordinary(text), training_order.END_OF_TEXT]]
    assert tokens[:len(expected)] == expected
    assert set(tokens[len(expected):]) <= {training_order.END_OF_TEXT} and len(tokens) - len(expected) < 64


def test_training_order_keeps_no_shuffled_sequences(spark, tmp_path):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().iterator()
        found = set()
        while files.hasNext():
            found.add(files.next().getPath())
        return {f for f in found if os.path.basename(f).startswith("shuffle_")}

    ranks, earlier = queries.tokenizer_file("byte_bpe_50k.tiktoken"), shuffled()
    docs = spark.createDataFrame([(prose(n, 2000),) for n in range(60)], "text string")
    total = training_order.write_training_order(docs, str(tmp_path / "shards"), ranks, sequence_tokens=64, rows_per_shard=512)
    assert total > 5 * 512
    left = sum(os.path.getsize(f) for f in shuffled() - earlier if os.path.exists(f))
    assert left < 0.1 * 2 * 64 * total


@pytest.mark.parametrize("common", [5, 1 << 17])
def test_token_counts_match_the_tokenizer(spark, docs, common):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    more = ["a<|endoftext|>b it's we'LL x2²³", "ΑΣ Σ. İstanbul café 日本語 😀😀", "!!'s 'S'T don't"]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(more)), "doc_id bigint, text string"))
    with open(path, "rb") as file:
        got = token_counts.token_counts(table, file.read(), common).collect()
    tokenizer = Tokenizer.from_file(path)
    assert Counter(map(tuple, got)) == Counter(
        (r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids))
        for r in table.collect())


def overlapping_passages():
    """Made-up texts cut from one another at any word, some with a changed word, and one word said over and over."""
    rng, base = random.Random(6), prose(6, 400).split()
    texts = []
    for n in range(60):
        a, size = rng.randrange(360), rng.randrange(30, 120)
        part = base[a:a + size]
        if n % 3 == 0:
            part[rng.randrange(len(part))] = "changed"
        texts.append(" ".join(prose(100 + n, rng.randrange(20)).split() + part + prose(200 + n, rng.randrange(20)).split()))
    return [*texts, "again " * 90, "x " + "again " * 40]


@pytest.mark.parametrize("overlapping", [False, True])
def test_repeats_match_brute_force(spark, docs, overlapping):
    if overlapping:
        docs = spark.createDataFrame(list(enumerate(overlapping_passages())), "doc_id bigint, text string")
    rows = docs.collect()
    texts = [words(r.text) for r in rows]
    runs = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    expected = Counter()
    for row, w in zip(rows, texts):
        gone = {k for i in range(len(w) - 34) if runs[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        expected[row.doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    for table in (docs, docs.repartition(7)):
        got = repeats.remove_repeats(table).select("doc.doc_id", "n_words", "n_removed", "kept")
        assert Counter(map(tuple, got.collect())) == expected
    assert repeats.remove_repeats(docs.limit(0)).isEmpty()


def test_benchmark_leaks_and_changed_parameters(spark):
    """The questions and their variants are made up for the test."""
    item = "Ann has 12 apples and gives Tom 5 apples, how many apples does Ann keep for the long winter?"
    texts = [f"So it goes. {item} And so on.", item.replace("Ann", "Eva").replace("Tom", "Max").replace("12", "31"),
             item.replace("Tom", "Ann"), item.lower(), "Ann has a cat and Tom has a dog and they all live in a house", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id bigint, text string")
    for block in (1 << 20, 40):
        found = decontamination.benchmark_leaks(docs, bench, block_bytes=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} >= {(0, 7), (1, 7), (3, 7)}
        assert not {r.doc_id for r in found} & {4, 5, 6}
    slots = decontamination.BenchmarkIndex([(7, "Ann met Tom and then Ann left")], 7)
    templates = decontamination.Templates()
    assert slots.matches(b"Eva met Max and then Eva left", templates)
    assert not slots.matches(b"Eva met Max and then Max left", templates)
    clean = decontamination.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and {4, 5, 6} <= {r.doc_id for r in clean.collect()}


def test_short_and_number_heavy_items_are_found(spark):
    """The questions and the texts that hold them are made up for the test."""
    items = ["What is 7 times 8?", "1, 4, 9, 16, 25, 36, what comes next?", "?!",
             "he buys three pens and gives two hundred pens to the school, how many are left?",
             "three friends share a big cake among them", "Ann Tom Eva Max Kim Lee met Joe"]
    texts = [f"Quiz: {items[0]} Think.", f"So: {items[1].upper()}", "What is 7 times 9? 1, 4, 9, 16, 25, 37, what comes next?", "?!",
             items[3].replace("three", "twenty-one").replace("two hundred", "5"), items[3].replace("three", "nine"), f"Question two\n{items[4]}",
             items[5], None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert found == {(0, 0), (1, 1), (2, 0), (4, 3), (5, 3), (6, 4), (7, 5)}


def test_items_of_few_words_are_whole_sentences(spark):
    """Made-up answers and questions: common words alone give no document away."""
    bench = spark.createDataFrame([(1, "yes"), (2, "42"), (3, "Who is Ann?"), (4, "yes")], "item_id bigint, text string")
    texts = ["Oh yes, they said yes to it.", "It took 42 days.", "17\nWho is Tom? He is Ann.", "no\n Yes! \nno", "a b c. Who is Ann? d", "42"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert found == {(3, 1), (3, 4), (4, 3), (5, 2)}


def test_languages_on_held_out_texts_and_mixtures(spark):
    """Two languages made up from different syllables."""
    a, b = "ba be bo da de do".split(), "ki ku ri ru ti tu".split()
    texts = [(prose(i, 60, a if i % 2 else b), "aa" if i % 2 else "bb") for i in range(60)]
    profiles = language.fit_profiles(spark.createDataFrame(texts[:40] + [(None, "aa"), ("x", None)], "text string, lang string"))
    mixed = prose(90, 70, a) + " " + prose(91, 30, b)
    rows = texts[40:] + [(mixed, "aa"), (None, "und"), ("12 !!", "und"), ("", "und")]
    found = language.identify_languages(spark.createDataFrame(rows, "text string, Score string"), profiles).collect()
    assert [r.lang_pred for r in found] == [lang for _, lang in rows]
    assert found[20].score == pytest.approx(0.7, abs=0.02) and found[21].score == 0
    nothing = language.fit_profiles(spark.createDataFrame([], "text string, lang string"))
    assert language.identify_languages(spark.createDataFrame(rows, "text string, lang string"), nothing).first().lang_pred == "und"


def test_rare_languages_are_learned_beside_large_ones(spark):
    """Texts made up from different syllables; one of them stands for half of all rows."""
    common = [(prose(i, 30, "ba be bo da de do".split()), "aa") for i in range(1000)]
    rare = [(prose(i, 30, "ki ku ri ru ti tu".split()), "bb") for i in range(5)]
    schema = "text string, lang string"
    for bounds in ({"most_documents": 20}, {"most_trigrams": 9}):
        found = []
        for copies in (0, 1000):
            table = spark.createDataFrame(common + common[:1] * copies + rare, schema)
            profiles = language.fit_profiles(table, **bounds)
            assert profiles.languages == ["aa", "bb"]
            found.append({gram: profiles.log_probabilities[:, i].tolist() for gram, i in profiles.columns.items()})
        assert found[0] == found[1]
        predicted = language.identify_languages(spark.createDataFrame(common[:20] + rare, schema), profiles).collect()
        assert all(r.lang_pred == r.lang for r in predicted)
    assert len(found[0]) == 18
