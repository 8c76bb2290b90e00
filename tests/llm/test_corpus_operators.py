"""The corpus operators on small rows made up for the tests, against plain
Python versions."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm import (language, line_dedup, mixing, neighbours, packing, sharding, simhash,
                           token_files, tokens, topk, toxicity)
from tallyloom.operators import components
from tallyloom.session import scratch_folder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [None, "", " ", "\n", "a  b", "a\n\nb", "a \n b", "a \n", "a\tb\t c", "a\xa0 b", "\na ", "it's 'tis dog's.",
             "x,. y.\nZ", "́ é É", "<|endoftext|>", "a\0b", "1 23  4", "日本 語。", "word " * 9000]


def _docs(spark, texts, **more):
    """Documents with ids from 0, and more columns."""
    rows = [(i, t, *[v[i] for v in more.values()]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"{c} string" for c in more]]))


@pytest.mark.parametrize("name, spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_word_encoder_equals_the_tokenizer(name, spaces):
    encoder = tokens.WordEncoder(os.path.join(TOKENIZERS, name), spaces)
    for text in filter(None, ODD_TEXTS):
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, repr(text[:40])
    assert list(encoder.encode_all(ODD_TEXTS)) == [encoder.encode(text or "") for text in ODD_TEXTS]


@pytest.mark.parametrize("name, spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_words_are_remembered_without_the_marks_after_them(name, spaces):
    text = "Blume!!\nBlume$$$\nBlume\nÜbermut.\nÜbermut&&&\nÇa?!\nI'm'\nLJ''\nª*"
    encoder = tokens.WordEncoder(os.path.join(TOKENIZERS, name), spaces)
    ids, = encoder.encode_all([text])
    assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert {w for w in encoder if w[:1].isalpha()} == {"Blume", "Übermut", "Ça", "I'm", "LJ", "ª"}


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 3000])
def test_packed_ids_come_back(count):
    random_ids = np.random.default_rng(count)
    for ids in (random_ids.integers(0, 50_000, count), np.full(count, 2 ** 32 - 1), random_ids.zipf(1.3, count) % 2 ** 32):
        ids = ids.astype("u4")
        packed = token_files.pack(ids)
        assert (token_files.unpack(packed) == ids).all()
        assert (token_files.unpack(packed, count // 3, count - 5) == ids[count // 3:max(count // 3, count - 5)]).all()


def test_token_files_round_trip(spark):
    docs = _docs(spark, ODD_TEXTS).repartition(3)
    folder = scratch_folder(spark, "test-tokens")
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    token_files.write_token_files(docs, path, 0, folder)
    encoder, start = tokens.WordEncoder(path, True), 0
    for row, text in zip(token_files.read_token_files(spark, folder).orderBy("doc_id").collect(), ODD_TEXTS, strict=True):
        assert bytes(row["ids"]) == encoder.encode(text or "") + bytes(4)
        assert (row["start"], row["n_tokens"]) == (start, len(row["ids"]) // 4)
        start += row["n_tokens"]


def test_packing_places_every_id_once(spark):
    pieces = packing.pack_documents(_docs(spark, ODD_TEXTS * 3), os.path.join(TOKENIZERS, "word_bpe_49k.json"), 2, 256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    encoder = tokens.WordEncoder(os.path.join(TOKENIZERS, "word_bpe_49k.json"), False)
    for i, text in enumerate(ODD_TEXTS * 3):
        whole = b"".join(bytes(p["ids"]) for p in sorted(by_doc[i], key=lambda p: p["start"]))
        assert whole == encoder.encode(text or "") + np.array([2], "<u4").tobytes()
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == np.cumsum([0] + [p["length"] for p in own])[:-1].tolist()
        assert sum(p["length"] for p in own) <= 256


def test_differencing_balances_windows():
    sizes = np.random.default_rng(3).integers(1, 1000, 300)
    dealt = packing.difference(sizes, 20)
    sums = [sizes[w].sum() for w in dealt]
    assert sorted(i for w in dealt for i in w) == list(range(300)) and max(sums) - min(sums) < 50


def test_mix_meets_targets_and_limits(spark):
    pick = random.Random(1)
    sources = [pick.choice(["a", "a", "a", "b", "c", None]) for _ in range(2000)]
    docs = _docs(spark, ["w " * pick.randrange(0, 40) for _ in sources], source=sources, size=sources)
    mixed = mixing.mix_sources(docs, mixing.word_count("text"))
    rows = mixed.collect()
    assert len(rows) == 2000 and {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in mixed.collect()}
    total, sizes = sum(r["size"] for r in rows), Counter()
    for r in rows:
        sizes[r.source] += r["size"]
    # By weights 1, 2, 3, 1 no source is above three times its size but perhaps 'c' and 'b'.
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(total)
    for source, size in sizes.items():
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {size} and own[0].target <= 3 * size + 1e-6
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, rel=0.02)
        assert max(r.copies for r in own) <= 3
    assert mixing.repeated(mixed).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(docs.limit(0), mixing.word_count("text")).count() == 0


def test_lines_of_many_pages_go(spark):
    texts = [f"menu\nstory {i} has its own words\n\nend {i}" for i in range(20)] + ["menu", None, "", "same\npage"] + ["same\npage"] * 30
    docs = _docs(spark, texts, source=["s"] * len(texts), _site=["x"] * len(texts))
    rows = line_dedup.drop_boilerplate(docs.drop("_site"), ratio=0.3).orderBy("doc_id").collect()
    assert [r.text for r in rows[:20]] == [t.split("\n", 1)[1] for t in texts[:20]]
    # A page of nothing else loses its line too, and copies of a page make no boilerplate.
    assert [r.text for r in rows[20:]] == ["", *texts[21:]] and {r.lines_dropped for r in rows[:21]} == {1}
    assert line_dedup.drop_boilerplate(docs.drop("_site").limit(0)).count() == 0


def test_menus_go_and_copied_articles_stay(spark):
    menu, article = ["home", "news", "about"], [f"sentence {i}" for i in range(12)]
    plain = [f"own {i}\ntext {i}" for i in range(300)]
    with_menu = ["\n".join([*menu, f"page {i}"]) for i in range(8)]
    copies = ["\n".join([*article[:i], f"changed {i}", *article[i + 1:]]) for i in range(12)]
    texts = plain + with_menu + copies
    rows = line_dedup.drop_boilerplate(_docs(spark, texts, source=["s"] * len(texts))).orderBy("doc_id").collect()
    assert [r.text for r in rows] == plain + [f"page {i}" for i in range(8)] + copies


def test_shards_fit_and_hold_everything(spark):
    texts = ["x" * (i % 50) for i in range(600)] + [None, "y" * 5000]
    docs = _docs(spark, texts).union(spark.createDataFrame([(7000, "copy")] * 900, "doc_id long, text string"))
    rows = sharding.assign_shards(docs, 1000).collect()
    held = Counter()
    for r in rows:
        held[r.shard] += r.bytes
    assert len(rows) == 1502 and all(r.shard_bytes == held[r.shard] for r in rows)
    assert all(size <= 1000 or size == 5000 for size in held.values())
    bits = [s for s in held if "+" not in s]
    assert not any(a != b and b.startswith(a) for a in bits for b in bits)


def test_languages_of_held_out_texts(spark):
    words = {"de": "der die und nicht ist ein eine mit auf", "fr": "le la les des est une dans pour sur"}
    pick = random.Random(5)
    texts = [(lang, " ".join(pick.choice(w.split()) for _ in range(40))) for _ in range(60) for lang, w in words.items()]
    docs = _docs(spark, [t for _, t in texts] + [None, "", "123 !"], lang=[x for x, _ in texts] + ["de", None, "fr"])
    learned = language.learn_dictionaries(docs.where("doc_id < 60"))
    rows = language.identify_language(docs, learned).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == [x for x, _ in texts] + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in language.identify_language(docs, {}).collect()} == {"und"}


def _brute_groups(fps, most):
    groups = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= most and groups[b] < groups[a]:
                    groups[a], changed = groups[b], True
    return groups


def test_fingerprints_within_range_are_linked(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 16)  # so that crowded cells are compared in parts here
    pick, values = random.Random(2), []
    for _ in range(12):
        value = pick.getrandbits(64)
        for _ in range(12):
            for bit in pick.sample(range(64), pick.randrange(0, 4)):
                value ^= 1 << bit
            values.append(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    fps = spark.createDataFrame([(v,) for v in set(signed)], "fp long")
    roots = {r.node: r.root for r in components.connected_components(simhash.fingerprint_links(fps)).collect()}
    want = _brute_groups({v: v & (1 << 64) - 1 for v in set(signed)}, 3)
    assert {v: roots.get(v, v) for v in want} == want


def test_near_duplicates_keep_one(spark):
    long = " ".join(f"w{i}" for i in range(2000))
    texts = [None, "", long, long.upper() + " end", long, "one two", "two one"]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6}
    assert sorted(r.doc_id for r in simhash.keep_one(_docs(spark, texts)).collect()) == [0, 2, 5, 6]


def test_long_chains_are_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in components.connected_components(links).collect()} == {0}
    assert components.connected_components(links.limit(0)).count() == 0


def test_vector_searches_against_brute_force(spark):
    data = np.random.default_rng(4).normal(size=(600, 12)).astype("f4").tolist()
    data[50:90] = [data[0]] * 40
    rows = [*enumerate(data), (600, None), (601, [0.0] * 12), (602, [float("nan")] * 12), (603, [1.0, None] * 6), (0, data[0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    asked = F.col("vec_id") % 100 == 0
    x = np.array(data, "f8")
    near = neighbours.nearest_neighbours(vectors, asked).collect()
    best = topk.top_k_inner_product(vectors, asked).collect()
    whole = np.floor(np.vstack([x, np.zeros((1, 12))]) * 1024)
    ids = np.array([*range(600), 601])
    for query in range(0, 600, 100):
        far, score = np.sqrt(((x - x[query]) ** 2).sum(axis=1)), whole @ whole[query]
        want = [i for i in np.lexsort((range(600), far)) if i != query][:10]
        assert [r.vec_id for r in sorted(near, key=lambda r: r.rank) if r.query_id == query] == want
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:10]
        assert [(r.vec_id, r.score) for r in sorted(best, key=lambda r: r.rank) if r.query_id == query] == [
            (ids[i], score[i]) for i in order]
    for search in (neighbours.nearest_neighbours, topk.top_k_inner_product):
        assert search(vectors.limit(0), asked).count() == 0


def test_toxic_words_are_learned(spark):
    pick = random.Random(6)
    texts = [" ".join(pick.choices("sun rain wind snow cloud storm".split(), k=20)) + (" vile" if i % 4 == 0 else "") for i in range(200)]
    docs = _docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, i % 2, int(i % 4 == 0)) for i in range(120)] + [(5, None, None)], "doc_id long, odd int, toxic int")
    rows = toxicity.score_toxicity(docs, labels, ["odd", "toxic"]).orderBy("doc_id").collect()
    assert [r.p_toxic >= 0.5 for r in rows] == [i % 4 == 0 for i in range(200)] + [False, False]
    assert {r.p_toxic for r in toxicity.score_toxicity(docs, labels.limit(0), ["odd", "toxic"]).collect()} == {None}


def test_toxic_words_are_learned_whatever_their_ending(spark):
    pick = random.Random(7)
    # Made-up words; each marker stands in one text only.
    texts = [" ".join(pick.choices("sun rain wind snow cloud storm".split(), k=20)) + (f" vile{i}x vile{i}y" if i % 4 == 0 else f" calm{i}")
             for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(_docs(spark, texts), labels, ["toxic"]).orderBy("doc_id").collect()
    assert [r.p_toxic >= 0.5 for r in rows] == [i % 4 == 0 for i in range(200)]


def test_checksums_are_of_little_endian_ids(spark):
    ids = np.array([1, 2, 70000], "<u4").tobytes()
    assert spark.range(1).select(F.crc32(F.lit(bytearray(ids)))).first()[0] == zlib.crc32(ids)


def test_long_footers_go_completely(spark):
    footer = "\n".join(f"footer {i}" for i in range(300))
    texts = [f"page {i}\n{footer}" for i in range(50)] + [f"other {i}" for i in range(50)]
    rows = line_dedup.drop_boilerplate(_docs(spark, texts, source=["s"] * 100)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [t.split("\n")[0] for t in texts]


def test_dropped_lines_equal_a_plain_count(spark):
    pick = random.Random(8)
    lines = [f"line {i}" for i in range(40)]
    texts = ["\n".join([f"own {i}", *pick.sample(lines[:1 + i % 40], min(1 + i % 40, 2)), f"end {i}"]) for i in range(200)]
    sites = [pick.choice(["a", "b", None]) for _ in texts]
    pages, total = Counter(), Counter(sites)
    for text, site in zip(texts, sites):
        pages.update((site, line) for line in set(text.split("\n")))
    want = ["\n".join(x for x in text.split("\n") if pages[site, x] < 5 or pages[site, x] <= 0.1 * total[site])
            for text, site in zip(texts, sites)]
    rows = line_dedup.drop_boilerplate(_docs(spark, texts, source=sites), ratio=0.1).orderBy("doc_id").collect()
    assert [r.text for r in rows] == want and want != texts


# Texts made up to be hard to cut into words: special marks, letters that grow in lower case, random characters.
HARD = ["a<|endoftext|>b", "<|startoftext|> x", "İ, İ. İİ! x", "ẞ? ŉ, ǰ."] + [
    "".join(random.Random(i).choice(["a", "B", " ", "\n", ",", ".", "'", "s", "1", "é", "é", "İ", "ß", "中", "‍", "😀", "ﬁ", "Å"])
            for _ in range(60)) for i in range(300)]


@pytest.mark.parametrize("name, spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_ids_are_the_tokenizers_own(name, spaces):
    path = os.path.join(TOKENIZERS, name)
    plain, encoder = Tokenizer.from_file(path), tokens.WordEncoder(path, spaces)
    for text, ids in zip(HARD, encoder.encode_all(HARD), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_tiny_documents_are_dealt_in_bundles():
    sizes = np.array([1] * 1000 + [500, 3, 64])
    groups = packing.bundles(sizes, 64)
    assert sorted(i for g in groups for i in g) == list(range(1003)) and len(groups) < 20
    assert all(sizes[g].sum() >= 64 for g in groups[:-1]) and packing.bundles(sizes[:0], 64) == []


def test_columns_of_any_name_come_through(spark):
    clashing = ["_site", "_lines", "_source", "_class", "_start", "_hash", "_found", "_n", "_text", "c0", "a.b"]
    docs = _docs(spark, ["x y", None, "x y"], source=["s", None, "s"])
    for name in clashing:
        docs = docs.withColumn(name, F.lit(name))
    for result in (line_dedup.drop_boilerplate(docs), mixing.mix_sources(docs, mixing.word_count("text")),
                   mixing.repeated(mixing.mix_sources(docs, F.lit(1))), sharding.assign_shards(docs, 2),
                   language.identify_language(docs, {}), simhash.keep_one(docs)):
        rows = result.collect()
        assert rows and all(r[name] == name for r in rows for name in clashing)


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{c}{i}" for i in range(50)) for c in "abcde"]
    ids = [None, None, 7, 7, 8]
    docs = spark.createDataFrame([*zip(ids, texts), (8, texts[4]), (None, texts[0])], "doc_id long, text string")
    kept = simhash.keep_one(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted((i or 0, t) for i, t in zip(ids, texts))


def test_targets_are_shares_by_weight(spark):
    sizes = {"a": 900, "b": 500, "c": 100, None: 700}
    table = spark.createDataFrame([*sizes.items()], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    weights, targets = dict(zip(["a", "b", "c", None], [1, 2, 3, 1])), {}
    while len(targets) < 4:  # whoever is above three times its size stops there, and the rest is shared anew
        left = {s: w for s, w in weights.items() if s not in targets}
        unit = (sum(sizes.values()) - sum(targets.values())) / sum(left.values())
        over = {s: 3.0 * sizes[s] for s, w in left.items() if w * unit > 3 * sizes[s]}
        targets.update(over or {s: w * unit for s, w in left.items()})
    assert found == pytest.approx(targets) and targets["c"] == 300


def test_fingerprint_bits_are_majorities():
    for text in ("", "One", "a B c", "a b c a b c a b c d", " ".join(f"w{i % 7}" for i in range(90))):
        words = text.lower().split()
        runs = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
        hashes = [xxhash.xxh64_intdigest(" ".join(r), 42) for r in runs]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % 2 ** 64 == want


def test_sequences_are_nearly_full(spark):
    pick = random.Random(2)
    docs = _docs(spark, ["sun " * pick.randrange(1, 700) for _ in range(400)]).coalesce(1)
    pieces = packing.pack_documents(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json"), 2, 4096).collect()
    assert sum(p["length"] for p in pieces) / (4096 * len({p["sequence_id"] for p in pieces})) > 0.95


def test_searches_of_many_leaves_and_groups(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", 60)
    monkeypatch.setattr(topk, "BLOCK", 16)
    monkeypatch.setattr(topk, "BLOCKS", 20)
    monkeypatch.setattr(topk, "QUERIES", 10)
    pick = np.random.default_rng(5)
    x = (pick.normal(size=(40, 8))[np.arange(4000) % 40] * 4 + pick.normal(size=(4000, 8))).astype("f4")
    vectors = spark.createDataFrame([*enumerate(x.tolist())], "vec_id long, embedding array<float>")
    asked, whole, hits = F.col("vec_id") % 100 == 0, np.floor(x.astype("f8") * 1024), 0
    near, best = defaultdict(set), defaultdict(list)
    for r in neighbours.nearest_neighbours(vectors, asked).collect():
        near[r.query_id].add(r.vec_id)
    for r in topk.top_k_inner_product(vectors, asked).orderBy("query_id", "rank").collect():
        best[r.query_id].append((r.vec_id, r.score))
    for query in range(0, 4000, 100):
        far = ((x.astype("f8") - x[query]) ** 2).sum(axis=1)
        far[query] = np.inf
        hits += len(near[query] & set(np.argsort(far)[:10].tolist()))
        score = whole @ whole[query]
        score[query] = -np.inf
        assert best[query] == [(i, score[i]) for i in np.lexsort((np.arange(4000), -score))[:10].tolist()]
    assert hits >= 0.9 * 400


def test_clustered_vectors_need_few_leaves():
    pick = np.random.default_rng(6)
    centres = pick.normal(size=(64, 16)) * 5
    for spread, most in ((0.3, 0.1), (50, 1)):
        sample = (centres[np.arange(4096) % 64] + spread * pick.normal(size=(4096, 16))).astype("f4")
        forest = neighbours.fit_forest(sample, 8, 5)
        assert 0 < neighbours.leaves_to_visit(forest, sample, 10, 0.97) <= most * 8 * 32
    assert neighbours.leaves_to_visit(forest, sample[:1], 10, 0.97) == 8 * 32
