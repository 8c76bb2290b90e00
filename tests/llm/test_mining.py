"""Phrases, URL rules and hard negatives on small rows made up for the tests,
against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import negatives, phrases, url_rules


def _plain_collocations(docs, least, most):
    """Counts every phrase in memory."""
    counts, out = defaultdict(Counter), []
    for lang, text in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        n, rows = sum(c for w, c in f.items() if len(w) == 1), []
        frequent = {w: c for w, c in f.items() if len(w) > 1 and c >= least}
        for w, a in frequent.items():
            if any(len(v) > len(w) and c >= a and any(v[i:i + len(w)] == w for i in range(len(v))) for v, c in frequent.items()):
                continue
            score, _, l, r = min((1000 * a * n // (f[w[:k]] * f[w[k:]]), k, f[w[:k]], f[w[k:]]) for k in range(1, len(w)))
            rows.append((-score, -a, " ".join(w).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most])]
    return sorted(out)


@pytest.mark.parametrize("crowded", [1 << 18, 40])
def test_collocations_equal_a_plain_count(spark, monkeypatch, crowded):
    monkeypatch.setattr(phrases, "CROWDED", crowded)
    pick = random.Random(4)
    words = ["the", "The", "of", "new", "york", "city", "été", "a\0b", "\x0e", "東京"]
    texts = ["".join(pick.choice(words) + pick.choice([" "] * 8 + ["  ", "\t", ". ", "\n", ",", "\r\n"]) for _ in range(300))
             for _ in range(40)]
    texts += ["New York City of the"] * 30 + [None, "", " ", "...", "word", "x " * 3000]
    docs = [(pick.choice(["en", "fr", None]), t) for t in texts]
    rows = phrases.collocations(spark.createDataFrame(docs, "lang string, text string").repartition(5), 20, 60).collect()
    want = _plain_collocations(docs, 20, 60)
    assert sorted(map(tuple, rows)) == want and len(want) > 60


def test_no_texts_have_no_collocations(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(docs).count() == 0


def test_equal_parts_are_counted_to_any_depth():
    pick = np.random.default_rng(2)
    words, counts = pick.integers(0, 3, (500, 5)), pick.integers(1, 4, 500)
    words[pick.random(500) < 0.3, 3:] = -1
    want = Counter()
    for row, n in zip(words.tolist(), counts.tolist()):
        for depth in range(1, 6):
            if row[depth - 1] >= 0:
                want[tuple(row[:depth])] += n
    found = {tuple(words[row, :depth].tolist()): n for row, depth, n in phrases.frequent_prefixes(words, counts, 12)}
    assert found == {p: n for p, n in want.items() if n >= 12}


RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/", "block"),
         ("com/", "allow"), ("a.com/x", "allow"), ("net", "block")]
URLS = [None, "", "no scheme.org/", "http://Example.ORG/es/1", "http://www.example.org/en/12?q=http://b.com/", "http://x.org",
        "https://x.org/", "ftp://myexample.org/es/", "http://a.com/xyz", "http://b.a.com/y", "http://acom/", "http://c.net#x",
        "http://c.net?x/y", "http://.com/", "x://y://com/", "http://a.com/x" + "y" * 5000]


def _plain_verdict(url):
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(rule), rule) for rule, _ in RULES
               if (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0])) and path.startswith(rule[len(rule.split("/")[0]):])]
    rule = max(fitting, default=(0, None))[1]
    return host, path, rule, "block" if (rule, "block") in RULES else "allow"


def test_urls_are_judged_by_the_longest_rule(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "RULES", 2)
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    pages = spark.createDataFrame([(i, u, "mine", "c") for i, u in enumerate(URLS)], "page_id long, url string, found string, host string")
    rows = url_rules.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [_plain_verdict(u) for u in URLS]
    assert {r.found for r in rows} == {"mine"}
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_whole_texts_settle_equal_digests(tmp_path, monkeypatch):
    monkeypatch.setattr(url_rules, "_digest", lambda text: len(text))
    rules = ["-aa", "-bb", "+cc", "-ddd"]
    path = tmp_path / "rules"
    path.write_bytes(url_rules.DigestArray.pack([(len(r) - 1, r) for r in rules]))
    assert sorted(url_rules.DigestArray(str(path)).find(["cc", "zz", "aa", "ddd", "eeee"])) == [(0, "+"), (2, "-"), (3, "-")]


def _plain_negatives(rows, every):
    rows = {i: (np.floor(256 * np.array(v, "f4").astype("f8")), label) for i, v, label in rows
            if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a, (vector, label) in rows.items():
        if a % every:
            continue
        scored = sorted((-int(v @ vector), i) for i, (v, _) in rows.items() if i != a)
        for s, p in [x for x in scored if rows[x[1]][1] == label][:5]:
            fitting = [(n, t) for t, n in scored if rows[n][1] != label and 50 * -s <= 100 * -t <= 95 * -s][:3]
            out += [(a, p, rank + 1, n, -s, -t) for rank, (n, t) in enumerate(fitting)]
    return sorted(out)


@pytest.mark.parametrize("clusters", [0, 5])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, clusters):
    monkeypatch.setattr(negatives, "ROWS", 200)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    monkeypatch.setattr(negatives, "SAMPLE", 300)
    pick = np.random.default_rng(7)
    centres = pick.normal(size=(max(1, clusters), 12)) * 3
    vectors = [(centres[i % len(centres)] * bool(clusters) + pick.normal(size=12)).astype("f4").tolist() for i in range(900)]
    rows = [(i, v, int(pick.integers(4))) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[50], i % 4) for i in range(40)]
    rows += [(2000, None, 1), (2010, [None] * 12, 1), (2020, [float("nan")] * 12, 1), (2030, vectors[0], None), (2040, [0.0] * 12, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = negatives.hard_negatives(table.union(table.limit(3)), F.col("vec_id") % 10 == 0).collect()
    want = _plain_negatives(rows, 10)
    assert sorted(map(tuple, found)) == want and len(want) > 300


def test_no_vectors_have_no_negatives(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(table, F.lit(True)).count() == 0


def test_clustered_cells_are_skipped():
    pick = np.random.default_rng(1)
    vectors = np.repeat(pick.normal(size=(10, 8)) * 50, 200, axis=0) + pick.normal(size=(2000, 8))
    books = [negatives.fit_codebook(half) for half in np.split(vectors, 2, axis=1)]
    index = negatives.MultiIndex(np.arange(2000), np.zeros(2000), vectors, books)
    query, visited = vectors[0], 0
    (ids, scores), = index.best(query, np.ones(2000, bool), [(-np.inf, np.inf)], 10)
    assert scores.tolist() == np.sort(vectors @ query)[::-1][:10].tolist()
    for bound, rows in index.cells(query):
        if bound < scores[-1]:
            break
        visited += rows.stop - rows.start
    assert visited < 800
