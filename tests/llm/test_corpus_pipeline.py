"""The pipeline, its stages and the corpus queries: what they keep and return."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from tallyloom.llm import queries

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"word{i}" for i in range(400)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents and labels made up for the tests: every tenth is
    toxic, each page of source 's0' has a footer, and 200 to 209 are copies."""
    pick = random.Random(3)
    rows = []
    for i in range(240):
        text = " ".join(pick.choices(WORDS, k=80)) + (" vile slur" if i % 10 == 0 else "")
        source = f"s{i % 4}"
        rows.append([i, text + ("\nall rights reserved" if source == "s0" else ""), "en", source, 0])
    for i in range(200, 210):
        rows[i][1] = rows[201][1]
    for row in rows:
        row[4] = len(row[1])
    rows += [[240, None, None, None, None], [241, "", "en", "s1", 0], [242, "x " * 20_000, "en", "s1", 40_000], rows[5]]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(i, 1, int(i % 10 == 0 and not 200 <= i < 210)) for i in range(0, 240) if i % 10 == 0 or i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def test_stages_keep_what_they_should(spark, corpus):
    stages = dict(corpus_pipeline.STAGES)
    assert [*stages] == ["toxicity", "line dedup", "near-duplicates", "mixing", "packing"]
    docs = spark.read.parquet(os.path.join(corpus, "documents.parquet"))

    def apply(name: str, given):
        out = stages[name](spark, given, corpus)
        assert out.columns == docs.columns
        return out, out.collect()

    clean, rows = apply("toxicity", docs)
    assert Counter(r.doc_id for r in rows) == Counter(
        r.doc_id for r in docs.collect() if r.text is None or "vile" not in r.text)
    lines, rows = apply("line dedup", clean)
    assert len(rows) == clean.count() and not any("rights" in (r.text or "") for r in rows)
    assert all(r.n_chars == len(r.text) for r in rows if r.source == "s0")
    single, rows = apply("near-duplicates", lines)
    ids = Counter(r.doc_id for r in rows)
    assert max(ids.values()) == 1 and sum(200 <= i < 210 for i in ids) == 1 and {5, 240, 242} <= set(ids)
    _, rows = apply("mixing", single)
    assert {r.doc_id for r in rows} <= set(ids) and max(Counter(r.doc_id for r in rows).values()) <= 3


def test_pipeline_packs_all_that_is_mixed(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    held = Counter()
    for p in pieces:
        held[p.sequence_id] += p.length
    assert pieces and max(held.values()) <= 4096
    assert not {p.doc_id for p in pieces} & {i for i in range(0, 200, 10)}


def test_no_documents_give_no_sequences(spark, corpus, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(os.path.join(corpus, f"{table}.parquet")).limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


RESULTS = {
    "source_mix": "doc_id size source_size target taken",
    "token_file_index": "doc_id start n_tokens ids_crc32",
    "nearest_vectors": "query_id rank vec_id score",
    "toxic_documents": "doc_id p_junk p_toxic toxic",
    "site_line_dedup": "doc_id source text lines_dropped",
    "document_shards": "doc_id bytes shard shard_bytes",
    "document_languages": "doc_id held_out lang_pred score",
    "near_duplicate_groups": "doc_id fingerprint component_id",
    "packed_pieces": "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    "best_inner_products": "query_id rank vec_id score",
    "phrase_collocations": "lang rank phrase a l r n score",
    "judged_urls": "page_id host path rule verdict",
    "mined_negatives": "anchor_id positive_id rank negative_id positive_score negative_score",
}


@pytest.mark.parametrize("name", RESULTS)
def test_queries_return_a_row_for_each_document(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = getattr(queries, name)(spark, folder)
    assert found.columns[:len(RESULTS[name].split())] == RESULTS[name].split()
    rows = found.collect()
    if found.columns[0] == "doc_id" and name != "packed_pieces":
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    elif name != "phrase_collocations":  # too few words here for any phrase to be frequent
        assert rows
