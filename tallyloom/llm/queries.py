"""The operators over the shared corpus tables, each as a function of
``(spark, folder)`` that reads ``<folder>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import (language, line_dedup, mixing, negatives, neighbours, packing, phrases, sharding, simhash,
                           token_files, topk, toxicity, url_rules)
from tallyloom.session import scratch_folder, written
from tallyloom.sources.tables import load_table

#: Chance to be toxic from which a document counts as toxic: to keep a toxic
#: document is held to be twice as bad as to lose a clean one.
TOXIC = 1 / 3
SHARD_BYTES = 16 << 20
#: Which pages may be used, by host and the beginning of the path.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _every_hundredth() -> Column:
    return F.col("vec_id") % 100 == 0


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 takes of each document."""
    docs = load_table(spark, folder, "documents")
    sizes = written(docs.select("doc_id", "source", mixing.word_count("text").alias("words")), "document-sizes")
    mixed = mixing.mix_sources(sizes, F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "copies")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in the corpus's token files,
    as read back from the files."""
    files = scratch_folder(spark, "token-files")
    token_files.write_token_files(load_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 0, files)
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest other vectors found for every hundredth vector."""
    return neighbours.nearest_neighbours(load_table(spark, folder, "embeddings"), _every_hundredth())


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of low quality and toxic, and whether it
    counts as toxic."""
    scored = with_toxicity(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))
    return scored.select("doc_id", "p_junk", "p_toxic", is_toxic().alias("toxic"))


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``p_junk`` and ``p_toxic``, learned from the labelled ones."""
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity.score_toxicity(docs, marks, ["junk", "toxic"])


def is_toxic() -> Column:
    return F.coalesce(F.col("p_toxic") >= TOXIC, F.lit(False))


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that their source repeats on many pages."""
    docs = load_table(spark, folder, "documents")
    return line_dedup.drop_boilerplate(docs.select("doc_id", "source", "text"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, of 16 MiB of text at most."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, SHARD_BYTES).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    learned = language.learn_dictionaries(docs.where(~held_out))
    found = language.identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), learned)
    return found.select("doc_id", "held_out", "lang_pred", "score", "confident")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of near-duplicates it is in."""
    found = simhash.near_duplicates(load_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 4096 tokens."""
    return pieces(load_table(spark, folder, "documents"))


def pieces(docs: DataFrame) -> DataFrame:
    packed = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 other vectors with the highest inner product for every hundredth vector."""
    return topk.top_k_inner_product(load_table(spark, folder, "embeddings"), _every_hundredth())


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(load_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of each page is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(load_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for the positives of every fiftieth vector, where every
    seventh has the label after its own."""
    rows = load_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 50 == 0)
