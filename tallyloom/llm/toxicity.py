"""Toxicity by a chain of classifiers, one for each category."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.session import written

#: Labelled documents that the models learn from, at most.
SAMPLE = 20_000
FOLDS = 2
#: Labelled documents that a word or word start must stand in to count.
LEAST_DOCUMENTS = 4
#: Words and word starts that a model learns from, for each category.
TELLING = 2048
#: Letters of a word's start, which counts as well, as words vary in their endings.
START = 4


def words(text) -> Column:
    """The distinct words of a text in lower case and, marked by a hyphen, the
    start of each, as often as distinct words have it; none for null."""
    whole = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    return F.flatten(F.transform(whole, lambda word: F.array(word, F.concat(F.substring(word, 1, START), F.lit("-")))))


def _model(features: str, label: str) -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=0.01, elasticNetParam=0.5, maxIter=15,
                              rawPredictionCol="_raw", probabilityCol="_both", predictionCol="_is")


def _with_probability(model, rows: DataFrame, category: str) -> DataFrame:
    return (model.transform(rows).withColumn(f"p_{category}", F.get(vector_to_array("_both"), 1))
            .drop("_raw", "_both", "_is"))


def _word_counts(sample: DataFrame, categories: list[str]) -> DataFrame:
    """For each word and fold of ``sample``, the documents with the word and how
    many of them are in each category."""
    words = sample.select("_fold", *categories, F.explode(F.array_distinct("_words")).alias("word"))
    return words.groupBy("word", "_fold").agg(F.count(F.lit(1)).cast("double").alias("n"), *[F.sum(c).alias(c) for c in categories])


def telling_words(sample: DataFrame, counts: DataFrame, categories: list[str], without: int | None = None) -> list[str]:
    """The words that tell the documents of a category best from all others, by
    the chi-squared statistic: ``TELLING`` for each category, ties by word.

    The labels of the fold ``without`` are not looked at. ``counts`` is what
    :func:`_word_counts` gives.
    """
    seen = F.lit(True) if without is None else F.col("_fold") != without
    total = sample.where(seen).agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    rows = (counts.where(seen).groupBy("word").agg(*[F.sum(c).alias(c) for c in ("n", *categories)])
            .where(F.col("n") >= min(LEAST_DOCUMENTS, total["n"]))).persist()
    found = set()
    for c in categories:
        inside = total[c] or 0
        spread = F.col("n") * (total["n"] - F.col("n")) * (inside * (total["n"] - inside))
        off = F.col(c) * total["n"] - F.col("n") * inside
        best = rows.where(spread > 0).orderBy(F.desc(off * off / spread), "word").limit(TELLING)
        found.update(row["word"] for row in best.select("word").collect())
    rows.unpersist()
    return sorted(found)


def train_chain(labelled: DataFrame, categories: list[str], seed: int = 42) -> list:
    """Stages that add ``p_<category>`` for each category, in order, to rows
    with ``_words``; [] if ``labelled`` has no rows.

    Each model is linear in the telling words present and the probabilities of
    the categories before it. It learns from probabilities that were predicted
    out of fold, since those of a model's own training rows are too good: the
    models that predict a fold see neither its rows nor words chosen by them.
    """
    sample = written(labelled.select("_words", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(FOLDS)).alias("_fold"),
                                     *[F.col(c).cast("double").alias(c) for c in categories]), "toxicity-sample")
    if not sample.head(1):
        return []
    counts = written(_word_counts(sample, categories), "toxicity-words")
    rows, vocabularies = sample, []
    for fold in (None, *range(FOLDS)) if len(categories) > 1 else (None,):
        words = telling_words(sample, counts, categories, fold) or [""]
        vocabularies.append(CountVectorizerModel.from_vocabulary(
            words, "_words", "_present" if fold is None else f"_present_{fold}"))
        rows = vocabularies[-1].transform(rows)
    rows, stages = written(rows.drop("_words"), "toxicity-fold").persist(), [vocabularies[0]]

    def inputs(present: str, at: int) -> VectorAssembler:
        return VectorAssembler(inputCols=[present, *[f"p_{c}" for c in categories[:at]]], outputCol=f"_in_{categories[at]}")

    for at, category in enumerate(categories):
        model, before = _model(f"_in_{category}", category), inputs("_present", at)
        stages += [before, model.fit(before.transform(rows))]
        if at == len(categories) - 1:
            break
        predicted = None
        for k in range(FOLDS):
            given = inputs(f"_present_{k}", at).transform(rows)
            rest = given.where(F.col("_fold") != k)
            # A fold that holds all rows leaves none to learn from but its own.
            part = _with_probability(model.fit(rest if rest.head(1) else given), given.where(F.col("_fold") == k), category)
            predicted = part if predicted is None else predicted.unionByName(part)
        old, rows = rows, written(predicted.drop(f"_in_{category}"), "toxicity-fold").persist()
        old.unpersist()
    rows.unpersist()
    return stages


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], text: str = "text") -> DataFrame:
    """``docs`` with the probability ``p_<category>`` of each category, from 0
    to 1, replacing columns of these names.

    ``labels`` has ``doc_id`` and a column of 0, 1 or null for each category;
    documents with all labels, ``SAMPLE`` of them at most, train the chain. If
    there are none, probabilities are null. A null text counts as an empty one.
    """
    names = [c for c in docs.columns if c not in {f"p_{c}" for c in categories}]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), words(F.col(text)).alias("_words"))
    # Labels are small, so they are sampled before any text is read for them.
    marked = (labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
              .groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories]).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    # SAMPLE bounds what is broadcast, and only the texts that it marks are split into words.
    chosen = docs.select("doc_id", F.col(text).alias("_text")).join(F.broadcast(marked), "doc_id")
    stages = train_chain(chosen.withColumn("_words", words("_text")), categories)
    if stages:
        rows = stages[0].transform(rows)
        for category, before, model in zip(categories, stages[1::2], stages[2::2]):
            rows = _with_probability(model, before.transform(rows), category)
    else:
        rows = rows.select("*", *[F.lit(None).cast("double").alias(f"p_{c}") for c in categories])
    return rows.select("_row.*", *[f"p_{c}" for c in categories])
