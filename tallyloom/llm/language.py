"""Language identification by compression."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.columns import kept_names, numbered, restored
from tallyloom.session import written

#: Documents of a language that its dictionary is made of, and its bytes, at most.
SAMPLE = 200
DICTIONARY = 1 << 16
#: A text is compressed in pieces, as its own words would soon replace the dictionary.
PIECE = 2000


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Raw-content dictionaries by language, from rows whose ``lang`` and
    ``text`` are not null: at most ``SAMPLE`` different texts each. No text
    gives more than a dictionary holds, so none comes to the driver longer."""
    rows = (labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
            .withColumn("digest", F.xxhash64("text")))
    at = F.row_number().over(Window.partitionBy("lang").orderBy("digest"))
    marked = written(rows.select("lang", "digest").distinct().withColumn("at", at).where(F.col("at") <= SAMPLE)
                     .select("lang", "digest"), "language-sample")
    chosen = (rows.join(marked, ["lang", "digest"]).groupBy("lang", "digest")
              .agg(F.min(F.substring("text", 1, DICTIONARY)).alias("text")))
    found: dict[str, list[bytes]] = {}
    for row in chosen.orderBy("lang", "digest").toLocalIterator():
        found.setdefault(row["lang"], []).append(row["text"].lower().encode())
    out = {}
    for name, texts in found.items():
        each = max(1, DICTIONARY // len(texts))
        # Long texts give no more than their share, unless short ones leave room.
        spare = DICTIONARY - sum(min(each, len(t)) for t in texts)
        parts = []
        for t in texts:
            more = min(spare, max(0, len(t) - each))
            parts.append(t[:each + more])
            spare -= more
        out[name] = b"\n".join(parts)
    return out


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.01,
                      text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``confident``, replacing
    columns of these names.

    A text, in lower case, is compressed with each language's dictionary, and the language with
    the smallest result wins; ties go to the first by name. ``score`` is the
    share of the second-smallest size that the winner saves, and ``confident``
    says whether it reaches ``margin``. A text that is null or has no letter is
    ``und``, with score 0; so is every text if there are no dictionaries.
    """
    names = kept_names(docs, "lang_pred", "score", "confident")
    langs = sorted(dictionaries)

    @F.pandas_udf("lang_pred string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = []
        for name in langs:
            given = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            # Short matches count, since a short text has no others.
            coders.append(zstandard.ZstdCompressor(dict_data=given, compression_params=(
                zstandard.ZstdCompressionParameters.from_level(
                    6, source_size=PIECE, dict_size=DICTIONARY, min_match=3, write_content_size=False,
                    write_dict_id=False))))
        for batch in batches:
            out = []
            for whole in batch:
                if not langs or whole is None or not any(map(str.isalpha, whole)):
                    out.append(("und", 0.0))
                    continue
                data = whole.lower().encode()
                pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
                sizes = [sum(len(coder.compress(p)) for p in pieces) for coder in coders]
                order = sorted(range(len(langs)), key=sizes.__getitem__)
                second = sizes[order[1]] if len(order) > 1 else len(data) + sizes[order[0]]
                out.append((langs[order[0]], 1 - sizes[order[0]] / second))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    found = docs.select(*numbered(names), best(F.col(text)).alias("_found"))
    return found.select(*restored(names), "_found.lang_pred", "_found.score",
                        (F.col("_found.score") >= margin).alias("confident"))
