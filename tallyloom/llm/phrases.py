"""Phrases whose words stand together more often than chance would have it.

Every word begins a suffix, of which up to ``LONGEST`` words matter. Suffixes
are routed by their leading words, so that one task sees all that begin alike,
and sorted there from word to word by multikey quicksort: the size of a part
whose words are equal is the count of that phrase, and parts that are too small
are given up at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import written

LONGEST = 5
#: Bytes of text that are cut into words at a time, about.
TOGETHER = 8_000_000
#: Occurrences of a leading pair from which its suffixes are routed by more words.
CROWDED = 1 << 18
#: Leading pairs are marked in this many bits (8 MiB); two that share a bit only cost time.
SLOT_BITS = 26
#: Suffixes that a task sorts at a time, about.
SORTED = 1 << 18

#: Upper case becomes lower case, a tab a space, and what ends a piece a line feed.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_SUFFIXES = "lang string, route long, least_words int, phrase string, n long"
_PHRASES = "lang string, phrase string, words int, n long"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Texts cut into words, many of a language together: the language, its
    distinct words, their hashes, and for each place the number of its word, or
    -1 where a piece ends."""
    held, size = {}, 0

    def cut() -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
        for lang, texts in held.items():
            whole = b"\n".join([*texts, b""]).replace(b"\n", b" \n ")
            found = pc.split_pattern(pa.array([whole], pa.binary()), " ").flatten().dictionary_encode()
            words, at = found.dictionary, found.indices.to_numpy(zero_copy_only=False)
            at = at[at != words.index(b"").as_py()]
            at[at == words.index(b"\n").as_py()] = -1
            seed = xxhash.xxh32_intdigest(lang)
            yield lang, words.cast(pa.string()), np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()), "u8"), at

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            held.setdefault(lang, []).append((text or "").encode().translate(_PLAIN))
            size += len(held[lang][-1])
            if size >= TOGETHER:
                yield from cut()
                held, size = {}, 0
    yield from cut()


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The hash of what ``a`` and ``b`` stand for, one after the other."""
    mixed = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _pairs(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each place's word and the next, and whether both are words."""
    here = hashes[at]
    return _joined(here[:-1], here[1:]), (at[:-1] >= 0) & (at[1:] >= 0)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, hashes, at in _chunks(batches):
        pairs, words = _pairs(hashes, at)
        each, n = np.unique(pairs[words], return_counts=True)
        yield pa.record_batch({"pair": each.view("i8"), "n": n})


def _marked(pairs: DataFrame) -> np.ndarray:
    """A bit for each of the 2 ** SLOT_BITS slots, set where one of ``pairs`` falls."""
    slot = F.shiftrightunsigned("pair", 64 - SLOT_BITS) + 1
    pages = (pairs.select(F.bitmap_bucket_number(slot).alias("page"), F.bitmap_bit_position(slot).alias("at"))
             .groupBy("page").agg(F.bitmap_construct_agg("at").alias("bits")))
    marks = np.zeros(1 << SLOT_BITS - 3, "u1")
    for row in pages.toLocalIterator():
        marks.reshape(-1, len(row["bits"]))[row["page"] - 1] = np.frombuffer(row["bits"], "u1")
    return marks


def _is_marked(marks: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    slot = pairs >> np.uint64(64 - SLOT_BITS)
    return marks[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype("u1") & 1 == 1


def _suffixes(hashes: np.ndarray, at: np.ndarray, frequent: np.ndarray, crowded: np.ndarray):
    """Suffixes that begin with a frequent pair, up to the first pair that isn't:
    their words (-1 after the last), least words to count, and routes.

    A suffix with a crowded leading pair stands there once for each number of
    words, routed by all of them, so that no route grows with a hot pair.
    """
    pairs, words = _pairs(hashes, at)
    good = np.append(words & _is_marked(frequent, pairs), np.zeros(LONGEST, bool))
    length = np.ones(len(at), "i8")
    for i in reversed(range(LONGEST - 1)):
        length = np.where(good[i:i + len(at)], length + 1, 1)
    begin = np.flatnonzero(length > 1)
    length, route = length[begin], pairs[begin]
    hot = _is_marked(crowded, route)
    places = np.append(at, np.full(LONGEST, -1))[begin[:, None] + np.arange(LONGEST)]
    places[np.arange(LONGEST) >= length[:, None]] = -1
    found = [(places[~hot], np.full((~hot).sum(), 2), route[~hot])]
    places, length, route = places[hot], length[hot], route[hot]
    for n in range(2, LONGEST + 1):
        places, route, length = places[length >= n], route[length >= n], length[length >= n]
        if n > 2:
            route = _joined(route, hashes[places[:, n - 1]])
        short = places.copy()
        short[:, n:] = -1
        found.append((short, np.full(len(short), n), route))
    return tuple(map(np.concatenate, zip(*found)))


def frequent_prefixes(words: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey quicksort of rows of word numbers (-1 after the last): yields a
    row, a number of words and their count for all that rows begin with
    ``least`` times or more.

    Rows are parted by one word at a time into lower, equal and higher ones.
    Only the equal part goes on to the next word.
    """
    waiting = [(np.arange(len(words)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        total = int(counts[rows].sum())
        if total < least or not len(rows):
            continue
        word = words[rows, depth]
        pivot = word[len(word) // 2]
        equal = rows[word == pivot]
        if len(equal) < len(rows):
            waiting += [(rows[word < pivot], depth), (rows[word > pivot], depth)]
            total = int(counts[equal].sum())
        if pivot >= 0 and total >= least:
            yield int(equal[0]), depth + 1, total
            if depth + 1 < words.shape[1]:
                waiting.append((equal, depth + 1))


def _frequent(rows: pa.Table, least: int) -> pa.RecordBatch:
    """The frequent phrases of ``rows``, which hold whole routes in order."""
    route, n = rows["route"].to_numpy(), rows["n"].to_numpy()
    starts = np.flatnonzero(np.append(True, route[1:] != route[:-1]))
    enough = np.repeat(np.add.reduceat(n, starts) >= least, np.diff(np.append(starts, len(route))))
    rows, n, route = rows.filter(pa.array(enough)), n[enough], route[enough]
    out = []
    if len(rows):
        split = pc.split_pattern(rows["phrase"].combine_chunks(), " ")
        lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        words = np.full((len(rows), LONGEST), -1)
        words[np.arange(LONGEST) < lengths[:, None]] = split.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False)
        langs, least_words = rows["lang"].to_pylist(), rows["least_words"].to_numpy()
        bounds = np.flatnonzero(np.append(np.append(True, route[1:] != route[:-1]), True))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            for row, depth, count in frequent_prefixes(words[a:b], n[a:b], least):
                if depth >= least_words[a + row]:
                    out.append((langs[a + row], " ".join(split[a + row].as_py()[:depth]), depth, count))
    return pa.record_batch(list(map(pa.array, zip(*out), (pa.string(), pa.string(), pa.int32(), pa.int64()))) if out else
                           [pa.array([], t) for t in (pa.string(), pa.string(), pa.int32(), pa.int64())],
                           names=["lang", "phrase", "words", "n"])


def count_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases of one to ``LONGEST`` words that
    occur ``least`` times or more in the texts of a language.

    ``docs`` has ``lang`` (null counts as 'und') and ``text`` (null: empty).
    A-Z becomes lower case; words are separated by spaces and tabs, and no
    phrase crosses a line end or one of ``.,;:!?``. The phrase '' stands for
    all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    pairs = written(texts.mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
                    .where(F.col("n") >= least), "leading-pairs")
    marks = texts.sparkSession.sparkContext.broadcast((_marked(pairs), _marked(pairs.where(F.col("n") > CROWDED))))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, hashes, at in _chunks(batches):
            # Single words, and all words together under the empty phrase.
            n = np.bincount(at[at >= 0], minlength=len(words))
            used = np.flatnonzero(n)
            single = pa.table({"route": hashes[used].view("i8"), "least_words": np.full(len(used), 1, "i4"),
                               "phrase": words.take(pa.array(used)), "n": n[used]})
            every = pa.table({"route": np.array([xxhash.xxh32_intdigest(lang)]), "least_words": np.array([1], "i4"),
                              "phrase": [""], "n": [int(n.sum())]})
            places, least_words, route = _suffixes(hashes, at, *marks.value)
            columns = {f"w{i}": places[:, i] for i in range(LONGEST)}
            alike = pa.table({**columns, "least_words": least_words, "route": route.view("i8")}).group_by(
                [*columns, "least_words", "route"], use_threads=False).aggregate([([], "count_all")])
            numbers = [alike[c].combine_chunks() for c in columns]
            phrase = pc.binary_join_element_wise(
                *[words.take(pc.if_else(pc.greater_equal(x, 0), x, None)) for x in numbers], " ", null_handling="skip")
            several = pa.table({"route": alike["route"], "least_words": alike["least_words"].cast(pa.int32()),
                                "phrase": phrase, "n": alike["count_all"]})
            for table in (single, every, several):
                named = pa.table({"lang": pa.array([lang] * len(table), pa.string()), **{c: table[c] for c in table.column_names}})
                yield from named.to_batches(max_chunksize=1 << 16)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count < SORTED:
                continue
            rows = pa.Table.from_batches(held)
            route = rows["route"].to_numpy()
            # The last route may go on in the next batch.
            end = int(np.searchsorted(route, route[-1]))
            if end:
                yield _frequent(rows.slice(0, end), least)
            rest = rows.slice(end).group_by(["lang", "route", "least_words", "phrase"], use_threads=False).aggregate([("n", "sum")])
            held = rest.rename_columns({"n_sum": "n"}).select(rows.column_names).to_batches()
            count = len(rest)
        if held:
            yield _frequent(pa.Table.from_batches(held), least)

    return (texts.mapInArrow(suffixes, _SUFFIXES).repartition("route").sortWithinPartitions("route")
            .mapInArrow(frequent, _PHRASES))


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to ``LONGEST`` words of each language:
    ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut into two parts, which occur ``l``
    and ``r`` times among the language's ``n`` words; its score is the lowest
    floor(1000 * a * n / (l * r)) of all cuts, ties to the shorter first part.
    Phrases that only occur inside one longer phrase are left out. See
    :func:`count_phrases` for texts, words and nulls. Equal scores go by ``a``,
    then by phrase. Repeated rows count as often as they stand there.
    """
    found = written(count_phrases(docs, least), "phrases")
    totals = found.where("phrase = ''").select("lang", F.col("n").alias("all"))
    phrases = found.where("words > 1").withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    left = found.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = found.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = (cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
              .withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)"))
              .join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals, "lang")
              # Products of counts may pass 64 bits.
              .withColumn("score", F.expr("(cast(a as decimal(19)) * cast(all as decimal(16)) * 1000)"
                                          " div (cast(l as decimal(19)) * cast(r as decimal(19)))")))
    best = scored.groupBy("lang", "phrase", "a", "all").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),"
                   " start -> array_join(slice(split(phrase, ' '), start, size), ' '))))")
    longer = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = best.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                    F.col("all").alias("n"), "cut.score"))
