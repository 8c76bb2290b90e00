"""Allowing and blocking URLs by rules in a sorted digest array."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.columns import kept_names, numbered, restored
from tallyloom.session import scratch_folder

#: Rules of a file, at most; the driver holds one file's rules at a time.
RULES = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; '' without ``://`` and for null."""
    return F.translate(F.regexp_extract(_after_scheme(F.col(url)), r"\A[^/?#]*", 0), UPPER, LOWER)


def path_of(url: str) -> Column:
    """What stands between the host and ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(F.col(url)), r"\A[^/?#]*([^?#]*)", 1)


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text)


class DigestArray:
    """Rules of a file, looked up in place: the file is mapped, not read.

    The file holds the number of rules, their digests in order, where each
    rule's text ends, and the texts, each led by ``+`` (allow) or ``-`` (block).
    """

    def __init__(self, path: str):
        data = np.memmap(path, "u1", "r")
        count = int(data[:8].view("<u8")[0])
        self.keys = data[8:8 + 8 * count].view("<u8")
        self.ends = data[8 + 8 * count:8 + 16 * count].view("<u8")
        self.texts = data[8 + 16 * count:]

    @staticmethod
    def pack(rules: list[tuple[int, str]]) -> bytes:
        """The file of ``rules``, pairs of digest and text, in order of digest."""
        texts = [text.encode() for _, text in rules]
        return b"".join([np.array([len(rules)], "<u8").tobytes(), np.array([key for key, _ in rules], "<u8").tobytes(),
                         np.cumsum([len(t) for t in texts], dtype="<u8").tobytes(), *texts])

    def text(self, at: int) -> str:
        return self.texts[int(self.ends[at - 1]) if at else 0:int(self.ends[at])].tobytes().decode()

    def find(self, wanted: list[str]) -> Iterator[tuple[int, str]]:
        """Positions in ``wanted`` of texts that are rules, with ``+`` or ``-``.

        All digests are searched at once. Where one is found, the whole text
        decides, as different texts may share a digest.
        """
        digests = np.fromiter(map(_digest, wanted), "u8", len(wanted))
        at = np.searchsorted(self.keys, digests)
        open_ = np.arange(len(wanted))
        while True:
            there = at[open_] < len(self.keys)
            open_ = open_[there]
            open_ = open_[self.keys[at[open_]] == digests[open_]]
            if not len(open_):
                return
            left = []
            for i in open_.tolist():
                rule = self.text(int(at[i]))
                if rule[1:] == wanted[i]:
                    yield i, rule[0]
                else:
                    left.append(i)
            open_ = np.array(left, "i8")
            at[open_] += 1


def ship_rules(rules: DataFrame) -> tuple[list[str], list[int]]:
    """Write ``rules`` (``rule``, ``verdict``) as digest files below the shared
    checkpoint folder and have Spark give every executor a copy of them.

    A rule is a host and the beginning of a path, like ``example.org/en/``. If
    a rule is both allowed and blocked, it is blocked. Returns the names of the
    files and all lengths of rules' paths.
    """
    spark = rules.sparkSession
    distinct = (rules.where("rule is not null").groupBy("rule")
                .agg(F.min(F.when(F.col("verdict") == "allow", 1).otherwise(0)).alias("allow")))
    path = F.length(F.regexp_extract("rule", r"\A[^/]*(.*)\z", 1))
    lengths = sorted(row[0] for row in distinct.select(path).distinct().collect())
    folder, names, held = scratch_folder(spark, "url-rules"), [], []
    # XXH64 with seed 0 of the text alone, as a whole number without sign.
    digest = F.udf(lambda text: f"{_digest(text):016x}")
    for row in distinct.withColumn("digest", digest("rule")).orderBy("digest").toLocalIterator():
        held.append((int(row["digest"], 16), "-+"[row["allow"]] + row["rule"]))
        if len(held) == RULES:
            names.append(_ship(spark, folder, held))
            held = []
    return names + [_ship(spark, folder, held)] if held else names, lengths


def _ship(spark: SparkSession, folder: str, rules: list[tuple[int, str]]) -> str:
    name = f"url-rules-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(DigestArray.pack(rules)))
    out.close()
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each row's
    ``url``, replacing columns of these names.

    A rule fits its host and all subdomains if the path begins with the rule's.
    The longest that fits decides; of rules of the same length that with the
    longer host. Without one, ``rule`` is null and the verdict ``allow``, as
    only what is listed is blocked. Null and malformed URLs have an empty host
    and path, which no rule fits but an empty one. Repeated rows are all judged.
    """
    names = kept_names(pages, "host", "path", "rule", "verdict")
    files, lengths = ship_rules(rules)

    @F.pandas_udf("rule string, verdict string")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        arrays = [DigestArray(os.path.join(SparkFiles.getRootDirectory(), name)) for name in files]
        for hosts, paths in batches:
            wanted, owner = [], []
            for i, (host, path) in enumerate(zip(hosts, paths)):
                begins = [path[:n] for n in lengths if n <= len(path)]
                at = 0
                while True:
                    wanted += [host[at:] + begin for begin in begins]
                    at = host.find(".", at) + 1
                    if not at:
                        break
                owner += [i] * (len(wanted) - len(owner))
            best: dict[int, tuple] = {}
            for array in arrays:
                for i, verdict in array.find(wanted):
                    text = wanted[i]
                    found = (len(text), len(text.split("/")[0]), text, verdict)
                    best[owner[i]] = max(best.get(owner[i], found), found)
            rows = [best.get(i, (0, 0, None, "+")) for i in range(len(hosts))]
            yield pd.DataFrame({"rule": [r[2] for r in rows], "verdict": ["block" if r[3] == "-" else "allow" for r in rows]})

    parsed = pages.select(*numbered(names), F.coalesce(host_of(url), F.lit("")).alias("host"),
                          F.coalesce(path_of(url), F.lit("")).alias("path"))
    return (parsed.withColumn("found", judged("host", "path"))
            .select(*restored(names), "host", "path", "found.rule", "found.verdict"))
