"""Lines, byte offsets and index offsets of random whole-file bodies against
a plain-Python model."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyloom.sources.lines import lines_of_bodies, token_occurrences

BODY = st.text(alphabet=st.sampled_from(list("ab é😀 \t\f\r\n")), max_size=40)


def model_lines(body: str):
    data = body.encode("utf-8")
    out, pos, n = [], 0, 0
    while pos < len(data):
        end = data.find(b"\n", pos)
        if end < 0:
            out.append((n, pos, data[pos:].decode("utf-8")))
            break
        piece = data[pos:end]
        out.append((n, pos, (piece[:-1] if piece.endswith(b"\r") else piece).decode("utf-8")))
        pos, n = end + 1, n + 1
    return out


def model_words(body: str):
    out = []
    for n, start, line in model_lines(body):
        off = start
        for i, w in enumerate(re.findall(r"[^ \t\n\r\f]+", line)):
            out.append((w, n, i, off))
            off += len(w.encode("utf-16-le")) // 2 + 1
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies=st.lists(BODY, min_size=1, max_size=6))
def test_lines_and_offsets_follow_the_model(spark, bodies):
    files = spark.createDataFrame([(f"dir/f{i}.txt", b) for i, b in enumerate(bodies)],
                                  "file_name string, body string")
    got = {(r.file_name, r.line_no, r.offset, r.line)
           for r in lines_of_bodies(files, with_offsets=True).collect()}
    want = {(f"dir/f{i}.txt", n, off, line) for i, b in enumerate(bodies) for n, off, line in model_lines(b)}
    assert got == want
    words = {(r.file_name, r.word, r.line_no, r.position, r.offset, r.file)
             for r in token_occurrences(files).collect()}
    want_words = {(f"dir/f{i}.txt", w, n, p, off, f"f{i}.txt")
                  for i, b in enumerate(bodies) for w, n, p, off in model_words(b)}
    assert words == want_words
