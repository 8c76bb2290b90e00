"""The command-line entry runs jobs with their paths as arguments."""

from __future__ import annotations

import os

import pytest

from tallyloom.cli import JOBS, main, parser
from tests.helpers import read_output_lines, write_files


def test_every_job_has_a_parser():
    p = parser()
    for name in JOBS:
        assert p.parse_args([name, *["1"] * len(JOBS[name][1])]).job == name


def test_cli_runs_word_count_and_refuses_existing_output(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"a.txt": "to be\nto  go\n"})
    out = os.path.join(scratch, "out")
    assert main(["word-count", src, out]) == 0
    assert sorted(read_output_lines(out)) == [" 1", "be 1", "go 1", "to 2"]
    with pytest.raises(Exception):
        main(["word-count", src, out])


def test_cli_top_genres_takes_k(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"b/videos.txt": "v1|u|1|Music|2|3|4.0\nv2|u|1|News|2|3|2.0\n"})
    out = os.path.join(scratch, "out")
    main(["top-genres-by-rating", src, out, "1"])
    assert read_output_lines(out) == ["Music\t4.0"]


def test_cli_kmeans_resume_and_matrix_add(spark, scratch):
    pts = write_files(os.path.join(scratch, "pts"), {"points.txt": "0,0\n1,1\n9,9\n10,10\n7\n"})
    out = os.path.join(scratch, "km")
    main(["kmeans", pts, out, "--rounds", "1"])
    main(["kmeans", pts, out, "--rounds", "3", "--resume"])
    assert sorted(read_output_lines(os.path.join(out, "centres", "round=3"))) == ["0\t9.5,9.5", "1\t0.5,0.5"]
    a = write_files(os.path.join(scratch, "a"), {"m.txt": "0 0 1\n1 1 2\n"})
    b = write_files(os.path.join(scratch, "b"), {"m.txt": "0 0 5\n"})
    main(["matrix-add", a, b, os.path.join(scratch, "sum")])
    assert sorted(read_output_lines(os.path.join(scratch, "sum"))) == ["(0,0,6)", "(1,1,2)"]
