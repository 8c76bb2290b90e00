"""A session without any setting, and jobs that leave nothing cached."""

from __future__ import annotations

import os
import subprocess
import sys

from tallyloom.operators.ranking import global_ordinal
from tallyloom.plans import kmeans_queries as kq
from tests.helpers import write_files

READ = """
import sys
from tallyloom.session import build_session, scratch_folder
from tallyloom.sources.lines import read_lines
spark = build_session("local[2]", 2)
print(read_lines(spark, sys.argv[1], with_offsets=True).count(), scratch_folder(spark, "a") != scratch_folder(spark, "a"))
"""


def test_raw_folders_need_no_checkpoint_setting(scratch):
    folder = write_files(os.path.join(scratch, "in"), {"a.txt": "to be\nto go\n", "b.txt": "x"})
    conf = os.path.join(scratch, "conf")
    os.makedirs(conf)
    environment = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_CONF", "PYSPARK_SUBMIT"))}
    done = subprocess.run([sys.executable, "-c", READ, folder], env={**environment, "SPARK_CONF_DIR": conf}, capture_output=True, text=True)
    assert done.stdout.split()[-2:] == ["3", "True"], done.stderr[-3000:]


def test_jobs_leave_nothing_cached(spark, sf001):
    spark.catalog.clearCache()
    for unused in (kq.kmeans_job(spark, sf001), kq.kmeans_until_converged(spark, sf001), global_ordinal(spark.range(9), ["id"])):
        unused.collect()
    assert not spark.sparkContext._jsc.getPersistentRDDs()
