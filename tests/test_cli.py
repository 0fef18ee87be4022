"""The command line lists and runs jobs."""

import subprocess
import sys

from tagpulse.jobs import JOBS


def test_list_names_every_job():
    out = subprocess.run([sys.executable, "-m", "tagpulse", "list"], capture_output=True, text=True, check=True).stdout
    assert {line.split(":")[0] for line in out.splitlines()} == set(JOBS)


def test_run_writes_parquet(spark, sf0001, tmp_path):
    from tagpulse.__main__ import main

    target = str(tmp_path / "out")
    assert main(["run", "top_hashtags", sf0001, "--out", target]) == 0
    assert spark.read.parquet(target).count() == 10
