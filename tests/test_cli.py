"""The command-line entry runs a job and writes its result."""

import os
import tempfile

from revcell.__main__ import main


def test_cli_writes_a_job_result(spark, sf0001, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="revcell-cli-"), "docs")
    assert main(["daily_reverse_index", "--root", sf0001, "--day", "20240310", "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["key_quality_report", "--root", sf0001], spark=spark) == 0
    assert "key_quality_report:" in capsys.readouterr().out


def test_cli_rejects_a_day_for_jobs_without_one(spark, sf0001):
    import pytest

    with pytest.raises(SystemExit):
        main(["backfill_reverse_index", "--root", sf0001, "--day", "20240310"], spark=spark)
