"""The command line lists the analyses and runs one."""

from __future__ import annotations

from greenledger.__main__ import available, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "esg_master" in out and "scope3_share" in out
    assert "esg_master" in available()


def test_run_writes_a_committed_result(spark, sf_small, scratch):
    assert main(["run", "sbti_coverage", sf_small, "--out", f"{scratch}/out"]) == 0
    from greenledger.sources import storage

    current = storage.current_version(spark, f"{scratch}/out")
    assert spark.read.parquet(current).collect()[0]["companies"] > 0
