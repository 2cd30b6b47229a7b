"""The command line lists every folder job and runs one."""

from __future__ import annotations

from cinemetrics.__main__ import jobs, main


def test_jobs_cover_the_plans():
    names = set(jobs())
    for expected in ("tagged_reports", "top_raters", "published_latest", "catalog_rejects", "rating_arrival_delays"):
        assert expected in names


def test_run_writes_result(spark, data_root, tmp_path, capsys):
    out = str(tmp_path / "out")
    main(["run", "top_raters", "--data", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == 5
