"""Plan shape: one scan for all reports, no Python in the plans, pruned scans."""

from __future__ import annotations

from cinemetrics.plans import catalog_jobs, rating_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tagged_reports_scans_once_and_shuffles_once(spark, data_root):
    plan = _plan(catalog_jobs.tagged_reports(spark, f"{data_root}/sf0.01"))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("hashpartitioning(") == 1
    assert "partial_count" in plan


def test_no_python_in_job_plans(spark, data_root):
    d = f"{data_root}/sf0.01"
    for job in (catalog_jobs.tagged_reports, catalog_jobs.catalog_rejects, catalog_jobs.film_attributes,
                rating_jobs.top_raters, rating_jobs.top_ratings_per_user, rating_jobs.rating_records):
        plan = _plan(job(spark, d))
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan, (job.__name__, node)


def test_topk_plans(spark, data_root):
    d = f"{data_root}/sf0.01"
    assert "TakeOrderedAndProject" in _plan(rating_jobs.top_raters(spark, d))
    assert _plan(rating_jobs.top_ratings_per_user(spark, d)).count("WindowGroupLimit") == 2
