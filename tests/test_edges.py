"""Rare lines and failed runs: numbers that also occur elsewhere in a line, extreme time stamps,
empty labels, and publishing that stops part way. All lines are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cinemetrics import schema
from cinemetrics.operators import quality, reports
from cinemetrics.plans import catalog_jobs
from cinemetrics.sinks import tables as destination
from cinemetrics.sources import catalog, ratings

TAGGED = "report STRING, name STRING, cnt BIGINT"


def film_line(**fields) -> str:
    film = {name: "x" for name in schema.CATALOG_FIELDS} | fields
    return json.dumps(film)


def landed(spark, lines):
    rows = [(k, "f", k, line) for k, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id BIGINT, src_file STRING, line_no INT, line STRING").withColumn(
        "loaded_at", F.lit("2020-01-01 00:00:00").cast("timestamp")
    )


def test_number_text_comes_from_its_own_field(spark):
    plain = film_line(score=9, description=",score:9.0,", hot="5")
    nested = plain[:-1] + ', "more": {"score": 9.00, "deep": [1, {"score": 9.000}]}}'
    records = catalog.catalog_records(catalog.decode_catalog(landed(spark, [plain, nested])))
    assert [r.score for r in records.collect()] == ["9", "9"]


@pytest.mark.parametrize("uid, kept", [("12.0", 12), ("12.00000000000000001", None), ('"2147483647.00000001"', None), ("1.2e1", 12)])
def test_user_ids_are_judged_exactly(spark, uid, kept):
    line = f'{{"movie":"m","rate":1,"timeStamp":"1","uid":{uid}}}'
    found = ratings.rating_records(ratings.decode_ratings(landed(spark, [line]))).collect()
    assert [r.uid for r in found] == ([] if kept is None else [kept])


def test_extreme_time_stamps(spark):
    line = '{"movie":"m","rate":1,"timeStamp":"-9223372036854775808","uid":1}'
    row = quality.arrival_delays(ratings.decode_ratings(landed(spark, [line]))).first()
    assert (row.valid, row.unparsed) == (1, 1)


def test_an_empty_label_counts(spark):
    rows = spark.createDataFrame([("actor", "")] * 3, "report STRING, name STRING")
    assert reports.approx_distinct_labels(rows).first().labels == pytest.approx(1, abs=0.01)


def test_reports_that_need_no_vocabulary(spark, tmp_path):
    landed(spark, [film_line(stars="a,b", tags="t,2000,u")]).write.parquet(str(tmp_path / "film_lines.parquet"))
    for job in (catalog_jobs.actor_report, catalog_jobs.territory_report, catalog_jobs.score_popularity_report, catalog_jobs.top_directors):
        job(spark, str(tmp_path)).collect()


def test_overwrite_clears_reports_without_new_rows(spark, tmp_path):
    root = str(tmp_path / "out")
    destination.publish_reports(spark.createDataFrame([("actor", "a", 1), ("type_show", "b", 2)], TAGGED), root)
    fresh = spark.createDataFrame([("actor", "c", 3)], TAGGED)
    destination.publish_reports(fresh, root, reports=["actor", "type_show"], mode="overwrite")
    assert [tuple(r) for r in destination.read_destination(spark, root).collect()] == [("actor", "c", 3)]


def test_a_failed_write_leaves_the_published_rows(spark, tmp_path):
    root = str(tmp_path / "out")
    destination.publish_reports(spark.createDataFrame([("actor", "a", 1)], TAGGED), root)
    broken = spark.createDataFrame([("actor", "c", 3)], TAGGED).withColumn("cnt", F.raise_error(F.lit("stopped")).cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        destination.republish_all(broken, root)
    assert [tuple(r) for r in destination.read_destination(spark, root).collect()] == [("actor", "a", 1)]


@pytest.mark.parametrize(
    "number,extra",
    [
        ("9", ',"more":' + '{"a":[' * 40 + '{"score":9.00}' + "]}" * 40),
        ("9.00", ',"more":' + " " * 150 + '{"score":9}'),
        ("-0", ',"score2":0'),
        ("1E+2", ',"text":"\\"score\\":100,"'),
        ("12345678901234567890.10", ',12:3,a-5:"6"'),
    ],
)
def test_number_text_is_kept_beside_any_other_value(spark, number, extra):
    fields = ",".join(f'"{f}":"x"' for f in schema.CATALOG_FIELDS if f != "score")
    for line in ('{"score":' + number + "," + fields + extra + "}", "{score :\t" + number + " ," + fields + extra + "}"):
        (row,) = catalog.decode_catalog(landed(spark, [line])).collect()
        assert (row.status, row.score, row.name) == ("complete", number, "x")


def test_decoders_run_as_generated_code(spark):
    """Spark falls back to slower code when what it generates does not compile; here that is an error."""
    lines = landed(spark, ['{"movie":1.50,"timeStamp":2,"rate":3,"uid":4}'])
    spark.conf.set("spark.sql.codegen.fallback", "false")
    spark.conf.set("spark.sql.codegen.factoryMode", "CODEGEN_ONLY")
    try:
        assert catalog.decode_catalog(lines).first().status == "incomplete"
        assert ratings.decode_ratings(lines).first().movie == "1.50"
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
        spark.conf.unset("spark.sql.codegen.factoryMode")
