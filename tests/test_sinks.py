"""Round trips through the text export and the Parquet destination folder."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from cinemetrics.operators.positions import number_within
from cinemetrics.sinks import tables as dest
from cinemetrics.sinks import text

LABELS = ["其它", "Jean-Luc", 'a"b', "", " B"]


def _report(spark):
    return spark.createDataFrame([(n, i) for i, n in enumerate(LABELS)], "name STRING, cnt BIGINT")


def test_text_export_round_trip(spark, tmp_path):
    path = str(tmp_path / "actor_txt")
    text.write_lines(text.report_lines(_report(spark)), path)
    back = sorted(spark.read.text(path).collect())
    assert sorted(f"{n}\t{i}" for i, n in enumerate(LABELS)) == sorted(r.value for r in back)
    with pytest.raises(AnalysisException):
        text.write_lines(text.report_lines(_report(spark)), path)


def test_ranked_export_keeps_order(spark, tmp_path):
    ranked = spark.createDataFrame([(7, 9, 1), (3, 4, 2), (0, 4, 3)], "uid INT, cnt BIGINT, rank INT")
    path = str(tmp_path / "top")
    text.write_ranked_lines(ranked, path, "uid", "cnt")
    assert [r.value for r in spark.read.text(path).collect()] == ["7\t9", "3\t4", "0\t4"]


def test_destination_append_and_overwrite(spark, tmp_path):
    root = str(tmp_path / "dest")
    tagged = _report(spark).selectExpr("'actor' AS report", "name", "cnt").unionByName(
        spark.createDataFrame([("territory", "内地", 2)], "report STRING, name STRING, cnt BIGINT")
    )
    dest.publish_reports(tagged, root)
    dest.publish_reports(tagged, root)
    rows = dest.read_destination(spark, root).collect()
    assert len(rows) == 2 * tagged.count()
    assert sorted(r.name for r in rows if r.report == "actor") == sorted(LABELS * 2)
    dest.publish_reports(tagged.where("report = 'actor'"), root, mode="overwrite")
    rows = dest.read_destination(spark, root).collect()
    assert sorted((r.report, r.name) for r in rows) == sorted(
        [("actor", n) for n in LABELS] + [("territory", "内地")] * 2
    )


def test_number_within_matches_sorted_order(spark):
    rows = [("r1", n) for n in ["b", "a", "A B", "A", "", "z", "其它"]] + [("r2", n) for n in ["x", "y"]]
    df = spark.createDataFrame(rows, "report STRING, name STRING").repartition(5)
    got = {(r.report, r.name): r.pos for r in number_within(df, ["report"], ["name"]).collect()}
    expected = {}
    for rep in ("r1", "r2"):
        names = sorted((n for r, n in rows if r == rep), key=lambda s: s.encode())
        expected.update({(rep, n): i + 1 for i, n in enumerate(names)})
    assert got == expected


def test_republish_after_interrupted_attempt(spark, tmp_path):
    root = str(tmp_path / "dest2")
    stale = spark.createDataFrame(
        [("actor", "old", 1), ("type_show", "剧情", 5)], "report STRING, name STRING, cnt BIGINT"
    )
    dest.publish_reports(stale, root, reports=["actor", "type_show"])
    fresh = _report(spark).selectExpr("'actor' AS report", "name", "cnt")
    dest.republish_all(fresh, root)
    dest.republish_all(fresh, root)
    got = sorted(tuple(r) for r in dest.read_destination(spark, root).collect())
    assert got == sorted(tuple(r) for r in fresh.collect())


def test_repeats_are_replaced_by_one_copy(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "dest3")
    run = "TIMESTAMP '2024-01-01 00:00:00' AS written_at"
    once = _report(spark).selectExpr("'actor' AS report", "name", "cnt", "explode(array(7L, 8L)) AS run_id", run)
    for _ in range(2):
        dest.publish_reports(once, root)
    repeated = sorted(tuple(r) for r in dest.read_runs(spark, root).collect())
    assert len(repeated) == 2 * once.count()
    read = dest.read_runs
    with monkeypatch.context() as patched:
        # A made-up fault part way through the rows.
        fault = "IF(name = '其它', CAST(raise_error('stopped') AS BIGINT), cnt) AS cnt"
        patched.setattr(dest, "read_runs", lambda *a: read(*a).selectExpr("report", "name", fault, "run_id", "written_at"))
        with pytest.raises(Exception, match="stopped"):
            dest.drop_repeats(spark, root)
    assert sorted(tuple(r) for r in read(spark, root).collect()) == repeated
    for _ in range(2):
        dest.drop_repeats(spark, root)
        assert sorted(tuple(r) for r in read(spark, root).collect()) == sorted(tuple(r) for r in once.collect())


def test_text_files_decode_like_tables(spark, tmp_path):
    from cinemetrics.operators import ratings as ops
    from cinemetrics.sources import ratings
    from cinemetrics.sources.text_files import read_landed_text

    folder = tmp_path / "ratings_in"
    folder.mkdir()
    # Made-up rating lines split over two files of one folder.
    (folder / "a.jsonl").write_text('{"movie":"m1","rate":5,"timeStamp":"1","uid":1}\n\n{"movie":"m2","rate":4,"timeStamp":"2","uid":1}\n')
    (folder / "b.jsonl").write_text('{"movie":"m1","rate":"3","timeStamp":"3","uid":"2"}\nnot json\n')
    lines = read_landed_text(spark, str(folder))
    recs = ratings.rating_records(ratings.decode_ratings(lines))
    assert [(r.uid, r.cnt) for r in ops.top_raters(recs, 5).orderBy("rank").collect()] == [(1, 2), (2, 1)]
    single = read_landed_text(spark, str(folder / "a.jsonl"))
    assert single.count() == 3


def test_numbered_table(spark, tmp_path):
    numbered = number_within(_report(spark), [], ["name"], "index").withColumnRenamed("cnt", "count")
    path = str(tmp_path / "numbered")
    dest.write_numbered_table(numbered, path)
    dest.write_numbered_table(numbered, path)
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["index"])
    assert [r.name for r in rows] == sorted(LABELS, key=lambda s: s.encode())
    assert [r["index"] for r in rows] == list(range(1, len(LABELS) + 1))


def test_export_top_raters_from_text(spark, tmp_path):
    from cinemetrics.plans.publish_jobs import export_top_raters

    src = tmp_path / "r.jsonl"
    # Made-up rating lines.
    src.write_text("\n".join(
        ['{"movie":"m","rate":1,"timeStamp":"1","uid":3}'] * 3
        + ['{"movie":"m","rate":1,"timeStamp":"1","uid":1}'] * 3
        + ['{"movie":"m","rate":1,"timeStamp":"1"}', "junk"]
    ) + "\n")
    out = str(tmp_path / "top")
    export_top_raters(spark, str(src), out)
    assert [r.value for r in spark.read.text(out).collect()] == ["1\t3", "3\t3", "0\t1"]
    with pytest.raises(AnalysisException):
        export_top_raters(spark, str(src), out)
