"""Operators over published report rows, against brute force on the table."""

from __future__ import annotations

from collections import Counter

from cinemetrics.operators import published as ops
from cinemetrics.sources import tables


def test_latest_and_dedup(spark, data_root):
    pub = tables.read_published(spark, f"{data_root}/odd")
    rows = pub.collect()
    best = {}
    for r in rows:
        k = (r.report, r.name)
        key = (r.written_at, r.run_id, r.cnt)
        if k not in best or key > best[k]:
            best[k] = key
    got = {(r.report, r.name): (r.written_at, r.run_id, r.cnt) for r in ops.published_latest(pub).collect()}
    assert got == best
    assert sorted(ops.published_dedup(pub).collect()) == sorted(set(tuple(r) for r in rows))


def test_append_overwrite_and_changes(spark):
    import datetime

    t = datetime.datetime(2025, 1, 1)
    pub = spark.createDataFrame(
        [("actor", "A", 1, 1, t), ("actor", "A", 1, 1, t), ("actor", "B", 2, 1, t),
         ("type", "剧情", 5, 1, t), ("type", "剧情", 6, 2, t + datetime.timedelta(hours=1))],
        "report STRING, name STRING, cnt BIGINT, run_id BIGINT, written_at TIMESTAMP",
    )
    fresh = spark.createDataFrame(
        [("actor", "A", 1), ("actor", "C", 3), ("type", "剧情", 7)],
        "report STRING, name STRING, cnt BIGINT",
    )
    appended = Counter(tuple(r) for r in ops.report_append(pub, fresh).collect())
    assert appended[("actor", "A", 1)] == 3 and sum(appended.values()) == 8
    over = sorted(tuple(r) for r in ops.report_overwrite(pub, fresh, ["actor"]).collect())
    assert over == sorted([("actor", "A", 1), ("actor", "C", 3), ("type", "剧情", 5), ("type", "剧情", 6)])
    rerun = sorted(tuple(r) for r in ops.report_overwrite(pub, fresh, ["actor"]).collect())
    assert rerun == over
    changes = {(r.report, r.name): (r.old_cnt, r.new_cnt, r.change)
               for r in ops.report_changes(fresh, ops.published_latest(pub)).collect()}
    assert changes == {
        ("actor", "B"): (2, None, "removed"),
        ("actor", "C"): (None, 3, "added"),
        ("type", "剧情"): (6, 7, "changed"),
    }


def test_against_reference_sql(spark, data_root):
    import duckdb

    for which in ("odd", "sf0.01"):
        path = f"{data_root}/{which}/published_counts.parquet"
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        con.execute(f"CREATE VIEW published_counts AS SELECT * FROM read_parquet('{path}')")
        pub = tables.read_published(spark, f"{data_root}/{which}")
        for sql, df in ((ops.LATEST_PUBLISHED_SQL, ops.published_latest(pub)),
                        (ops.DISTINCT_PUBLISHED_SQL, ops.published_dedup(pub))):
            want = Counter((r, n, c, i, w.replace(tzinfo=None)) for r, n, c, i, w in con.execute(sql).fetchall())
            got = Counter(tuple(x) for x in df.collect())
            assert got == want


def test_label_history_matches_brute_force(spark, data_root):
    pub = tables.read_published(spark, f"{data_root}/odd")
    runs = {}
    for r in pub.collect():
        key = (r.report, r.name)
        cur = runs.setdefault(key, {}).get(r.run_id)
        if cur is None or (r.written_at, r.cnt) > cur:
            runs[key][r.run_id] = (r.written_at, r.cnt)
    expected = {}
    for key, by_run in runs.items():
        seq = sorted((w, rid, c) for rid, (w, c) in by_run.items())
        changes = sum(1 for a, b in zip(seq, seq[1:]) if a[2] != b[2])
        expected[key] = (len(seq), seq[0][0], seq[-1][0], seq[-1][2], changes)
    got = {(r.report, r.name): (r.runs, r.first_written_at, r.last_written_at, r.latest_cnt, r.changes)
           for r in ops.label_history(pub).collect()}
    assert got == expected


def test_label_history_against_reference_sql(spark, data_root):
    import duckdb

    for which in ("odd", "sf0.01"):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        con.execute(f"CREATE VIEW published_counts AS SELECT * FROM read_parquet('{data_root}/{which}/published_counts.parquet')")
        want = Counter(tuple(r) for r in con.execute(ops.LABEL_HISTORY_SQL).fetchall())
        got = Counter(tuple(r) for r in ops.label_history(tables.read_published(spark, f"{data_root}/{which}")).collect())
        assert got == want
