"""Delivery-quality analyses against brute force over the odd-rows tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from cinemetrics.operators import quality
from cinemetrics.sources import ratings, tables


def test_file_deliveries(spark, odd_dir):
    lines = tables.read_film_lines(spark, odd_dir)
    rows = lines.select("src_file", "line_no", "loaded_at").collect()
    per = defaultdict(Counter)
    for r in rows:
        per[r.src_file][r.line_no] += 1
    got = {r.src_file: (r.lines, r.line_numbers, r.deliveries) for r in quality.file_deliveries(lines).collect()}
    assert got == {f: (sum(c.values()), len(c), max(c.values())) for f, c in per.items()}


def test_resent_and_delays(spark, odd_dir):
    decoded = ratings.decode_ratings(tables.read_rating_lines(spark, odd_dir))
    recs = ratings.rating_records(decoded)
    rows = recs.collect()
    by_key = defaultdict(dict)
    for r in rows:
        by_key[(r.uid, r.movie, r.timeStamp)][r.line_id] = r.rate
    expected = {k: (len(v), len(set(v.values()))) for k, v in by_key.items() if len(v) >= 2}
    got = {(r.uid, r.movie, r.timeStamp): (r.copies, r.rates) for r in quality.resent_ratings(recs).collect()}
    assert got == expected
    delays = quality.arrival_delays(decoded).collect()
    assert sum(r.valid for r in delays) == len(rows)
    assert all(r.late_1d <= r.late_1h <= r.valid for r in delays)


def test_file_deliveries_against_reference_sql(spark, data_root):
    import duckdb

    for which in ("odd", "sf0.01"):
        path = f"{data_root}/{which}/film_lines.parquet"
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        con.execute(f"CREATE VIEW film_lines AS SELECT * FROM read_parquet('{path}')")
        want = Counter(
            (f, n, ln, d, a.replace(tzinfo=None), b.replace(tzinfo=None))
            for f, n, ln, d, a, b in con.execute(quality.FILE_DELIVERIES_SQL).fetchall()
        )
        got = Counter(tuple(r) for r in quality.file_deliveries(tables.read_film_lines(spark, f"{data_root}/{which}")).collect())
        assert got == want


def test_line_versions(spark, odd_dir):
    lines = tables.read_film_lines(spark, odd_dir)
    slots = defaultdict(Counter)
    for r in lines.select("src_file", "line_no", "line").collect():
        slots[(r.src_file, r.line_no)][r.line] += 1
    expected = {k: (sum(c.values()), len(c)) for k, c in slots.items() if len(c) >= 2}
    got = {(r.src_file, r.line_no): (r.deliveries, r.versions) for r in quality.line_versions(lines).collect()}
    assert got == expected


def test_line_versions_against_reference_sql(spark, data_root):
    import duckdb

    for which in ("odd", "sf0.01"):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW film_lines AS SELECT * FROM read_parquet('{data_root}/{which}/film_lines.parquet')")
        want = Counter(tuple(r) for r in con.execute(quality.LINE_VERSIONS_SQL).fetchall())
        got = Counter(tuple(r) for r in quality.line_versions(tables.read_film_lines(spark, f"{data_root}/{which}")).collect())
        assert got == want


def test_arrival_delays_match_brute_force(spark, odd_dir):
    import datetime
    import re

    decoded = ratings.decode_ratings(tables.read_rating_lines(spark, odd_dir))
    rows = decoded.where("status = 'valid'").select("loaded_at", "timeStamp").collect()
    expected = defaultdict(lambda: [0, 0, 0, 0, None])
    for r in rows:
        # The test session runs in UTC, so collected times are naive UTC.
        epoch = int((r.loaded_at - datetime.datetime(1970, 1, 1)).total_seconds() // 1)
        hour = epoch // 3600 * 3600
        e = expected[hour]
        e[0] += 1
        stamp = int(r.timeStamp) if re.fullmatch(r"[+-]?[0-9]{1,18}", r.timeStamp) else None
        if stamp is None:
            e[1] += 1
            continue
        delay = epoch - stamp
        e[2] += delay > 3600
        e[3] += delay > 86400
        e[4] = delay if e[4] is None else max(e[4], delay)
    got = {}
    for r in quality.arrival_delays(decoded).selectExpr("unix_seconds(hour_start) AS h", "*").collect():
        got[r.h] = [r.valid, r.unparsed, r.late_1h, r.late_1d, r.max_delay_seconds]
    assert got == {k: v for k, v in expected.items()}
