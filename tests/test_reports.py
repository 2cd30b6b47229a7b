"""Catalog reports: hand-traced goldens, brute force over the tables, and laws."""

from __future__ import annotations

from collections import Counter

import pytest
from landed import lines_df

import brute
import json_oracle as O
from cinemetrics import schema
from cinemetrics.operators import films, reports
from cinemetrics.sources import catalog, tables
from cinemetrics.sources.vocabulary import Vocabulary

# A made-up ten-line catalog; lines 1-7 are complete, line 8 lacks alias,
# line 9 is blank and line 10 is cut short.
GOLDEN_LINES = [
    '{"director":"D1","stars":"A,B","tags":"内地,2019,剧情,喜剧,院线","score":"8.5","hot":"12万","play_time":"01:30:15","name":"f1","img":"","description":"","alias":"","short_desc":"","play_url":""}',
    '{"director":"D1,D2","stars":"A,,C,","tags":"美国,2020,动作,动作,蓝光,","score":"8.5","hot":"15亿","play_time":"01:30:59","name":"f2","img":"","description":"","alias":"","short_desc":"","play_url":""}',
    '{"director":"Jean-Luc","stars":"B, A","tags":"美国,2021,院线,剧情","score":"9","hot":"15亿","play_time":"95:10","name":"f3","img":"","description":"","alias":"","short_desc":"","play_url":""}',
    '{"director":"","stars":"","tags":"","score":"","hot":"9999","play_time":"","name":"f4","img":"","description":"","alias":"","short_desc":"","play_url":""}',
    '{"director":"D2","stars":",","tags":",","score":"9.0","hot":"10","play_time":"90","name":"f5","img":"","description":"","alias":"","short_desc":"","play_url":""}',
    '{"director":"D3","stars":"A,A","tags":"内地,2019,,","score":"9.0","hot":25,"play_time":"1:30:00","name":"f6","img":"","description":"","alias":"","short_desc":"","play_url":""}',
    '{"director":"D3","stars":"C","tags":",1900,记录,纪录,独播","score":"9","hot":"1万","play_time":"02:","name":"f7","img":"","description":"","alias":"","short_desc":"","play_url":"","extra":1}',
    '{"director":"D9","stars":"Z","tags":"法国,1999,爱情,原声","score":"7","hot":"3万","play_time":"02:00:00","name":"f8","img":"","description":"","short_desc":"","play_url":""}',
    "",
    '{"director":"D1"',
]

GOLDEN = {
    "actor": {"A": 4, "B": 2, "C": 2, "": 2, " A": 1},
    "director": {"D1": 2, "D2": 2, "D3": 2, "Jean-Luc": 1, "": 1},
    "territory": {"内地": 2, "美国": 2, "其它": 2},
    "release_time": {"1900": 1, "2019": 1, "2020": 1, "其它": 4},
    "type": {"剧情": 2, "喜剧": 1, "动作": 2, "记录": 1},
    "feature": {"院线": 1, "蓝光": 1, "独播": 1, "其它": 4},
    "on_line_time": {"01:30": 2, "1:30": 1, "95:10": 1},
    "user_rate": {"8.5": 2, "9": 2, "9.0": 2, "": 1},
    "territory_show": {"内地": 60012, "美国": 1500000000, "其它": 9999},
    "type_show": {"剧情": 750060000, "喜剧": 120000, "动作": 1500000000, "记录": 10000},
    "user_rate_show": {"8.5": 750060000, "9": 750005000, "9.0": 17, "": 9999},
}

POPULARITY_CASES = {
    "25": 25, "12万": 120000, "-2万": -20000, "30亿": 3000000000, "5": 5, "1.5万": 15000,
    "": None, "万": None, " 25": None, "25\n": None, "99999999999999999999": None,
    "+7": 7, "-1.23456万": -12345, "0.999999999亿": 99999999, "1,200": None, "3e5": None,
    "１２万": None, "9223372036854775807": 9223372036854775807, "9223372036854775808": None,
}


def _as_dict(df):
    out: dict = {}
    for r in df.collect():
        out.setdefault(r.report, {})[r.name] = r.cnt
    return out


def test_golden_catalog(spark):
    decoded = catalog.decode_catalog(lines_df(spark, GOLDEN_LINES))
    statuses = [r.status for r in decoded.orderBy("line_id").collect()]
    assert statuses == ["complete"] * 7 + ["incomplete", "blank", "undecodable"]
    got = _as_dict(reports.tagged_reports(catalog.complete_records(decoded), Vocabulary.default()))
    assert got == GOLDEN


def test_popularity_values(spark):
    from pyspark.sql import functions as F

    from cinemetrics.functions.text import popularity_sql

    df = spark.createDataFrame([(k,) for k in POPULARITY_CASES], "hot STRING")
    got = {r.hot: r.p for r in df.select("hot", F.expr(popularity_sql("hot")).alias("p")).collect()}
    assert got == POPULARITY_CASES
    assert all(brute.popularity(k) == v for k, v in POPULARITY_CASES.items())


@pytest.fixture(scope="module")
def table_case(spark, data_root):
    d = f"{data_root}/sf0.01"
    vocab = Vocabulary.from_table(tables.read_tag_vocab(spark, d))
    records = catalog.complete_records(catalog.decode_catalog(tables.read_film_lines(spark, d)))
    lines = [r.line for r in tables.read_film_lines(spark, d).select("line").collect()]
    recs = []
    for line in lines:
        status, fields = O.decode_catalog_line(line)
        if status == "complete":
            recs.append(fields)
    expected = brute.reports(recs, (set(vocab.genres), set(vocab.features), set(vocab.years)))
    return records, vocab, expected, len(recs)


def test_all_reports_match_brute_force(table_case):
    records, vocab, expected, _ = table_case
    got = _as_dict(reports.tagged_reports(records, vocab, list(schema.ALL_REPORTS)))
    for r in schema.ALL_REPORTS:
        assert got.get(r, {}) == expected[r], r


def test_tagged_equals_union_of_reports(table_case):
    records, vocab, _, n_complete = table_case
    tagged = reports.tagged_reports(records, vocab)
    union = None
    for r in schema.CATALOG_REPORTS:
        one = reports.report(records, vocab, r).selectExpr(f"'{r}' AS report", "name", "cnt")
        union = one if union is None else union.unionByName(one)
    assert sorted(tagged.collect()) == sorted(union.collect())
    sums = {r.report: r.s for r in tagged.groupBy("report").agg({"cnt": "sum"}).withColumnRenamed("sum(cnt)", "s").collect()}
    assert sums["release_time"] == n_complete
    assert sums["feature"] == n_complete


def test_results_do_not_depend_on_partitioning(table_case):
    records, vocab, _, _ = table_case
    a = sorted(reports.tagged_reports(records, vocab).collect())
    b = sorted(reports.tagged_reports(records.repartition(3).orderBy("line_id", ascending=False), vocab).collect())
    assert a == b


def test_film_tables_match_brute_force(spark, table_case):
    records, vocab, _, _ = table_case
    credits = films.film_credits(records).collect()
    genres = films.film_genres(records, vocab).collect()
    attrs = {r.line_id: r for r in films.film_attributes(records, vocab).collect()}
    stars_total = 0
    for r in records.collect():
        t = brute.tokens(r.tags)
        a = attrs[r.line_id]
        assert a.territory == brute.territory(t)
        assert a.release_year == brute.release_year(t, set(vocab.years))
        assert a.feature == brute.feature(t, set(vocab.features))
        assert a.runtime_bucket == brute.runtime_bucket(r.play_time)
        assert a.popularity == brute.popularity(r.hot)
        stars_total += len(brute.tokens(r.stars)) + len(brute.tokens(r.director))
    assert len(credits) == stars_total
    assert all(g.genre in vocab.genres for g in genres)


def test_top_labels_ties_by_bytes(spark):
    rows = [("b", 3), ("a", 3), ("A B", 2), ("A", 2), ("", 5), ("z", 1)]
    df = spark.createDataFrame(rows, "name STRING, cnt BIGINT")
    got = [(r.name, r.rank) for r in reports.top_labels(df, 4).orderBy("rank").collect()]
    assert got == [("", 1), ("a", 2), ("b", 3), ("A", 4)]


def test_generic_aggregates_match_reports(table_case):
    from pyspark.sql import functions as F

    from cinemetrics.operators.aggregates import count_by, integer_mean_by

    records, vocab, expected, _ = table_case
    derived = films.with_attributes(records, vocab)
    assert {r.name: r.cnt for r in count_by(derived, "territory").collect()} == expected["territory"]
    assert {r.name: r.cnt for r in count_by(derived, F.col("score")).collect()} == expected["user_rate"]
    got = {r.name: r.cnt for r in integer_mean_by(derived, "territory", "popularity").collect()}
    assert got == expected["territory_show"]
    assert [r.name for r in reports.sort_report(count_by(derived, "score")).collect()] == sorted(
        expected["user_rate"], key=lambda s: s.encode()
    )


def test_distinct_line_reports_match_brute_force(spark, data_root):
    from cinemetrics.plans import catalog_jobs

    d = f"{data_root}/odd"
    vocab = Vocabulary.from_table(tables.read_tag_vocab(spark, d))
    texts = {r.line for r in tables.read_film_lines(spark, d).select("line").collect()}
    recs = [f for st, f in (O.decode_catalog_line(t) for t in texts) if st == "complete"]
    expected = brute.reports(recs, (set(vocab.genres), set(vocab.features), set(vocab.years)))
    got = _as_dict(catalog_jobs.tagged_reports_distinct(spark, d))
    for r in schema.CATALOG_REPORTS:
        assert got.get(r, {}) == expected[r], r


def test_approx_distinct_labels_within_bound(table_case):
    records, vocab, expected, _ = table_case
    rows = reports.contributions(records, list(schema.CATALOG_REPORTS), vocab)
    got = {r.report: r.labels for r in reports.approx_distinct_labels(rows).collect()}
    exact = {r: len(expected[r]) for r in schema.CATALOG_REPORTS if expected[r]}
    assert set(got) == set(exact)
    assert all(abs(got[r] - n) <= 0.02 * n for r, n in exact.items())


def test_credit_and_genre_rows_exact(table_case):
    records, vocab, _, _ = table_case
    want_credits, want_genres = Counter(), Counter()
    for r in records.collect():
        for role, col in (("star", r.stars), ("director", r.director)):
            for i, name in enumerate(brute.tokens(col)):
                want_credits[(r.line_id, role, i + 1, name)] += 1
        for i, tag in enumerate(brute.tokens(r.tags)):
            if tag in vocab.genres:
                want_genres[(r.line_id, i + 1, tag)] += 1
    assert Counter(tuple(x) for x in films.film_credits(records).collect()) == want_credits
    assert Counter(tuple(x) for x in films.film_genres(records, vocab).collect()) == want_genres


def test_large_vocabulary(spark, table_case):
    """A vocabulary of more than 10,000 rows, which is joined, gives what the listed one gives."""
    records, vocab, _, _ = table_case
    tags = [("genre", x) for x in vocab.genres] + [("feature", x) for x in vocab.features] + [("year", x) for x in vocab.years]
    tags += [("other", vocab.other), ("genre", None), ("genre", vocab.genres[0])] + [("genre", f"made-up {i}") for i in range(10_001)]
    large = Vocabulary.from_table(spark.createDataFrame(tags, "kind STRING, tag STRING"))
    assert large.table is not None and large.other == vocab.other
    for operator in (films.film_genres, films.film_attributes, reports.tagged_reports):
        assert Counter(operator(records, large).collect()) == Counter(operator(records, vocab).collect())
