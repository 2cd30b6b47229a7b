"""Decoders against the brute-force JSON oracle and hand-made edge cases."""

from __future__ import annotations

import pytest
from landed import lines_df

import json_oracle as O
from cinemetrics.schema import CATALOG_FIELDS
from cinemetrics.sources import catalog, ratings, tables

# Made-up catalog lines covering the accepted-line rules.
EDGE_CATALOG = [
    '{"director":"a","img":"","hot":25,"play_time":"","description":"","stars":"","score":8.50,'
    '"alias":"","tags":true,"short_desc":"","name":"n","play_url":""}',
    '{"director":"a","img":"","hot":"1","play_time":"","description":"","stars":"","score":"",'
    '"alias":"","tags":"","short_desc":"","name":"n","play_url":""} trailing',
    '{"director":"a","img":"","hot":"1","play_time":"","description":"","stars":"","score":"",'
    '"alias":"","tags":"","short_desc":"","name":"n","play_url":""}}',
    '  {director:"a",img:"",hot:"1",play_time:"",description:"x]}{[",stars:"",score:"",'
    'alias:"",tags:"",short_desc:"",name:"n",play_url:""}\t',
    '{"director":["a"],"img":"","hot":"1","play_time":"","description":"","stars":"","score":"",'
    '"alias":"","tags":"","short_desc":"","name":"n","play_url":""}',
    '{"director":"a","img":"","hot":"1","play_time":"","description":"","stars":"","score":"",'
    '"alias":"","tags":"","short_desc":"","name":"n","play_url":"","crawl":{"director":[1]}}',
    '{"Director":"a","img":"","hot":"1","play_time":"","description":"","stars":"","score":"",'
    '"alias":"","tags":"","short_desc":"","name":"n","play_url":""}',
    '{"director":null,"img":"","hot":"1","play_time":"","description":"","stars":"","score":"",'
    '"alias":"","tags":"","short_desc":"","name":"n","play_url":""}',
    '{"director":"a","img":"","hot":"1","play_time":"","description":"","stars":"","score":"",'
    '"alias":"","tags":"","short_desc":"","name":"n","play_url":""},{}]',
    '{"director":"\\u5c9a\\"q\\\\","img":"","hot":"1","play_time":"","description":"","stars":"",'
    '"score":-0.5e2,"alias":"","tags":"","short_desc":"","name":"n","play_url":""}',
    "",
    "   ",
    "\t",
    "[]",
    "null",
    '[{"director":"x"}]',
    "<html>503</html>",
    '{"director":"a",}',
    '{"director":"cut',
    "{}",
]

# Made-up rating lines covering the field rules.
EDGE_RATINGS = [
    '{"movie":"m1","rate":5,"timeStamp":"1","uid":1}',
    '{"movie":"m1","rate":"4.5","timeStamp":"7","uid":"2"}',
    '{"movie":"m2","rate":1,"timeStamp":8,"uid":2.0}',
    '{"movie":"m1","rate":3,"timeStamp":"9"}',
    '{"movie":"m1","timeStamp":"10","uid":3}',
    '{"movie":"m1","rate":5,"uid":4}',
    '{"movie":"m1","rate":"good","timeStamp":"13","uid":4}',
    '{"movie":"m1","rate":5,"timeStamp":"14","uid":4.5}',
    '{"movie":"m1","rate":5,"timeStamp":"14","uid":3000000000}',
    '{"movie":"m1","rate":5,"timeStamp":"14","uid":1e3}',
    '{"movie":"m1","rate":5,"timeStamp":"14","uid":"12.0"}',
    '{"movie":"m1","rate":null,"timeStamp":"14","uid":null}',
    '{"movie":12,"rate":5,"timeStamp":"14","Uid":7}',
    '{"movie":"m1","rate":"５","timeStamp":"14","uid":1}',
    '{"movie":"m1","rate":"4,5","timeStamp":"14","uid":1}',
    '{"movie":"m1","rate":[1],"timeStamp":"14","uid":1}',
    '{"movie":"m1","rate":1.5.0,"timeStamp":"14","uid":1}',
    '{"movie":"m1","rate":5,}x',
    "rate=5 uid=3",
    "",
    " ",
    "[1,2]",
    "null",
]


def _check_catalog(decoded_rows):
    bad = []
    for r in decoded_rows:
        status, fields = O.decode_catalog_line(r.line)
        got = {f: r[f] for f in CATALOG_FIELDS} if r.status in ("complete", "incomplete") else None
        if status != r.status or fields != got:
            bad.append((r.line[:120], status, r.status))
    assert not bad, bad[:5]


def _check_ratings(decoded_rows):
    bad = []
    for r in decoded_rows:
        status, vals = O.decode_rating_line(r.line)
        got = (r.movie, r.rate, r.timeStamp, r.uid) if r.status == "valid" else None
        if status != r.status or vals != got:
            bad.append((r.line[:120], status, r.status, vals, got))
    assert not bad, bad[:5]


def test_catalog_edge_lines(spark):
    rows = catalog.decode_catalog(lines_df(spark, EDGE_CATALOG)).collect()
    _check_catalog(rows)
    by_line = {r.line: r for r in rows}
    first = by_line[EDGE_CATALOG[0]]
    assert (first.status, first.hot, first.score, first.tags) == ("complete", "25", "8.50", "true")
    assert by_line[EDGE_CATALOG[1]].status == "undecodable"
    assert by_line[EDGE_CATALOG[2]].status == "undecodable"
    assert by_line[EDGE_CATALOG[3]].status == "complete"
    assert by_line[EDGE_CATALOG[5]].status == "complete"
    assert by_line[EDGE_CATALOG[6]].status == "incomplete"
    assert by_line[EDGE_CATALOG[9]].director == '岚"q\\'
    assert by_line[EDGE_CATALOG[9]].score == "-0.5e2"
    assert [by_line[x].status for x in ("", "   ", "\t")] == ["blank"] * 3


def test_rating_edge_lines(spark):
    rows = ratings.decode_ratings(lines_df(spark, EDGE_RATINGS)).collect()
    _check_ratings(rows)
    valid = [(r.movie, r.rate, r.uid) for r in rows if r.status == "valid"]
    assert ("m1", 3.0, 0) in valid and ("m1", 0.0, 0) in valid and ("12", 5.0, 0) in valid
    assert ("m1", 5.0, 1000) in valid and ("m1", 5.0, 12) in valid


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_decoders_match_oracle_on_tables(spark, data_root, which):
    d = f"{data_root}/{which}"
    _check_catalog(catalog.decode_catalog(tables.read_film_lines(spark, d)).collect())
    _check_ratings(ratings.decode_ratings(tables.read_rating_lines(spark, d)).collect())


def test_every_line_accounted_once(spark, data_root):
    d = f"{data_root}/sf0.01"
    decoded = catalog.decode_catalog(tables.read_film_lines(spark, d))
    n = tables.read_film_lines(spark, d).count()
    rej = catalog.catalog_rejects(decoded)
    comp = catalog.complete_records(decoded)
    assert rej.count() + comp.count() == n
    assert rej.union(comp.select(*rej.columns[:4], "status")).select("line_id").distinct().count() == n
    audit = catalog.catalog_load_audit(decoded).collect()
    assert sum(r.lines for r in audit) == n
    assert all(r.blank + r.undecodable + r.incomplete + r.complete == r.lines for r in audit)
    rd = ratings.decode_ratings(tables.read_rating_lines(spark, d))
    nr = tables.read_rating_lines(spark, d).count()
    assert ratings.rating_rejects(rd).count() + ratings.rating_records(rd).count() == nr
    raudit = ratings.rating_load_audit(rd).collect()
    assert all(r.blank + r.undecodable + r.invalid + r.valid == r.lines for r in raudit)


def test_repeated_lines_match_brute_force(spark, data_root):
    from collections import defaultdict

    d = f"{data_root}/odd"
    lines = tables.read_film_lines(spark, d)
    copies = defaultdict(list)
    for r in lines.select("src_file", "line").collect():
        if O.decode_catalog_line(r.line)[0] in ("complete", "incomplete"):
            copies[r.line].append(r.src_file)
    expected = {t: (len(fs), len(set(fs))) for t, fs in copies.items() if len(fs) >= 2}
    got = {r.line: (r.copies, r.files) for r in catalog.repeated_lines(catalog.decode_catalog(lines)).collect()}
    assert got == expected


def test_plain_rating_lines_are_not_parsed(spark):
    """One pattern takes the fields of plain lines, with the same result as a parse; all others are parsed."""
    plain = {
        '{"movie":"12","rate":3.5,"timeStamp":"9","uid":7}': ("valid", "12", 3.5, "9", 7),
        '{"uid":"7","timeStamp":9,"movie":"a,:}b","more":"x"}': ("valid", "a,:}b", 0.0, "9", 7),
        '{"movie":"1","movie":"","timeStamp":"9","rate":"4","uid":0}': ("valid", "", 4.0, "9", 0),
        '{"movie":"1","rate":4}': ("invalid", None, None, None, None),
    }
    parsed = {
        '{"movie":"1\\n","rate":1e1,"timeStamp":0.50,"uid":7.0}': ("valid", "1\n", 10.0, "0.50", 7),
        '{"movie":"1","rate":"x","timeStamp":"9"}': ("invalid", None, None, None, None),
        '{"movie":"1","timeStamp":"9",}': ("undecodable", None, None, None, None),
        '{"movie":"1","timeStamp":"9","uid":01}': ("undecodable", None, None, None, None),
        "\x01a\x01b\x01c\x01d\x01e": ("undecodable", None, None, None, None),
        "": ("blank", None, None, None, None),
    }
    lines = lines_df(spark, [*plain, *parsed])
    found = ratings.decode_ratings(lines).orderBy("line_id").collect()
    assert [(r.status, r.movie, r.rate, r.timeStamp, r.uid) for r in found] == [*plain.values(), *parsed.values()]
    taken = lines.withColumn("_p", ratings.plain_values()).where("_p is not null").orderBy("line_id").collect()
    assert [r.line for r in taken] == [*plain]
