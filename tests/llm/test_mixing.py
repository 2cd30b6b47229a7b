"""Mixing: targets against a plain calculation, words near the targets, and odd rows."""

import pytest
from pyspark.sql import functions as F

from cinemetrics.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (1, 2, 3)[k % 3] for k, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        left = [s for s in names if s not in fixed]
        rest = total - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        over = {s: 3 * sizes[s] for s in left if share[s] > 3 * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, "w " * (1 + k * 7919 % 90), "hot" if k % 3 else f"s{k % 5}", "x") for k in range(3000)]
    rows += [(9000, None, None, "x"), (9001, "one two", None, "x"), (9002, "", "zz", "x"), (7, "w w", "é", "x")]
    return spark.createDataFrame(rows + rows[:3], SCHEMA)


def test_taken_words_come_near_the_targets(spark, docs):
    units = mixing.document_units(docs)
    sizes = {r.source: r.s for r in units.groupBy("source").agg(F.sum(F.expr("size * rows")).alias("s")).collect()}
    expected = plain_targets(sizes)
    got = mixing.mixed(docs).collect()
    assert sum(r.rows for r in got) == docs.count()
    for source, target in expected.items():
        own = [r for r in got if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.size * r.rows * r.copies for r in own) - target) <= max(r.size * r.rows for r in own)
    assert max(r.copies for r in got) <= 3
    key = lambda r: (r.doc_id, r.size)
    assert sorted(map(key, got)) == sorted(map(key, mixing.mixed(docs.repartition(5)).collect()))


def test_reruns_agree_and_copies_keep_all_columns(docs):
    first = {(r.doc_id, r.size): r.copies for r in mixing.mixed(docs).collect()}
    again = {(r.doc_id, r.size): r.copies for r in mixing.mixed(docs.repartition(7)).collect()}
    assert first == again
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.rows * r.copies for r in mixing.mixed(docs).collect())


def test_each_document_keeps_its_chance(spark):
    rows = spark.range(4000).select(
        F.lit("a").alias("source"), F.col("id").alias("doc_id"), (1 + F.col("id") % 9).alias("size"),
        (0.3 * (1 + F.col("id") % 9)).alias("words"), F.lit(4000).alias("units"),
    )
    shares = {r.size: r.p for r in mixing.rounded(rows).groupBy("size").agg(F.avg(F.col("taken").cast("int")).alias("p")).collect()}
    assert all(abs(p - 0.3) < 0.1 for p in shares.values()), shares


def test_no_documents(docs):
    assert mixing.mixed(docs.where(F.lit(False))).count() == 0
