"""Streaming jobs against the batch jobs, with a stop and restart between deliveries."""

from __future__ import annotations

from collections import Counter

import pytest
from landed import lines_df
from pyspark.sql import functions as F

from cinemetrics.operators import ratings as ops
from cinemetrics.operators import reports
from cinemetrics.sources import catalog, ratings, tables
from cinemetrics.sources.vocabulary import Vocabulary
from cinemetrics.streaming import catalog as catalog_stream
from cinemetrics.streaming import ratings as rating_stream


def _deliver(lines, landing, parts=2):
    cut = lines.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    for cond in (F.col("loaded_at") <= F.lit(cut), F.col("loaded_at") > F.lit(cut)):
        lines.where(cond).repartitionByRange(parts, "loaded_at").write.mode("append").parquet(landing)
        yield


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_rating_streams_equal_batch(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    lines = tables.read_table(spark, d, "rating_lines")
    landing, out, chk = (str(tmp_path / k) for k in ("landing", "out", "chk"))
    for _ in _deliver(lines, landing):
        stream = rating_stream.rating_line_stream(spark, landing)
        rating_stream.start_rating_stream(stream, out, chk).awaitTermination()
    decoded = ratings.decode_ratings(lines)
    recs = ratings.rating_records(decoded)
    assert _bag(rating_stream.user_rating_counts_view(spark, out)) == _bag(ops.user_rating_counts(recs))
    assert _bag(rating_stream.top_raters_view(spark, out)) == _bag(ops.top_raters(recs))
    assert _bag(rating_stream.top_ratings_per_user_view(spark, out)) == _bag(ops.top_ratings_per_user(recs))
    assert _bag(rating_stream.rating_rejects_view(spark, out)) == _bag(ratings.rating_rejects(decoded))
    hourly = decoded.groupBy(rating_stream.utc_hour("loaded_at").alias("h")).agg(
        F.count(F.lit(1)), F.count(F.when(F.col("status") == "valid", 1))
    )
    assert _bag(rating_stream.hourly_arrivals_view(spark, out)) == _bag(hourly)


def test_catalog_stream_equals_batch(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    lines = tables.read_table(spark, d, "film_lines")
    vocab = Vocabulary.from_table(tables.read_tag_vocab(spark, d))
    landing, out, chk = (str(tmp_path / k) for k in ("landing", "out", "chk"))
    for _ in _deliver(lines, landing):
        stream = catalog_stream.catalog_line_stream(spark, landing)
        catalog_stream.start_catalog_stream(stream, vocab, out, chk).awaitTermination()
    decoded = catalog.decode_catalog(lines)
    expected = reports.tagged_reports(catalog.complete_records(decoded), vocab)
    assert _bag(catalog_stream.tagged_reports_view(spark, out)) == _bag(expected)
    assert _bag(catalog_stream.catalog_rejects_view(spark, out)) == _bag(catalog.catalog_rejects(decoded))


def test_a_batch_that_stops_part_way_runs_again(spark, data_root, tmp_path, monkeypatch):
    lines = tables.read_table(spark, f"{data_root}/sf0.001", "rating_lines")
    landing, out, chk = (str(tmp_path / k) for k in ("landing", "out", "chk"))
    lines.coalesce(1).write.parquet(landing)

    def stops(root, n):
        raise RuntimeError("stopped after three of four tables")

    with monkeypatch.context() as patched:
        patched.setattr(rating_stream, "top_ratings_table", stops)
        with pytest.raises(Exception, match="stopped"):
            rating_stream.start_rating_stream(rating_stream.rating_line_stream(spark, landing), out, chk).awaitTermination()
    rating_stream.start_rating_stream(rating_stream.rating_line_stream(spark, landing), out, chk).awaitTermination()
    records = ratings.rating_records(ratings.decode_ratings(lines))
    assert _bag(rating_stream.user_rating_counts_view(spark, out)) == _bag(ops.user_rating_counts(records))
    assert _bag(rating_stream.top_ratings_per_user_view(spark, out)) == _bag(ops.top_ratings_per_user(records))
    assert len(rating_stream.users_table(out).live(spark)) == 1


def test_small_files_make_one_batch(spark, data_root, tmp_path):
    lines = tables.read_table(spark, f"{data_root}/sf0.001", "rating_lines")
    landing, out, chk = (str(tmp_path / k) for k in ("landing", "out", "chk"))
    lines.repartition(6).write.parquet(landing)
    rating_stream.start_rating_stream(rating_stream.rating_line_stream(spark, landing), out, chk).awaitTermination()
    assert [(s.first, s.last) for s in rating_stream.users_table(out).live(spark)] == [(0, 0)]
    assert rating_stream.hourly_arrivals_view(spark, out).agg(F.sum("lines")).first()[0] == lines.count()


def test_a_kept_batch_holds_the_text_of_rejects_only(spark):
    lines = lines_df(spark, ['{"movie":"1","rate":4,"timeStamp":"5","uid":7}', "no object", ""])
    kept = rating_stream.text_of_rejects(ratings.decode_ratings(lines), ratings.STATUS_VALID).orderBy("loaded_at").collect()
    assert [(r.status, r.uid, r.line_id, r.line) for r in kept] == [
        ("valid", 7, None, None),
        ("undecodable", None, 2, "no object"),
        ("blank", None, 3, ""),
    ]
