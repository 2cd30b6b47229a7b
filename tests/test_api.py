"""The composable operator API reproduces the golden catalog reports."""

from __future__ import annotations

from landed import lines_df
from test_reports import GOLDEN, GOLDEN_LINES

from cinemetrics import api
from cinemetrics.sources import catalog


def _golden_catalog(spark):
    good, rejects = api.split_malformed(catalog.decode_catalog(lines_df(spark, GOLDEN_LINES)))
    assert rejects.count() == 2
    return api.keep_complete(good)


def test_operator_composition(spark):
    films = _golden_catalog(spark)
    assert films.count() == 7
    actors = api.count_by(api.explode_list(films, "stars"), "stars")
    assert {r.name: r.cnt for r in actors.collect()} == GOLDEN["actor"]
    genres = api.keep_genres(api.explode_list(films, "tags", out="tag"), "tag")
    assert {r.name: r.cnt for r in api.count_by(genres, "tag").collect()} == GOLDEN["type"]
    terr = api.with_popularity(api.with_territory(films))
    got = {r.name: r.cnt for r in api.integer_mean_by(terr, "territory", "popularity").collect()}
    assert got == GOLDEN["territory_show"]
    years = api.count_by(api.with_release_year(films), "release_year")
    assert {r.name: r.cnt for r in years.collect()} == GOLDEN["release_time"]
    feats = api.count_by(api.with_feature(films), "feature")
    assert {r.name: r.cnt for r in feats.collect()} == GOLDEN["feature"]
    runs = api.count_by(api.with_runtime_bucket(films), "runtime_bucket")
    assert {r.name: r.cnt for r in runs.collect()} == GOLDEN["on_line_time"]
    assert {r.name: r.cnt for r in api.score_popularity(films).collect()} == GOLDEN["user_rate_show"]


def test_explode_list_other_separator(spark):
    df = spark.createDataFrame([("a|b||c||",), ("",), ("||",)], "x STRING")
    assert [r.x for r in api.explode_list(df, "x", "|").collect()] == ["a", "b", "", "c", ""]
