"""Recommendations and casts against brute force, over many small blocks."""

from __future__ import annotations

import itertools
import random
import uuid
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cinemetrics.operators import films, recommend

RATED = "uid INT, movie STRING, rate DOUBLE, rated_at BIGINT, line_id BIGINT"


def made(seed, users, movies, rate):
    """Ratings made up by a rule; user 0 has rated nearly everything, the last user one movie."""
    rng = random.Random(seed)
    rows = []
    for u in range(users):
        count = movies - 2 if u == 0 else 1 if u == users - 1 else rng.randint(2, movies // 2)
        rows += [(u, f"m{m}", rate(u, m, rng), rng.choice([None, 5, 7]), 1000 * u + m) for m in rng.sample(range(movies), count)]
    return rows


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(recommend, "USERS", 9)
    monkeypatch.setattr(recommend, "MOVIES", 4)

    def given(learned, uids, movies):
        vector = lambda key, k: F.array(*[F.xxhash64(key, F.lit(k + i)) % 1000 / 100.0 for i in range(3)]).alias("vector")
        return uids.select("uid", vector("uid", 0)), movies.select("movie_no", "movie", vector("movie", 9))

    monkeypatch.setattr(recommend, "taste", given)
    rows = made(1, 30, 25, lambda u, m, rng: 3.0)
    current = spark.createDataFrame(rows, RATED)
    users, movies = given(None, current.select("uid").distinct(), current.select("movie", F.lit(1).alias("movie_no")).distinct())
    users, movies = ({r[0]: np.array(r.vector) for r in x.collect()} for x in (users, movies.select("movie", "vector")))
    got = recommend.recommendations(current, 10).collect()
    for uid, vector in users.items():
        mine = [r for r in rows if r[0] == uid]
        unrated = sorted((float(vector @ movies[m]) for m in movies if m not in {r[1] for r in mine}), reverse=True)[:10]
        found = sorted((r for r in got if r.uid == uid), key=lambda r: r.position)
        held = [r for r in found if r.position == 0]
        assert np.allclose([r.predicted for r in found if r.position], unrated)
        assert [r.position for r in found if r.position] == list(range(1, len(unrated) + 1))
        assert all(r.rate is None and np.isclose(r.predicted, vector @ movies[r.movie]) for r in found if r.position)
        last = max(mine, key=lambda r: (r[3] is not None, r[3] or 0, r[4]))
        assert [(r.movie, r.rate) for r in held] == ([(last[1], last[2])] if len(mine) > 1 else [])


def test_search_is_exact_and_leaves_out_most_movies(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(recommend, "MOVIES", 100)
    search = recommend.best_unrated

    def counted(n):
        def searched(users, movies):
            asked = len(users) - users["vector"].null_count
            (tmp_path / uuid.uuid4().hex).write_text(str(asked * len(movies)))
            return search(n)(users, movies)

        return searched

    monkeypatch.setattr(recommend, "best_unrated", counted)
    rng = np.random.default_rng(5)
    tastes = np.c_[np.ones(300), rng.normal(0, 0.3, 300), rng.normal(0, 0.2, (300, 3))]
    traits = np.c_[rng.normal(3, 0.3, 3000), np.ones(3000), rng.normal(0, 0.5, (3000, 3))]
    rated = {(u, m) for u in range(300) for m in np.argsort(-traits @ tastes[u])[: 2000 if u == 0 else u % 7].tolist()}
    frame = lambda name, rows: spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], f"{name} INT, vector ARRAY<DOUBLE>")
    got = recommend.best_movies(frame("uid", tastes), frame("movie_no", traits), spark.createDataFrame(sorted(rated), "uid INT, movie_no INT"), 10)
    found = {(r.uid, r.position): r.movie_no for r in got.collect()}
    for u in range(300):
        order = [m for m in np.argsort(-traits @ tastes[u]).tolist() if (u, m) not in rated]
        assert [found.pop((u, k)) for k in range(1, 11)] == order[:10]
    assert not found
    assert sum(int(f.read_text()) for f in tmp_path.iterdir()) < 300 * 3000 / 2


def test_taste_is_learned(spark):
    """Half of the users like the even movies, the others the odd ones; the mean says nothing."""
    rows = made(2, 80, 60, lambda u, m, rng: 5.0 if (u + m) % 2 else 1.0)
    got = recommend.recommendations(spark.createDataFrame(rows, RATED)).cache()
    error = recommend.held_out_error(got, 3.0).first()
    assert error.ratings == 79 and error.error < 0.8 * error.error_of_mean
    liked = [(r.uid + int(r.movie[1:])) % 2 for r in got.where("position BETWEEN 1 AND 5").collect() if 0 < r.uid < 79]
    assert np.mean(liked) > 0.95


def test_recommendations_without_ratings(spark):
    assert recommend.recommendations(spark.createDataFrame([], RATED)).count() == 0
    one = recommend.recommendations(spark.createDataFrame([(1, "a", 4.0, 1, 1)], RATED))
    assert one.count() == 0


def test_costars(spark):
    rng = random.Random(3)
    casts = [",".join(rng.choices(["a", "B", " a", "é", "𝒳", "Ａ", "", "b-c"], k=rng.randint(0, 6))) for _ in range(60)]
    casts += [",".join(f"n{k}" for k in range(450)), "a,b", ",", ""]
    expected = Counter()
    for cast in casts:
        tokens = cast.rstrip(",").split(",") if cast.rstrip(",") else [""] * (cast == "")
        expected.update(itertools.combinations(sorted(set(tokens), key=str.encode), 2))
    got = films.costar_pairs(spark.createDataFrame([(c,) for c in casts], "stars STRING")).collect()
    assert {(r.star_a, r.star_b): r.films for r in got} == expected and len(got) == len(expected)
