"""Charts, changes of opinion, adjusted rates and related movies against brute force, on made-up ratings."""

from __future__ import annotations

import datetime
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from cinemetrics.operators import opinions

CURRENT = "uid INT, movie STRING, rate DOUBLE, rated_at BIGINT, line_id BIGINT"


@pytest.fixture(scope="module")
def rows():
    """User 0 has rated every movie, and everyone has rated movie m0; some rates and times are no use."""
    rng = random.Random(4)
    pairs = {(u, m) for u in range(40) for m in range(25) if not u or not m or rng.random() < 0.2}
    times = [None, -(2**63), -1, 0, 86399, 86400, 2**63 - 1, *(rng.randrange(10**6) for _ in range(30))]
    return [(u, f"m{m}", rng.choice([0.0, 0.5, 3.0, 3.5, 4.0, 5.0, 9.0]), rng.choice(times), i) for i, (u, m) in enumerate(sorted(pairs))]


def test_weekly_chart(spark):
    rng = random.Random(5)
    stamps = ["-5", "x", "", "253402300800", "253402300799", "0", "345599", "345600", "+950000"]
    rows = [(rng.randrange(30), f"m{rng.randrange(6)}", rng.choice([*stamps, str(rng.randrange(3_000_000))])) for _ in range(900)]
    raters = defaultdict(set)
    for uid, movie, stamp in rows:
        if stamp.lstrip("+").isdigit() and int(stamp) < 253402300800:
            day = datetime.date(1970, 1, 1) + datetime.timedelta(days=int(stamp) // 86400)
            raters[day - datetime.timedelta(days=day.weekday()), movie].add(uid)
    expected, before, weeks = set(), {}, defaultdict(int)
    for week in sorted({w for w, _ in raters}):
        chart = sorted((-len(uids), movie) for (w, movie), uids in raters.items() if w == week)[:3]
        for position, (count, movie) in enumerate(chart, 1):
            weeks[movie] += 1
            before[week, movie] = position
            expected.add((week, position, movie, -count, before.get((week - datetime.timedelta(days=7), movie)), weeks[movie]))
    got = opinions.weekly_chart(spark.createDataFrame(rows, "uid INT, movie STRING, timeStamp STRING"), 3).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)


def test_rate_shifts(spark, rows):
    timed = defaultdict(list)
    for _, movie, rate, at, _ in rows:
        if 0.5 <= rate <= 5 and at is not None:
            timed[movie].append((at, rate))
    timed["alike"] = [(5, 4.1), (6, 4.1), (7, 4.1)]
    timed["once"] = [(5, 4.0), (5, 1.0)]
    more = [(100 + i, movie, rate, at, i) for movie in ("alike", "once") for i, (at, rate) in enumerate(timed[movie])]
    expected = {}
    for movie, rated in timed.items():
        splits = []
        for s in sorted({at for at, _ in rated})[1:]:
            sides = [r for at, r in rated if at < s], [r for at, r in rated if at >= s]
            (p, q), (a, b) = map(len, sides), map(np.mean, sides)
            splits.append((-round(p * q / (p + q) * (a - b) ** 2, 6), s, p, a, q, b))
        if splits:
            expected[movie] = min(splits)[1:]
    got = {r.movie: tuple(r)[1:] for r in opinions.rate_shifts(spark.createDataFrame(rows + more, CURRENT)).collect()}
    assert got.keys() == expected.keys() and "once" not in got
    assert all(np.allclose(got[m], expected[m], rtol=1e-12) and got[m][0] == expected[m][0] for m in expected)


def test_adjusted_rates(spark, rows):
    used = [(uid, int(movie[1:]), rate) for uid, movie, rate, *_ in rows if 0.5 <= rate <= 5]
    mean = np.mean([rate for *_, rate in used])
    system, right = np.diag(np.full(65, 10.0)), np.zeros(65)
    for uid, movie, rate in used:
        both = [uid, 40 + movie]
        system[np.ix_(both, both)] += 1
        right[both] += rate - mean
    offsets = np.linalg.solve(system, right)[40:]
    got = opinions.adjusted_rates(spark.createDataFrame(rows, CURRENT)).collect()
    assert len(got) == len({movie for _, movie, _ in used})
    for r in got:
        assert math.isclose(r.adjusted_rate, mean + offsets[int(r.movie[1:])], abs_tol=1e-8)
        assert r.raters == sum(f"m{movie}" == r.movie for _, movie, _ in used)
    alike = spark.createDataFrame([(1, "a", 4.0, 1, 1), (2, "b", 4.0, 1, 2)], CURRENT)
    assert {r.adjusted_rate for r in opinions.adjusted_rates(alike).collect()} == {4.0}
