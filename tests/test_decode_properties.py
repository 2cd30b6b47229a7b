"""Property test: random near-JSON lines decode the same in Spark and in the oracle."""

from __future__ import annotations

import json

from landed import lines_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import json_oracle as O
from cinemetrics.schema import CATALOG_FIELDS, RATING_FIELDS
from cinemetrics.sources import catalog, ratings

TEXT = st.text(alphabet=st.sampled_from(list('ab ,:[]{}"\\\n\t万亿-01.9其它😀')), max_size=12)
NUMBER = st.one_of(
    st.integers(-(10**12), 10**12).map(str),
    st.sampled_from(["0", "-0", "8.50", "1e3", "-2.5E-3", "12.0", "3000000000", "4.5", "1.0E+2"]),
)
KEYS = st.sampled_from(list(CATALOG_FIELDS) + list(RATING_FIELDS) + ["Director", "extra", "Uid"])


def _value(depth: int = 0):
    scalars = [TEXT.map(json.dumps), NUMBER, st.sampled_from(["true", "false", "null"])]
    if depth < 2:
        nested = st.lists(st.deferred(lambda: _value(depth + 1)), max_size=3)
        scalars.append(nested.map(lambda xs: "[" + ",".join(xs) + "]"))
        scalars.append(_object(depth + 1))
    return st.one_of(*scalars)


def _object(depth: int = 0):
    pair = st.tuples(KEYS, st.booleans(), st.deferred(lambda: _value(depth)))

    def render(pairs):
        return "{" + ",".join((f'"{k}"' if q else k) + ":" + v for k, q, v in pairs) + "}"

    # Keys repeat freely at the top level; inside nested values they are
    # unique, because a repeated key there is read differently (see README).
    unique = {"unique_by": lambda p: p[0]} if depth else {}
    return st.lists(pair, max_size=8, **unique).map(render)


def _line():
    damage = st.sampled_from(["", " ", "\t", " x", "}", "]", ",", ",{}]", "\n"])
    return st.tuples(_object(), damage, st.integers(0, 3), st.booleans()).map(
        lambda t: (t[0][: len(t[0]) - t[2]] if t[3] else t[0]) + t[1]
    )


# Made-up, randomly damaged lines; many are undecodable on purpose.
LINES = st.lists(_line(), min_size=20, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(LINES)
def test_random_lines_match_oracle(spark, lines):
    got = catalog.decode_catalog(lines_df(spark, lines)).orderBy("line_id").collect()
    for line, r in zip(lines, got):
        status, fields = O.decode_catalog_line(line)
        out = {f: r[f] for f in CATALOG_FIELDS} if r.status in ("complete", "incomplete") else None
        assert (status, fields) == (r.status, out), line
    got = ratings.decode_ratings(lines_df(spark, lines)).orderBy("line_id").collect()
    for line, r in zip(lines, got):
        status, vals = O.decode_rating_line(line)
        out = (r.movie, r.rate, r.timeStamp, r.uid) if r.status == "valid" else None
        assert (status, vals) == (r.status, out), line
