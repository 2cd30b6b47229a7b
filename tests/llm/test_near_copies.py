"""Near copies of texts and vectors against brute force, with odd rows."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinemetrics.llm import caps, shingles


def lowest(ids, links):
    found = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize("shift", [0, -40, -(2**63)])
def test_texts(spark, shift):
    rng = random.Random(8)
    base = [f"Word{k}" for k in range(60)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "one two"), (4, "ONE\ttwo"), (5, "one two three"), (6, "x " * 9000)]
    for k in range(10, 60):  # near copies of each other, some just below the bound
        text = list(base)
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(60)] = f"new{k}"
        rows.append((k, " ".join(text)))
    rows += [(k, " ".join(base[:30]) + " " + " ".join(f"own{k}x{i}" for i in range(40))) for k in range(60, 80)]
    rows = [(k + shift, text) for k, text in rows]
    sets = {}
    for k, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, size string")
    got = shingles.near_copies(docs).collect()
    assert {r.doc_id: r.n_shingles for r in got} == {k: len(s) for k, s in sets.items()}
    assert {r.doc_id: r.component_id for r in got} == lowest(sets, links)
    assert shingles.near_copies(docs.limit(0)).count() == 0


def test_blocks_answer_with_one_row_for_many_documents(spark, monkeypatch):
    """Counts of n-grams that other rows have too, over many blocks, equal brute force."""
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 2000)
    rng = random.Random(2)
    rows = [(k - 100, " ".join(f"w{rng.choice('ab')}{i}" for i in range(40))) for k in range(200)]
    sets = {k: shingles.half_sets(pa.array([text]), 0)[1].tolist() for k, text in rows}
    often = Counter(itertools.chain(*sets.values()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.shared for r in shingles.shared_columns(docs, 0).collect()}
    assert got == {k: n for k, own in sets.items() if (n := sum(often[c] > 1 for c in own))}
    ids = np.arange(-5000, 5000)
    answer = shingles.packed(ids, ids % 7, 4)
    assert answer.num_rows == 4
    assert sorted(zip(*shingles.unpacked(pa.concat_tables([answer, answer])).to_pydict().values(), strict=True)) == [
        (i, 2 * (i % 7)) for i in ids.tolist()
    ]


def test_marks_rule_out_most_pairs_below_the_bound_and_no_link(spark):
    """Copies of one text with several changes each: few of the pairs that don't link are counted."""
    rng = np.random.default_rng(4)
    base = rng.integers(-(2**62), 2**62, 150)
    sets = []
    for changes in rng.integers(0, 45, 120):
        own = base.copy()
        own[rng.choice(150, changes, replace=False)] = rng.integers(-(2**62), 2**62, changes)
        sets.append((len(sets), own.tolist(), len(own)))
    rows = spark.createDataFrame(sets, "doc_id long, shingles array<long>, size long")
    one = rows.select("doc_id", "size", F.arrow_udf(shingles.set_marks, "array<bigint>")("shingles").alias("marks"))
    pairs = one.join(one.selectExpr("doc_id AS b", "size AS other_size", "marks AS other_marks"), F.col("doc_id") < F.col("b"))
    near = {(r.doc_id, r.b) for r in pairs.where(shingles.near_marks("size", "marks", "other_size", "other_marks")).collect()}
    shared = {(a[0], b[0]): len({*a[1]} & {*b[1]}) for a, b in itertools.combinations(sets, 2)}
    links = {pair for pair, n in shared.items() if 100 * n >= 80 * (300 - n)}
    assert links and links <= near and len(near - links) < 0.2 * len(shared.keys() - links)


@pytest.mark.parametrize("block", [2048, 7])
def test_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(caps, "BLOCK", block)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(12, 32))
    rows = [(k, (centre[k % 12] + rng.normal(size=32) * 0.12).tolist(), int(k % 12 % 3)) for k in range(200)]
    rows += [(k, rows[5][1], rows[5][2]) for k in range(200, 230)]  # exact copies
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in rows}
    links = [(a[0], b[0]) for a, b in itertools.combinations(rows, 2) if a[2] == b[2] and unit[a[0]] @ unit[b[0]] >= 0.98]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, rows[0][1], None), (904, [], 0), (905, [1.0, None], 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in caps.near_directions(vectors).collect()}
    assert len(got) == 236 and all(got[k].n_links == 0 and got[k].kept for k in range(900, 906))
    expected, count = lowest(unit, links), Counter(itertools.chain(*links))
    assert len(links) > 50 and all((got[k].n_links, got[k].component_id) == (count[k], expected[k]) for k in unit)


@pytest.mark.parametrize(("dimensions", "codewords"), [(64, 4), (64, 40), (7, 9), (1, 4)])
def test_linked_vectors_meet_once(dimensions, codewords):
    """Of two vectors at the very bound, the one nearer to its home meets the other there."""
    rng = np.random.default_rng(5)
    one = caps.units(pd.Series(list(rng.normal(size=(2000, dimensions)))))
    aside = rng.normal(size=one.shape)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    other = one * 0.98 + aside * np.sqrt(1 - 0.98**2) if dimensions > 1 else one
    (near, home, *visits), (far, away, *visited) = (caps.decoded(x, codewords) for x in (one, other))
    here, there = set(zip(*visits, strict=True)), set(zip(*visited, strict=True))
    assert all((k, home[k]) in there if near[k] >= far[k] else (k, away[k]) in here for k in range(len(one)))


def test_vectors_without_ids_or_rows(spark):
    columns = "vec_id long, embedding array<float>, label int, unit string, filters string"
    rows = [(None, [1.0, 0.5], 1, "x", "x")] * 2 + [(3, [1.0, 0.5], 1, "x", "x"), (4, [2.0, 1.0], 1, "x", "x")]
    got = caps.near_directions(spark.createDataFrame(rows, columns)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [(0, 0, 0, True)] * 2 + [(3, 1, 3, True), (4, 1, 3, False)]
    assert caps.near_directions(spark.createDataFrame([], columns)).count() == 0
