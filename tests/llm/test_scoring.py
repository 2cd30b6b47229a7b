"""Scores of texts: the base against a plain calculation, the model against the base on held-out texts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinemetrics.llm import scoring


def test_scores(spark):
    rng = random.Random(9)
    syllables = "sch ung ber ein lich der wh th ing".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    rows = [(k, " ".join(word() for _ in range(80)), "x") for k in range(300)]
    rows += [(900, None, "x"), (901, "", "x"), (902, "The THE\tthe \n", "x"), (903, "é😀 " * 3000, "x"), (903, "again", "x")]
    got = scoring.scored(spark.createDataFrame(rows, "doc_id long, text string, score string")).collect()
    tokens = lambda text: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["\n"]
    held = lambda k: zlib.crc32(str(k).encode()) % 7 == 2
    counts = Counter(t for k, text, _ in rows if not held(k) for t in tokens(text))
    total = sum(counts.values())
    expected = sorted(
        (k, held(k), len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), total,
         sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(text)))
        for k, text, _ in rows
    )
    found = sorted(tuple(r)[:6] for r in got)
    assert [x[:5] for x in found] == [x[:5] for x in expected]
    assert [x[5] for x in found] == pytest.approx([x[5] for x in expected])
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)
    assert all(r.score < 0 for r in got)


def test_word_order_counts(spark):
    rng = random.Random(3)
    names = [f"w{k}" for k in range(40)]
    follows = {w: rng.sample(names, 2) for w in names}
    rows = []
    for k in range(400):
        text = [rng.choice(names)]
        while len(text) < 60:
            text.append(rng.choice(follows[text[-1]]))
        rows.append((k, " ".join(text)))
    held = [(k, text) for k, text in rows if zlib.crc32(str(k).encode()) % 7 == 2]
    mixed = [(k, " ".join(rng.sample(text.split(), 60))) for k, text in held]
    got = scoring.scored(spark.createDataFrame(rows + mixed, "doc_id long, text string")).where("held_out").collect()
    scores = {}
    for r in got:
        scores.setdefault(r.doc_id, []).append(r.score)
    assert len(scores) == len(held) > 30
    # Two equally likely words follow each; alone, each word is one of forty.
    assert all(max(x) > -60 * math.log10(2.6) and min(x) < -60 * math.log10(30) for x in scores.values())
    assert scoring.scored(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_spelling_is_learned_from_all_training_texts(spark):
    """The last of 1,000 texts counts like the first; they fit as well as weights learned letter by letter."""
    rng = random.Random(5)
    rows = [(k, k % 4 == 0, " ".join("".join(rng.choices("abcdeé", [9, 5, 3, 2, 1, 1], k=rng.randint(1, 6))) for _ in range(8))) for k in range(1000)]
    counts = scoring.corpus_counts(spark.createDataFrame(rows, "row long, held boolean, text string"), 2).cache()
    runs = counts.where(F.col("block") <= scoring.FIRST_PART)
    found = Counter()
    for r in runs.collect():
        found.update(dict(zip(scoring.unpacked(r.keys, np.int64).tolist(), scoring.unpacked(r.totals, np.int64).tolist(), strict=True)))
    expected = Counter()
    for word in (w.encode() + b" " for _, held, text in rows if not held for w in text.split()):
        padded = bytes(3) + word
        expected.update(int.from_bytes(padded[k : k + 4], "big") for k in range(len(word)))
    assert found == expected

    key, number = (np.array(x) for x in zip(*sorted(expected.items()), strict=True))
    cells = scoring.letter_cells(key)
    letters = np.bincount(cells.ravel(), np.tile(number, 4), scoring.STARTS[-1])
    likely, buckets = scoring.estimates(cells, letters, letters.reshape(-1, 256).sum(axis=1), deleted=1)
    learned, weights, below = scoring.spelling_model(runs, letters).weights, np.full((4, scoring.BUCKETS), 0.5), np.full(len(key), 1 / 256)
    for order in range(4):
        for bucket in np.unique(buckets[order]):
            of, weight = buckets[order] == bucket, 0.5
            for _ in range(100):
                part = weight * likely[order][of]
                share = (number[of] * part / (part + (1 - weight) * below[of])).sum()
                weight = np.clip((share + 0.5) / (number[of].sum() + 1), 1e-6, 0.999)
            weights[order][bucket] = weight
        below = scoring.mixture(likely[: order + 1], buckets[: order + 1], weights)
    # The weights are those that make the training letters likeliest; an order that adds little may have others.
    fit = lambda chance: np.average(np.log(chance), weights=number)
    assert fit(scoring.mixture(likely, buckets, learned)) == pytest.approx(fit(below), abs=2e-4)
