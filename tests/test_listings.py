"""Listings of the same film and the search index against brute force, on a made-up catalog."""

from __future__ import annotations

import math
import random
import unicodedata
from collections import Counter

import pytest

from cinemetrics.operators import listings

FIELDS = ("play_url", *listings.SEARCHED)


def catalog(spark, rows):
    """Films of some fields each; the others are empty."""
    return spark.createDataFrame([tuple(row.get(f, "") for f in FIELDS) for row in rows], ", ".join(f"{f} STRING" for f in FIELDS))


def test_same_films(spark):
    rng = random.Random(6)
    rows = [{"play_url": f"u{i:03}", "name": rng.choice(["The Film", "the film!", "THE-FILM", "其它 片", "其它片", "?!", ""]),
             "director": ",".join(rng.choices([f"d{k}" for k in range(30)] + [" d1 ", "", " "], k=rng.randint(0, 3)))} for i in range(60)]
    # A chain, in which each listing shares a director with the next only.
    rows += [{"play_url": f"v{(i * 7) % 40:03}", "name": "Chain", "director": f"c{i},c{i + 1}"} for i in range(40)]

    def key(name):
        return "".join(c for c in name.lower() if unicodedata.category(c)[0] in "LMN")

    group = {r["play_url"]: r["play_url"] for r in rows}
    named = [(r["play_url"], key(r["name"]), {d.strip(" ") for d in r["director"].rstrip(",").split(",")} - {""}) for r in rows]
    for a, title, directors in named:
        for b, other, more in named:
            if title and title == other and directors & more and group[a] != group[b]:
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {url: new if g == old else g for url, g in group.items()}
    sizes = Counter(group.values())
    got = listings.same_films(catalog(spark, rows)).collect()
    assert {r.play_url: (r.film_id, r.listings) for r in got} == {url: (g, sizes[g]) for url, g in group.items()}
    assert len(got) == len(rows) and sizes["v000"] == 40


def terms(text):
    """Terms of one field, character by character."""
    found, run, kind = [], "", None
    for c in text.lower() + "\n":
        han = "CJK UNIFIED" in unicodedata.name(c, "")
        now = "han" if han else "word" if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" or (run and kind == "word" and unicodedata.category(c)[0] == "M") else None
        if now != kind:
            found += [run] if kind == "word" or len(run) == 1 else [run[i : i + 2] for i in range(len(run) - 1)]
            run, kind = "", now
        run += c if now else ""
    return found


@pytest.mark.parametrize("limits", [(500_000, 100_000), (3, 1)])
def test_search_index(spark, tmp_path, monkeypatch, limits):
    """The same index whether terms are rare or common, in one file or in many."""
    monkeypatch.setattr(listings, "ROWS", limits[0])
    monkeypatch.setattr(listings, "FILMS", limits[1])
    rows = [
        {"play_url": "a", "name": "大话西游", "alias": "A Chinese Odyssey 2", "stars": "周星驰,吴孟达", "description": "爱 love爱情 𠮷野家"},
        {"play_url": "b", "name": "西游", "alias": "Été été ́x ½", "tags": "西游,西游", "description": "love, LOVE don't"},
        {"play_url": "c", "name": "游", "alias": "戏"},
        {"play_url": "d"},
    ]
    texts = {r["play_url"]: Counter(t for f in listings.SEARCHED for t in terms(r.get(f, ""))) for r in rows}
    mean = sum(sum(t.values()) for t in texts.values()) / len(texts)
    expected = {}
    for url, held in texts.items():
        for term, f in held.items():
            n = sum(term in t for t in texts.values())
            weight = math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * sum(held.values()) / mean))
            expected[term, url] = (f, weight)
    path = str(tmp_path / "index")
    listings.write_index(listings.search_index(catalog(spark, rows)), path)
    got = {(r.term, r.play_url): (r.occurrences, r.weight) for r in spark.read.parquet(path).collect()}
    assert got.keys() == expected.keys() and expected["西游", "b"][0] == 3
    assert all(got[k][0] == f and math.isclose(got[k][1], weight) for k, (f, weight) in expected.items())


def test_empty_catalog(spark):
    none = catalog(spark, [])
    assert listings.same_films(none).count() == 0 and listings.search_index(none).count() == 0
