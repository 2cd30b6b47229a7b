"""Exact search for the vectors with the highest inner products, by MaxScore.

A term is a dimension with a sign, and its postings are the vectors that have the sign there, heaviest
first.  A query adds up the postings of its own terms; where signs differ, a product only lowers the
score, so the sum is an upper bound.  Terms whose largest possible products together stay below the lowest
score that still counts are non-essential: no vector gets in through them alone.  Only the postings of the
essential terms are read through; the others are looked up for vectors that can still get in, and the
scores of those left are computed in full.

Vectors are dealt into shards and queries into blocks.  Each shard answers each block by itself, and the
best answers of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetrics.llm.tables import read_table
from cinemetrics.llm.vectors import matrix, usable

BEST = 10
#: Steps of a component on the grid that vectors are rounded down to.
STEPS = 1024
#: Vectors of a shard and queries of a block: what one task holds at a time.
SHARD, BLOCK = 8192, 32_768
FOUND = "query_id long, place long, vec_id long, score long"


class Postings:
    """Impact-ordered postings of a shard, whose rows are in the order of their ids."""

    def __init__(self, points: np.ndarray):
        self.points = points
        signed = np.hstack([points, -points])
        self.rows, self.weights = [], []
        for column in signed.T:
            holds = np.flatnonzero(column > 0)
            holds = holds[np.argsort(-column[holds], kind="stable")]
            self.rows.append(holds)
            self.weights.append(column[holds])
        self.heaviest = np.array([w[0] if len(w) else 0 for w in self.weights], np.int64)

    def best(self, query: np.ndarray, count: int, left_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows with the ``count`` highest scores, the earlier row at a tie, and the scores."""
        terms = np.flatnonzero(np.r_[query > 0, query < 0])
        weights = np.abs(query)[terms % len(query)]
        most = weights * self.heaviest[terms]
        order = np.argsort(most)
        terms, weights, most = terms[order], weights[order], most[order]
        least = self.reached(query, terms[-count:], count, left_out)
        essential = np.searchsorted(np.cumsum(most), least)  # the terms before it stay below ``least`` together
        upper = np.zeros(len(self.points), np.int64)
        for term, weight in zip(terms[essential:], weights[essential:], strict=True):
            upper[self.rows[term]] += weight * self.weights[term]
        rest = int(most[:essential].sum())
        upper[left_out] = np.iinfo(np.int64).min // 2
        competing = np.flatnonzero(upper + rest >= least)
        for at in range(essential - 1, -1, -1):
            if len(competing) <= count:
                break
            dimension, sign = terms[at] % len(query), 1 if terms[at] < len(query) else -1
            upper[competing] += weights[at] * np.maximum(sign * self.points[competing, dimension], 0)
            rest -= int(most[at])
            competing = competing[upper[competing] + rest >= least]
        competing = np.setdiff1d(competing, left_out)
        scores = self.points[competing] @ query
        top = np.argsort(-scores, kind="stable")[:count]
        return competing[top], scores[top]

    def reached(self, query: np.ndarray, terms: np.ndarray, count: int, left_out: np.ndarray) -> int:
        """A score that ``count`` vectors reach: the heads of the heaviest postings are tried."""
        heads = np.concatenate([self.rows[term][: 4 * count] for term in terms]) if len(terms) else np.zeros(0, np.int64)
        heads = np.setdiff1d(heads, left_out)
        if len(heads) < count:
            return np.iinfo(np.int64).min // 4
        return int(np.partition(self.points[heads] @ query, -count)[-count])


def searched(key: tuple, shard: pa.Table, queries: pa.Table) -> pa.Table:
    """Best vectors of one shard for each query of one block."""
    empty = pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "place", "vec_id", "score")})
    if not len(shard) or not len(queries):
        return empty
    shard = shard.sort_by("vec_id")
    ids = shard.column("vec_id").combine_chunks()
    known = ids.drop_null().to_numpy()  # rows without an id come last
    postings = Postings(matrix(shard.column("x").combine_chunks()))
    points = matrix(queries.column("x").combine_chunks())
    largest = int(np.abs(points).max()) * int(np.abs(postings.points).max()) * points.shape[1]
    if largest >= 2**60:
        raise ValueError("components are too large for inner products that fit a long")
    places, rows, scores = [], [], []
    for at, own in enumerate(queries.column("vec_id").to_pylist()):
        left_out = np.arange(np.searchsorted(known, own), np.searchsorted(known, own, "right"))
        row, score = postings.best(points[at], BEST, left_out)
        places.append(np.full(len(row), at))
        rows.append(row)
        scores.append(score)
    place = np.concatenate(places)
    return pa.table(
        {
            "query_id": queries.column("vec_id").take(pa.array(place)),
            "place": queries.column("place").take(pa.array(place)),
            "vec_id": ids.take(pa.array(np.concatenate(rows))),
            "score": np.concatenate(scores),
        }
    )


def best_matches(vectors: DataFrame, queries: Column) -> DataFrame:
    """The ten vectors with the highest inner product for every query, over all ``vectors``.

    ``vectors`` has ``vec_id, embedding``; other columns are ignored.  ``queries`` says which rows are queries.
    One row for each match: ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the smaller id, and
    an id without a value comes last.  A query does not match rows with its own id.

    Null and empty vectors and those with a null or non-finite component take no part.  Vectors of
    different lengths do not match.  A row without an id is no query.  Repeated query rows are searched
    once; other repeated rows each match.
    """
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    rows = vectors.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.size("embedding").alias("length"),
        grid.alias("x"),
        F.coalesce(queries & F.col("vec_id").isNotNull(), F.lit(False)).alias("asks"),
    )
    counts = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("asks").alias("asking")).first()
    shards, blocks = -(-counts["all"] // SHARD) or 1, -(-counts["asking"] // BLOCK) or 1

    def each(column: str, number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias(column)

    # Places come from the rows themselves, so a task that runs again deals them out alike.
    placed = rows.withColumn("place", F.xxhash64("vec_id", "x"))
    asked = placed.where("asks").drop("asks").distinct().withColumn("block", F.pmod("place", F.lit(blocks)).cast("int"))
    held = placed.withColumn("shard", F.pmod("place", F.lit(shards)).cast("int"))
    found = (
        held.select("length", "shard", each("block", blocks), "vec_id", "x")
        .groupBy("length", "shard", "block")
        .cogroup(asked.select("length", each("shard", shards), "block", "vec_id", "place", "x").groupBy("length", "shard", "block"))
        .applyInArrow(searched, FOUND)
    )
    rank = F.row_number().over(Window.partitionBy("query_id", "place").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= BEST).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches, among all embeddings, of each one whose id is divisible by 100."""
    return best_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
