"""Links between vectors of nearly the same direction, found through spherical caps.

A filter is a direction; vectors within some angle of it make a cap of the sphere.  Directions come from a
random product code: a vector is cut into two parts, each part has its own codewords, and every pair of
codewords is a direction.  Products of the parts with few codewords, added up, list all caps of a vector.

Each vector has its home in the nearest filter, and visits all that are farther by no more than the widest
angle of a link.  Of two linked vectors, take the one nearer to its home: the other is then a visitor there.
So every link is found, and each in one filter only.  More filters mean fewer comparisons and more visits;
their number follows the size of the largest label.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.llm.components import components
from cinemetrics.llm.tables import cut, read_table
from cinemetrics.llm.vectors import usable

LEAST_COSINE = 0.98
#: Widest angle of a link, and a little more for rounding.
WIDEST = np.arccos(LEAST_COSINE) + 1e-6
#: Vectors of a filter that one task compares with as many visitors; larger groups are cut into blocks.
BLOCK = 2048
PLACED = "row long, near double, filter int, home boolean"


def units(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length, none of them zero, as rows of length one in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(float)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def codewords(dimensions: int, count: int) -> np.ndarray:
    """Part, codeword, dimension of the part (an odd last dimension is in no filter)."""
    words = np.random.default_rng(7).normal(size=(2, count, dimensions // 2))
    return words / np.linalg.norm(words, axis=2, keepdims=True) / np.sqrt(2)


def decoded(unit: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's cosine with its nearest filter, that filter, and the vectors and filters of all visits."""
    half, words = unit.shape[1] // 2, codewords(unit.shape[1], count)
    first, second = unit[:, :half] @ words[0].T, unit[:, half : 2 * half] @ words[1].T
    near = first.max(axis=1) + second.max(axis=1)
    home = first.argmax(axis=1) * count + second.argmax(axis=1)
    least = np.cos(np.minimum(np.arccos(np.clip(near, -1, 1)) + WIDEST, np.pi))
    # Only first codewords that the best second one can lift above the threshold are looked at.
    row, one = np.nonzero(first + second.max(axis=1, keepdims=True) >= least[:, None])
    at, other = np.nonzero(second[row] >= (least[row] - first[row, one])[:, None] - 1e-12)
    return near, home, row[at], one[at] * count + other


def placed(distinct: DataFrame, count: int) -> DataFrame:
    """Where each vector of ``row, embedding`` is at home and where it visits."""

    def listed(parts):
        for part in parts:
            for at in range(0, len(part), 1024):
                rows = part.iloc[at : at + 1024]
                for _, group in rows.groupby(rows["embedding"].map(len)):
                    near, home, visitor, visited = decoded(units(group["embedding"]), count)
                    ids = group["row"].to_numpy()
                    yield pd.DataFrame({"row": ids, "near": near, "filter": home, "home": True})
                    yield pd.DataFrame({"row": ids[visitor], "near": near[visitor], "filter": visited, "home": False})

    return distinct.select("row", "embedding").mapInPandas(listed, PLACED)


def compared(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between vectors at home in a filter and its visitors: their number for each, and the group they make."""
    found = [pd.DataFrame({"row": [], "vec_id": [], "links": [], "head": []}, dtype=np.int64)]
    for _, group in rows.groupby(rows["embedding"].map(len)):
        unit, home = units(group["embedding"]), group["home"].to_numpy()
        here, there = group[home], group[~home]
        links = unit[home] @ unit[~home].T >= LEAST_COSINE
        (near, row), (far, other) = ((x["near"].to_numpy(), x["row"].to_numpy()) for x in (here, there))
        links &= (near[:, None] > far) | ((near[:, None] == far) & (row[:, None] > other))
        a, b = np.nonzero(links)
        lowest, visiting = here["vec_id"].to_numpy().copy(), there["vec_id"].to_numpy().copy()
        while (lowest[a] != visiting[b]).any():  # the smallest id that links reach within the block
            np.minimum.at(lowest, a, visiting[b])
            np.minimum.at(visiting, b, lowest[a])
        for side, partners, heads in ((here, links @ there["copies"].to_numpy(), lowest), (there, here["copies"].to_numpy() @ links, visiting)):
            some = partners > 0
            found.append(pd.DataFrame({"row": side["row"][some], "vec_id": side["vec_id"][some], "links": partners[some], "head": heads[some]}))
    return pd.concat(found)


def near_directions(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors link when their labels are equal and their cosine is at least 0.98.  Null ids and labels,
    and vectors that are null, empty, zero or hold a null or non-finite part, have no links.  Vectors of
    different lengths have none with each other.  Equal ids in several rows count as one vector each
    in ``n_links`` and share the sum.  Equal vectors are compared with others once.
    """
    fit = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    able = vectors.where(fit).select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    same = ["label", "embedding"]
    distinct = able.groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    distinct = cut(distinct.withColumn("row", F.monotonically_increasing_id()))
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    places = placed(distinct, 4 + round(0.6 * largest ** (1 / 3)))

    located = cut(places.join(distinct.select("row", "label"), "row"))
    parts = [F.ceil(F.count_if(x) / BLOCK).alias(name) for x, name in ((F.col("home"), "homes"), (~F.col("home"), "visits"))]
    dealt = located.join(located.groupBy("label", "filter").agg(*parts).where("homes > 0"), ["label", "filter"])
    own = F.pmod(F.xxhash64("row"), F.when(F.col("home"), F.col("homes")).otherwise(F.col("visits")))
    met = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("home"), F.col("visits")).otherwise(F.col("homes")) - 1)))
    blocks = met.withColumn("left", F.when(F.col("home"), F.col("own")).otherwise(F.col("other"))).withColumn("right", F.when(F.col("home"), F.col("other")).otherwise(F.col("own")))
    full = blocks.select("label", "filter", "left", "right", "row", "near", "home").join(distinct.select("row", F.col("first_id").alias("vec_id"), "copies", "embedding"), "row")
    found = cut(full.groupBy("label", "filter", "left", "right").applyInPandas(compared, "row long, vec_id long, links long, head long"))

    members = able.join(distinct, same).join(found.groupBy("row").agg(F.sum("links").alias("links")), "row", "left")
    members = cut(members.select("vec_id", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    links = members.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("head").alias("b")).union(members.select("vec_id", "first_id")))
    ids = vectors.select("vec_id")
    joined = ids.join(links, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings: ``vec_id, n_links, component_id, kept``."""
    return near_directions(read_table(spark, data_dir, "embeddings"))
