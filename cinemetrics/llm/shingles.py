"""Join of documents whose sets of word n-grams overlap, by a blocked sparse matrix product.

The documents are the rows and the n-grams the columns of a sparse 0/1 matrix; the product of the
matrix with its transpose counts the n-grams that two documents share.  Only few of its entries can
reach the similarity, and size bounds find them:

1. Column blocks hold half of all columns and count for every row how many of these any other row has.
   A row that misses more than the bound allows is done, whatever its other columns are; the other half is
   counted for the rows that are left.  Blocks get each column once from every slice of rows, so a common
   n-gram costs no more than a rare one.
2. Of the rows that are left, one for each different set, a partner must share one of the rarest
   columns that exceed the misses which the bound allows.
3. Overlaps are counted for these candidates.  Each row first meets a few partners that stand for many
   of its columns; rows already linked to the same group need no further count.  Nor do pairs whose
   marks, a few bits of each set, differ in more places than sets that link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.llm import words
from cinemetrics.llm.components import components
from cinemetrics.llm.tables import cut, read_documents

WIDTH = 5
#: Least similarity, in hundredths of the union.
LEAST = 80
#: Bytes of text whose columns make one block.
BLOCK_BYTES = 16 << 20
#: Bytes of text whose n-grams are hashed at once.
HASHED_BYTES = 1 << 20
#: Rounds in which rows meet a few partners before the rest are counted.
ROUNDS = 2
#: Partners that a row meets in one round at most.
PARTNERS = 3

#: 64-bit numbers that hold the marks of a set.
MARKS = 16

SIZES = "size long, low long, high long, half long"


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every different n-gram of each text, by row and hash."""
    rows, hashes = words.window_hashes(*words.word_hashes(column), WIDTH)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.r_[True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])] if len(rows) else np.zeros(0, bool)
    return rows[new], hashes[new]


def in_half(hashes: np.ndarray, half: int) -> np.ndarray:
    """Which columns belong to half 0 or 1 of all columns."""
    return hashes % np.uint64(2) == half


def half_sets(column: pa.Array, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the n-grams of each text that belong to one half."""
    found, start = [(np.empty(0, np.int64), np.empty(0, np.uint64))], 0
    for part in words.slices(pa.record_batch({"text": column}), "text", HASHED_BYTES):
        rows, hashes = shingle_sets(part.column("text"))
        kept = in_half(hashes, half)
        found.append((rows[kept] + start, hashes[kept]))
        start += len(part)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def set_identity(column: pa.Array) -> pa.Array:
    """Size of each text's set, a 128-bit sum over it, and its size in half 0: equal sets have equal sums."""
    out = [np.zeros((4, 0), np.int64)]
    for part in words.slices(pa.record_batch({"text": column}), "text", HASHED_BYTES):
        rows, hashes = shingle_sets(part.column("text"))
        bounds = np.searchsorted(rows, np.arange(len(part) + 1))
        sums = [np.r_[np.uint64(0), np.cumsum(x, dtype=np.uint64)] for x in (hashes, words.mix(hashes + np.uint64(1)))]
        half = np.bincount(rows[in_half(hashes, 0)], minlength=len(part))
        out.append(np.stack([np.diff(bounds), *((x[bounds[1:]] - x[bounds[:-1]]).view(np.int64) for x in sums), half]))
    return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(out, axis=1)], ["size", "low", "high", "half"])


def shingle_array(column: pa.Array) -> pa.Array:
    """The set itself."""
    arrays = []
    for part in words.slices(pa.record_batch({"text": column}), "text", HASHED_BYTES):
        rows, hashes = shingle_sets(part.column("text"))
        bounds = np.searchsorted(rows, np.arange(len(part) + 1)).astype(np.int32)
        arrays.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes.view(np.int64))))
    return pa.concat_arrays(arrays) if arrays else pa.array([], pa.list_(pa.int64()))


def set_marks(shingles: pa.Array) -> pa.Array:
    """Bits that tell whether an odd number of a set's columns fall on them.

    A column that only one of two sets has changes one bit, so marks differ in no more places than the sets.
    """
    bits, count = 64 * MARKS, len(shingles)
    rows = np.repeat(np.arange(count), shingles.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    places = words.mix(shingles.flatten().to_numpy(zero_copy_only=False).view(np.uint64)) % np.uint64(bits)
    odd = np.bincount(rows * bits + places.astype(np.int64), minlength=count * bits) % 2
    marks = np.packbits(odd.astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * MARKS, pa.int32()), pa.array(marks))


def added(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every different id, in order, and the sum of its counts."""
    order = np.argsort(ids, kind="stable")
    ids, counts = ids[order], counts[order]
    first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else np.empty(0, np.int64)
    return ids[first], np.add.reduceat(counts, first) if len(ids) else counts


def packed(ids: np.ndarray, counts: np.ndarray, parts: int) -> pa.Table:
    """Counts of documents as ``part, docs, counts``, one row for each part that a document's id can fall on."""
    part = (words.mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    ids, counts = ids[order].astype(np.int64), counts[order].astype(np.uint32)
    numbers, starts = np.unique(part[order], return_index=True)
    runs = [slice(a, b) for a, b in pairwise([*starts.tolist(), len(ids)])]
    docs, sums = ([x[run].tobytes() for run in runs] for x in (ids, counts))
    return pa.table({"part": numbers, "docs": pa.array(docs, pa.binary()), "counts": pa.array(sums, pa.binary())})


def unpacked(rows: pa.Table) -> pa.Table:
    """``doc_id, shared``: the sum for each document of one part."""
    docs, counts = (b"".join(rows.column(c).to_pylist()) for c in ("docs", "counts"))
    ids, shared = added(np.frombuffer(docs, np.int64), np.frombuffer(counts, np.uint32).astype(np.int64))
    return pa.table({"doc_id": ids, "shared": shared})


def shared_columns(docs: DataFrame, half: int) -> DataFrame:
    """``doc_id, shared``: for each document, how many of its n-grams in one half another document has too.

    Columns are told apart by 32 bits within a block, so a count can be a little high, never low.
    Of the columns that a slice gives to a block, the first ``common`` occur in several of its rows.
    A block answers with one row for each group of documents, in which their counts are added up.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    layout = "block long, common long, docs binary, counts binary, prints binary"
    types = (pa.int64(), pa.int64(), *[pa.binary()] * 3)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                ids = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
                rows, hashes = half_sets(part.column("text"), half)
                columns, first, back, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                common = counts[back] > 1  # in this slice already
                known = np.bincount(rows[common], minlength=len(ids))
                single = np.where(counts > 1, -1, rows[first]) if len(rows) else first
                block = (columns // np.uint64(2) % np.uint64(blocks)).astype(np.int64)
                order = np.lexsort((single, block))
                single, block, prints = single[order], block[order], (columns >> np.uint64(32)).astype(np.uint32)[order]
                out = []
                edges = np.r_[np.flatnonzero(np.r_[True, block[1:] != block[:-1]]), len(block)] if len(block) else [0]
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    own, count = np.unique(single[a:b], return_counts=True)
                    many = int(count[0]) if own[0] < 0 else 0
                    out.append((int(block[a]), many, ids[own].tobytes(), count.astype(np.uint32).tobytes(), prints[a:b].tobytes()))
                some = np.flatnonzero(known)
                if len(some):
                    out.append(((int(some[0]) + int(ids[0])) % blocks, 0, ids[some].tobytes(), known[some].astype(np.uint32).tobytes(), b""))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)]
                    if out else [pa.array([], t) for t in types],
                    ["block", "common", "docs", "counts", "prints"],
                )

    def counted(block: pa.Table) -> pa.Table:
        owners, single, prints, found, sums = [], [], [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for common, docs_, counts, keys in zip(*(block.column(c).to_pylist() for c in ("common", "docs", "counts", "prints")), strict=True):
            ids, count = np.frombuffer(docs_, np.int64), np.frombuffer(counts, np.uint32)
            if keys:
                owners.append(np.repeat(ids, count))
                prints.append(np.frombuffer(keys, np.uint32))
                single.append(np.arange(len(prints[-1])) >= common)
            else:
                found.append(ids)
                sums.append(count)
        if owners:
            owner, key = np.concatenate(owners), np.concatenate(prints)
            order = np.argsort(key, kind="stable")
            owner, key, alone = owner[order], key[order], np.concatenate(single)[order]
            same = key[1:] == key[:-1]
            owner = owner[(np.r_[same, False] | np.r_[False, same]) & alone]
            ids, count = np.unique(owner, return_counts=True)
            found.append(ids)
            sums.append(count)
        return packed(*added(np.concatenate(found), np.concatenate(sums)), blocks)

    columns = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(dealt, layout)
    counts = columns.groupBy("block").applyInArrow(counted, "part long, docs binary, counts binary")
    return counts.groupBy("part").applyInArrow(unpacked, "doc_id long, shared long")


def can_link(size: str, left: str, other_size: str, other_left: str) -> Column:
    """Whether two rows that first meet in a column can reach the similarity.

    ``left`` counts the shared columns of a row from this one on, in the order of all columns; the rows can
    have no more than that in common.
    """
    most = F.least(F.col(left), F.col(other_left))
    return (100 + LEAST) * most >= LEAST * (F.col(size) + F.col(other_size))


def near_marks(size: str, marks: str, other_size: str, other_marks: str) -> Column:
    """Whether marks are near enough for two sets to reach the similarity; true for all that do."""
    apart = F.expr(" + ".join(f"bit_count({marks}[{i}] ^ {other_marks}[{i}])" for i in range(MARKS)))
    return (100 + LEAST) * apart <= (100 - LEAST) * (F.col(size) + F.col(other_size))


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sets reach the similarity."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(one, "a").join(two, "b").withColumn("shared", F.size(F.array_intersect("x", "y")))
    return both.where(100 * F.col("shared") >= LEAST * (F.size("x") + F.size("y") - F.col("shared"))).select("a", "b")


def rare_columns(sets: DataFrame) -> DataFrame:
    """``doc_id, size, column, left``: the rarest shared columns of each row, one more than it may miss.

    ``left`` is the number of its shared columns that are no rarer than this one, itself included.
    """
    cells = sets.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("column"))
    often = cells.groupBy("column").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    shared = cells.join(often, "column").groupBy("doc_id").agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("rows", "column"))).alias("cells")
    )
    least = F.ceil(F.col("size") * LEAST / 100)
    spare = F.greatest((F.size("cells") - least + 1).cast("int"), F.lit(0))
    listed = shared.select("doc_id", "size", F.size("cells").alias("all"), F.posexplode(F.slice("cells", 1, spare)).alias("place", "cell"))
    return listed.select("doc_id", "size", "cell.column", (F.col("all") - F.col("place")).alias("left"))


def grouped(sets: DataFrame) -> DataFrame:
    """``id, component_id`` of the different sets that have a link."""
    rare = cut(rare_columns(sets))
    spark = sets.sparkSession
    links = spark.createDataFrame([], "a long, b long")
    groups = spark.createDataFrame([], "id long, component_id long")
    for step in range(ROUNDS + 1):
        named = rare.join(groups.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id", "left").withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
        if step < ROUNDS:
            marks = [
                F.min(F.struct(F.xxhash64("doc_id", F.lit(step * PARTNERS + i)), F.col("doc_id").alias("b"), "size", "left", "component_id"))
                for i in range(PARTNERS)
            ]
            heads = named.groupBy("column").agg(F.array(*marks).alias("heads"))
            met = named.join(heads, "column").select("doc_id", "size", "left", "component_id", F.posexplode("heads").alias("turn", "head"))
            apart = met.where(
                (F.col("component_id") != F.col("head.component_id")) & can_link("size", "left", "head.size", "head.left")
            )
            often = apart.groupBy(F.col("doc_id").alias("a"), "turn", "head.b").count()
            pairs = often.groupBy("a", "turn").agg(F.max_by("b", "count").alias("b")).select("a", "b").distinct()
        else:
            mixed = named.groupBy("column").agg(F.min("component_id").alias("x"), F.max("component_id").alias("y")).where("x <> y")
            marks = sets.select("doc_id", F.arrow_udf(set_marks, "array<bigint>")("shingles").alias("marks"))
            open_ = named.join(mixed.select("column"), "column").join(marks.hint("merge"), "doc_id")
            other = open_.selectExpr(
                "column", "doc_id AS b", "size AS other_size", "left AS other_left", "component_id AS c", "marks AS other_marks"
            )
            pairs = open_.join(other, "column").where(
                (F.col("doc_id") < F.col("b")) & (F.col("component_id") != F.col("c")) & can_link("size", "left", "other_size", "other_left")
                & near_marks("size", "marks", "other_size", "other_marks")
            ).select(F.col("doc_id").alias("a"), "b").distinct()
        links = cut(links.union(linked(pairs, sets)))
        # Until the last partners are counted, one pass is enough to tell most linked rows.
        groups = components(links, groups, passes=1 if step < ROUNDS - 1 else None)
    return groups


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when their sets of 5-word shingles share at least 80% of the union;
    ``component_id`` is the smallest id that links reach.  A text of fewer words is one shingle; null
    and empty texts have none and link with nothing.  Rows that repeat an id count as one document.
    """
    known = cut(docs.select("doc_id", F.arrow_udf(set_identity, SIZES)("text").alias("s")).select("doc_id", "s.*"))
    filled = known.where("size > 0")
    classes = cut(filled.groupBy("size", "low", "high").agg(F.min("doc_id").alias("first"), F.first("half").alias("half")))
    texts, left = docs.select("doc_id", "text"), classes.withColumn("missed", F.lit(0))
    for half, size in enumerate((F.col("half"), F.col("size") - F.col("half"))):
        shared = shared_columns(texts, half).withColumnRenamed("doc_id", "first")
        missed = F.col("missed") + size - F.coalesce("shared", F.lit(0))
        left = left.join(shared, "first", "left").withColumn("missed", missed).drop("shared")
        left = cut(left.where(100 * F.col("missed") <= (100 - LEAST) * F.col("size")))
        texts = cut(texts.join(left.select(F.col("first").alias("doc_id")), "doc_id"))  # so that few texts move again
    sets = cut(texts.select("doc_id", F.arrow_udf(shingle_array, "array<bigint>")("text").alias("shingles")))
    groups = grouped(sets)
    named = classes.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "size", "low", "high", F.coalesce("component_id", "first").alias("component_id")
    )
    return known.join(named, ["size", "low", "high"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: ``doc_id, n_shingles, component_id``."""
    return near_copies(read_documents(spark, data_dir))
