"""Probability of whole texts under an n-gram model with deleted interpolation.

A word's probability mixes how often it follows the word before it with how often it occurs at all.
The weight of the pair depends on how frequent the word before is; expectation-maximisation learns it
on all training texts, with each pair's own occurrence deleted from the counts.

How often a known word occurs is mixed with how it is spelled.  All new words together are one more
event, as in the base score; their spelling counts in ``open_score`` only, which tells new words from
junk.  Spelling is a letter n-gram model: the maximum-likelihood estimates of orders one to four are
mixed, again with learned weights for each frequency of the context.

All documents are counted.  Texts are taken in slices.  Each slice asks once for every different word
and pair in it, in the same message that adds its own counts, and gets the totals back in that order.
So a common pair costs no more than a rare one, and no row is made for each word of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.llm import words
from cinemetrics.llm.samples import fold
from cinemetrics.llm.tables import cut, read_documents

FOLDS, HELD_OUT = 7, 2
#: Slots for contexts of each order; contexts of two and three letters share theirs by hash.
SLOTS = (1, 256, 1 << 13, 1 << 13)
STARTS = np.r_[0, np.cumsum(SLOTS)] * 256
BUCKETS = 24
#: Bytes of text in one slice, and those whose words and pairs make one block of counts.
SLICE, BLOCK_BYTES = 4 << 20, 16 << 20
#: Letter counts travel in pieces of this many cells.
PIECE = 1 << 18
#: Different runs of four letters are counted in this many parts, numbered downwards from the first.
PARTS, FIRST_PART = 64, -1000
#: Steps of the natural logarithm by which a pair's estimate exceeds the word's own; step 0 is for unseen pairs.
STEPS, STEP, LOWEST = 2730, 0.015, -10.0
#: Stands for the end of a text, and for what is before its first word; no word has this byte.
END = words.span_hashes(np.array([10], np.uint8), np.array([0]), np.array([1]))[0] >> np.uint64(1)


@dataclass(frozen=True)
class Spelling:
    counts: np.ndarray  # all orders, context slot, next letter
    weights: np.ndarray  # order, bucket of the context's frequency


def letter_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each letter of the words, and the space after each, with the three before it in higher bytes; and first letters."""
    sizes = ends - starts + 1
    first = (np.cumsum(sizes) - sizes).astype(np.int64)
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    last = place == np.repeat(sizes - 1, sizes)
    letters = np.where(last, 32, data[np.minimum(np.repeat(starts, sizes) + place, max(len(data) - 1, 0))]).astype(np.int64)
    return letters | sum(np.where(place >= k, np.roll(letters, k), 0) << 8 * k for k in (1, 2, 3)), first


def letter_cells(run: np.ndarray) -> np.ndarray:
    """Cells of ``Spelling.counts``, by order, for the last letter of each run of four."""
    letters, *before = (run >> 8 * k & 255 for k in range(4))
    two = before[0] << 8 | before[1]
    slots = [np.zeros_like(letters), before[0], two * 40503 % 65521 % SLOTS[2], (two << 8 | before[2]) * 2654435761 % 4294967291 % SLOTS[3]]
    return np.stack([STARTS[k] + slot * 256 + letters for k, slot in enumerate(slots)])


def added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys and their summed counts."""
    key, back = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(back, np.concatenate(counts), len(key)).astype(np.int64)


def estimates(cells: np.ndarray, counts: np.ndarray, totals: np.ndarray, deleted: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood estimate of each order and the bucket of its context's frequency."""
    seen, context = counts[cells] - deleted, totals[cells >> 8] - deleted
    return np.maximum(seen, 0) / np.maximum(context, 1), np.minimum(np.log2(np.maximum(context, 0) + 1), BUCKETS - 1).astype(np.int64)


def mixture(likely: np.ndarray, buckets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mix the orders: each takes its weight, and leaves the rest to the order below it."""
    total = np.full(likely.shape[1], 1 / 256)
    for order in range(len(likely)):
        weight = weights[order][buckets[order]]
        total = weight * likely[order] + (1 - weight) * total
    return total


def spelling_model(runs: DataFrame, counts: np.ndarray) -> Spelling:
    """Learn the weights of each order by expectation-maximisation, with each letter's own occurrence deleted.

    ``runs`` has the runs of four letters of all training words as ``keys``, with their number as ``totals``.
    """
    context = runs.sparkSession.sparkContext
    shared = context.broadcast((counts, counts.reshape(-1, 256).sum(axis=1)))
    weights = np.full((len(SLOTS), BUCKETS), 0.5)
    for order in range(len(SLOTS)):

        def told(batches: Iterator[pa.RecordBatch], order: int = order, weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            number = np.zeros(BUCKETS * STEPS, np.int64)
            for batch in batches:
                for keys, totals in zip(batch.column("keys"), batch.column("totals"), strict=True):
                    likely, buckets = estimates(letter_cells(unpacked(keys.as_py(), np.int64)), *shared.value, deleted=1)
                    excess = likely[order] / mixture(likely[:order], buckets[:order], weights)
                    step = np.clip(np.rint((np.log(np.maximum(excess, 1e-9)) - LOWEST) / STEP) + 1, 1, STEPS - 1).astype(np.int64)
                    cell = buckets[order] * STEPS + np.where(excess > 0, step, 0)
                    number += np.bincount(cell, unpacked(totals.as_py(), np.int64), len(number)).astype(np.int64)
            some = np.flatnonzero(number)
            yield pa.record_batch([pa.array(some), pa.array(number[some])], ["cell", "n"])

        weights[order] = pair_weights(cell_sums(runs.select("keys", "totals").mapInArrow(told, "cell long, n long")))
    return Spelling(counts, weights)


def cell_sums(cells: DataFrame) -> np.ndarray:
    """``n`` summed for each ``cell``."""
    number = np.zeros(BUCKETS * STEPS)
    for r in cells.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        number[r.cell] = r.n
    return number


def packed(values: np.ndarray) -> bytes:
    """Integers byte by byte, the lowest bytes first, and compressed: high bytes are mostly alike."""
    data = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


@dataclass(frozen=True)
class Grams:
    """Different words and pairs of some texts, and where their tokens are among them."""

    data: np.ndarray
    spans: tuple[np.ndarray, np.ndarray]  # one place of each word in the data; none for the end
    words: np.ndarray  # sorted
    pairs: np.ndarray  # sorted, and above all words
    row: np.ndarray  # of each token
    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray

    def spelling(self, model: Spelling) -> np.ndarray:
        """Base-10 logarithm of each word's spelling; the end of a text has -1."""
        own, out = self.words != END, np.full(len(self.words), -1.0)
        if own.any():
            order = np.argsort(self.spans[0][own])
            run, first = letter_runs(self.data, *(x[own][order] for x in self.spans))
            letter = mixture(*estimates(letter_cells(run), model.counts, model.counts.reshape(-1, 256).sum(axis=1)), model.weights)
            out[np.flatnonzero(own)[order]] = np.add.reduceat(np.log10(letter), first)
        return out


def grams(column: pa.Array) -> Grams:
    """Every text is its words and one end; an end is also before the first word."""
    data, offsets = words.text_bytes(column)
    data = words.LOWER[data]
    starts, ends, rows = words.word_spans(data, offsets)
    place = np.arange(len(rows)) + rows
    row = np.repeat(np.arange(len(column)), np.bincount(rows, minlength=len(column)) + 1)
    tokens, spans = np.full(len(row), END), np.zeros((2, len(row)), np.int64)
    tokens[place] = words.span_hashes(data, starts, ends) >> np.uint64(1)
    spans[:, place] = starts, ends
    word, at, back = np.unique(tokens, return_index=True, return_inverse=True)
    before = np.r_[np.searchsorted(word, END), back[:-1]]
    joined = words.mix(word[before] * np.uint64(words.MULTIPLIER) + tokens) | np.uint64(1 << 63)
    pair, which = np.unique(joined, return_inverse=True)
    return Grams(data, (spans[0][at], spans[1][at]), word, pair, row, back, before, which)


def by_block(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of sorted keys by block, the blocks that have some, and where each begins."""
    block = (keys & np.uint64(0xFFFFFF)).astype(np.int64) % blocks
    order = np.argsort(block, kind="stable")
    some, first = np.unique(block[order], return_index=True)
    return order, some, np.r_[first, len(keys)]


def corpus_counts(texts: DataFrame, blocks: int) -> DataFrame:
    """``slice, block, totals`` for the words and pairs of each slice, counted over the rows not ``held``.

    Blocks below 0 hold letter n-grams, and from ``FIRST_PART`` down runs of four letters as ``keys``.  One row of each other block also has ``tokens, kinds, once``:
    words, different words, and those that occur once.  Within a block keys are told apart by 40 bits.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.zeros(STARTS[-1], np.int64)
        run, often = np.zeros((2, 0), np.int64)

        def told(name: int, block: list[int], keys: list[bytes], counts: list[bytes]) -> pa.RecordBatch:
            columns = [pa.array([name] * len(block), pa.int64()), pa.array(block, pa.int64()), pa.array(keys, pa.binary()), pa.array(counts, pa.binary())]
            return pa.record_batch(columns, ["slice", "block", "keys", "counts"])

        for name, part in runs(batches):
            found = grams(part.column("text"))
            train = ~part.column("held").to_numpy(zero_copy_only=False)[found.row]
            number = [np.bincount(x[train], minlength=len(y)) for x, y in ((found.word, found.words), (found.pair, found.pairs))]
            own = np.flatnonzero((found.words != END) & (number[0] > 0))
            own = own[np.argsort(found.spans[0][own])]
            if len(own):
                letter, first = letter_runs(found.data, *(x[own] for x in found.spans))
                letter, times = added([letter], [np.repeat(number[0][own], np.diff(np.r_[first, len(letter)]))])
                run, often = added([run, letter], [often, times])
                for order, cell in enumerate(letter_cells(letter)):
                    sums = np.bincount(cell - STARTS[order], times, SLOTS[order] * 256)
                    letters[STARTS[order] : STARTS[order + 1]] += sums.astype(np.int64)
            keys, counts = np.r_[found.words, found.pairs], np.concatenate(number).astype(np.uint32)
            order, some, edges = by_block(keys, blocks)
            keys, counts = keys[order] >> np.uint64(24), counts[order]
            cuts = list(zip(edges[:-1], edges[1:], strict=True))
            yield told(name, some.tolist(), [packed(keys[a:b]) for a, b in cuts], [packed(counts[a:b]) for a, b in cuts])
        for at in range(0, len(letters), PIECE):
            if letters[at : at + PIECE].any():
                yield told(-1, [-1 - at // PIECE], [None], [packed(letters[at : at + PIECE])])
        part = run * 40503 % 65521 % PARTS
        for k in np.unique(part):
            yield told(-1, [FIRST_PART - int(k)], [packed(run[part == k])], [packed(often[part == k])])

    def summed(block: pa.Table) -> pa.Table:
        number, names = block.column("block")[0].as_py(), block.column("slice")
        counts, keys = block.column("counts").to_pylist(), None
        if number <= FIRST_PART:
            key, total = added([unpacked(x.as_py(), np.int64) for x in block.column("keys")], [unpacked(x, np.int64) for x in counts])
            totals, names, stats, keys = [packed(total)], pa.array([-1], pa.int64()), (0, 0, 0), packed(key)
        elif number < 0:
            totals, names, stats = [packed(sum(unpacked(x, np.int64) for x in counts))], pa.array([-1], pa.int64()), (0, 0, 0)
        else:
            asked = [unpacked(x.as_py(), np.uint64) for x in block.column("keys")]
            key, back = np.unique(np.concatenate(asked), return_inverse=True)
            total = np.bincount(back, np.concatenate([unpacked(x, np.uint32) for x in counts]), len(key)).astype(np.int64)
            totals = [packed(x) for x in np.split(total[back], np.cumsum([len(x) for x in asked])[:-1])]
            word = total[key < np.uint64(1 << 39)]
            stats = word.sum(), (word > 0).sum(), (word == 1).sum()
        rest = [pa.array(np.r_[x, np.zeros(len(totals) - 1)].astype(np.int64)) for x in stats]
        columns = [names, pa.array([number] * len(totals), pa.int64()), pa.array([keys] * len(totals), pa.binary()), pa.array(totals, pa.binary()), *rest]
        return pa.table(columns, ["slice", "block", "keys", "totals", "tokens", "kinds", "once"])

    asked = texts.select("row", "held", "text").mapInArrow(counted, "slice long, block long, keys binary, counts binary")
    return asked.groupBy("block").applyInArrow(summed, "slice long, block long, keys binary, totals binary, tokens long, kinds long, once long")


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of texts, each named by its first row."""
    for batch in batches:
        for part in words.slices(batch, "text", SLICE):
            yield part.column("row")[0].as_py(), part


def pair_weights(cells: np.ndarray) -> np.ndarray:
    """Weight of the pair for each frequency of the word before, from the number of tokens in each cell."""
    number = cells.reshape(BUCKETS, STEPS)
    ratio = np.r_[0, np.exp(LOWEST + STEP * np.arange(STEPS - 1))]
    weights = np.full(BUCKETS, 0.5)
    for _ in range(100):
        part = weights[:, None] * ratio
        share = (number * part / (part + 1 - weights[:, None])).sum(axis=1)
        weights = np.clip((share + 0.5) / (number.sum(axis=1) + 1), 1e-6, 0.999)
    return weights


def cell_of(before: np.ndarray, pair: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Cell of each token: how frequent the word before is, and how far the pair's estimate exceeds ``alone``."""
    bucket = np.minimum(np.log2(np.maximum(before, 0) + 1), BUCKETS - 1).astype(np.int64)
    excess = np.log(np.maximum(pair, 1) / np.maximum(before, 1) / alone)
    step = np.clip(np.rint((excess - LOWEST) / STEP) + 1, 1, STEPS - 1).astype(np.int64)
    return bucket * STEPS + np.where(pair > 0, step, 0)


def scored(docs: DataFrame) -> DataFrame:
    """Score every row of ``doc_id, text``; learn from the rows outside fold 2 of 7.

    Tokens are words with A-Z in lower case, and one end for each text (null counts as empty).
    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, open_score``:
    ``base_score`` sums the base-10 logarithms of word frequencies with one added, ``score`` those of this model.
    Rows that repeat an id are scored each.
    """
    held = fold("doc_id", FOLDS) == HELD_OUT
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), held.alias("held"), "text")
    blocks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    counts = cut(corpus_counts(texts, blocks))
    sums = counts.agg(F.sum("tokens").alias("n"), F.sum("kinds").alias("v"), F.sum("once").alias("once")).first()
    tokens, new = sums.n or 0, ((sums.once or 0) + 1) / ((sums.n or 0) + 2)  # words that occur nowhere else are new
    floor = tokens + (sums.v or 0) + 1
    letters = np.zeros(STARTS[-1])
    for piece in counts.where(f"block < 0 AND block > {FIRST_PART}").select("block", "totals").toLocalIterator():
        at = (-1 - piece.block) * PIECE
        letters[at : at + PIECE] = unpacked(piece.totals, np.int64)
    spelling = docs.sparkSession.sparkContext.broadcast(spelling_model(counts.where(f"block <= {FIRST_PART}"), letters))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, part in runs(batches):
            yield pa.record_batch([pa.array(np.full(len(part), name)), *part.columns], ["slice", *part.schema.names])

    def weighed(part: pa.Table, answers: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        found, size = grams(pa.concat_arrays(part.column("text").chunks)), len(part)
        order, some, edges = by_block(np.r_[found.words, found.pairs], blocks)
        got = dict(zip(answers.column("block").to_pylist(), answers.column("totals").to_pylist(), strict=True))
        totals = np.empty(len(order), np.int64)
        totals[order] = np.concatenate([unpacked(got[block], np.int64) for block in some.tolist()])
        seen, pair = totals[: len(found.words)], totals[len(found.words) :]
        spell = found.spelling(spelling.value)
        alone = lambda n: np.where(n > 0, (1 - new) * n / max(tokens, 1) + new / 2 * 10**spell, new / 2)
        chance, fewer = alone(seen), alone(seen - 1)
        word, before = found.word, seen[found.before]
        learn = ~part.column("held").to_numpy()[found.row]
        deleted = cell_of(before[learn] - 1, pair[found.pair[learn]] - 1, fewer[word[learn]])
        total = lambda x: np.bincount(found.row, x[word], size)
        columns = {
            "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
            "sums": pa.array([np.stack([
                total(np.ones(len(seen))), total(seen > 0), total(np.log10((seen + 1) / floor)), total(np.log10(chance)), total(np.where(seen > 0, 0, spell))
            ]).ravel()], pa.list_(pa.float64())),
            "cells": pa.array([packed(cell_of(before, pair[found.pair], chance[word]).astype(np.uint16))], pa.binary()),
            "learn": pa.array([packed(np.bincount(deleted, minlength=BUCKETS * STEPS))], pa.binary()),
        }
        return pa.table(columns)

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.zeros(BUCKETS * STEPS, np.int64)
        for batch in batches:
            for x in batch.column("learn"):
                number += unpacked(x.as_py(), np.int64)
        some = np.flatnonzero(number)
        yield pa.record_batch([pa.array(some), pa.array(number[some])], ["cell", "n"])

    sliced = texts.mapInArrow(named, "slice long, row long, doc_id long, held boolean, text string").drop("row")
    answers = counts.where("block >= 0").select("slice", "block", "totals")
    weighed_slices = cut(
        sliced.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(weighed, "doc_ids array<long>, sums array<double>, cells binary, learn binary")
    )
    weights = pair_weights(cell_sums(weighed_slices.select("learn").mapInArrow(gathered, "cell long, n long")))[:, None]
    gains = np.log10(1 - weights + weights * np.r_[0, np.exp(LOWEST + STEP * np.arange(STEPS - 1))]).ravel()

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sums, cells in zip(*(batch.column(c) for c in ("doc_ids", "sums", "cells")), strict=True):
                length, known, base, score, spell = sums.values.to_numpy().reshape(5, -1)
                row = np.repeat(np.arange(len(length)), length.astype(np.int64))
                score = score + np.bincount(row, gains[unpacked(cells.as_py(), np.uint16)], len(length))
                columns = [ids.values, *map(pa.array, (length.astype(np.int64), known.astype(np.int64), base, score, score + spell))]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score", "open_score"])

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, open_score double"
    return weighed_slices.select("doc_ids", "sums", "cells").mapInArrow(finished, schema).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score", "open_score"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents."""
    return scored(read_documents(spark, data_dir))
