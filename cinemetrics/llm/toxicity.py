"""Toxicity of whole texts by a factorization machine over hashed terms.

Terms are words and the stems that their inflected forms share (first letters).  Every term that
occurs in a few documents of the sample takes part.  Each has a weight of its own and a short vector;
the product of two terms' vectors is the weight of the pair.  So an insult next to the mention of a
group can count for more than both alone, which a sum of weights can't say.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.llm import words
from cinemetrics.llm.samples import fitted_in_task, fold, labelled_sample
from cinemetrics.llm.tables import read_documents, read_table

#: Labelled documents of each label that the model is fitted on.
SAMPLE = 3000
#: Bytes of the word starts that count as stems.
STEMS = (4, 5, 6, 7)
#: Documents of the sample that a term must occur in.
FEW = 3
#: A term's evidence is the squared number of standard errors by which its labels differ from the
#: average.  This much is doubted: a term with no more starts at zero and learns in small steps, so
#: that noise can't explain the sample, but a pair of such terms can still be learned.
DOUBT, LEAST_TRUST = 4, 0.05
FACTORS = 6
PASSES = 30
BATCH = 128


@dataclass(frozen=True)
class Model:
    """Fitted weights, one row for each term of the sample; bounded with the sample."""

    terms: np.ndarray  # sorted hashes
    weights: np.ndarray
    factors: np.ndarray
    intercept: float


def term_sets(column: pa.Array, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and term of every different term of each text, by row; with ``terms``, places in it."""
    data, offsets = words.text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    starts, ends, rows = words.word_spans(data, offsets, words.IN_LETTERS)
    found, stem = [(rows, words.span_hashes(data, starts, ends))], np.zeros(len(rows), np.uint64)
    for length in range(1, max(STEMS) + 1):
        long = ends - starts >= length
        starts, ends, rows, stem = starts[long], ends[long], rows[long], stem[long]
        stem = stem << np.uint64(8) | data[starts + length - 1]
        if length in STEMS:
            found.append((rows, stem))
    rows, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    if terms is not None:
        if not len(terms):
            return rows[:0], rows[:0]
        place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = terms[place] == hashes
        rows, hashes = rows[known], place[known]
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.r_[True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])] if len(rows) else np.zeros(0, bool)
    return rows[new], hashes[new]


def logits(rows: np.ndarray, places: np.ndarray, count: int, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Score of each text, and the sum of its terms' vectors."""
    linear = np.bincount(rows, model.weights[places], count)
    sums = np.stack([np.bincount(rows, x, count) for x in model.factors[places].T], 1)
    squares = np.bincount(rows, (model.factors[places] ** 2).sum(axis=1), count)
    return model.intercept + linear + ((sums**2).sum(axis=1) - squares) / 2, sums


def fit(texts: list[str], labels: np.ndarray, share: float) -> Model:
    """Fit on texts and 0/1 labels; ``share`` is how often label 1 occurs outside the sample."""
    parts = [part.column("text") for part in words.slices(pa.record_batch({"text": pa.array(texts, pa.large_string())}), "text", 1 << 19)]
    # Most terms are rare; counts per hashed slot, never too low, keep them out of memory.
    slots, found, before = np.zeros(1 << 24, np.uint8), [], 0
    for part in parts:
        slot, count = np.unique(words.mix(term_sets(part)[1]) >> np.uint64(40), return_counts=True)
        slots[slot] = np.minimum(slots[slot] + count, FEW)
    for part in parts:
        rows, hashes = term_sets(part)
        kept = slots[words.mix(hashes) >> np.uint64(40)] >= FEW
        found.append(((rows[kept] + before).astype(np.int32), hashes[kept]))
        before += len(part)
    del slots
    rows, hashes = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 2
    terms, places, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    ones = np.bincount(places, labels[rows], len(terms))
    often = counts >= FEW
    new = np.cumsum(often) - 1
    rows, places, terms = rows[often[places]], new[places[often[places]]].astype(np.int32), terms[often]
    ones, counts = ones[often], counts[often]
    rng = np.random.default_rng(0)
    balance, outside = (float(np.log(x / (1 - x))) for x in np.clip([labels.mean() if len(labels) else 0, share], 1e-4, 0.9999))
    common = 1 / (1 + np.exp(-balance))
    evidence = (ones - counts * common) ** 2 / (counts * common * (1 - common))
    sure = 1 - DOUBT / np.maximum(evidence, DOUBT)
    odds = np.log((ones + common) / (counts - ones + 1 - common)) - balance
    trust = np.maximum(sure, LEAST_TRUST)[:, None]
    model = Model(terms, odds * sure, rng.normal(0, 0.01, (len(terms), FACTORS)), balance)
    steps = np.full((len(terms), FACTORS + 1), 1.0)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    for _ in range(PASSES if len(rows) else 0):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // BATCH)):
            sizes = bounds[batch + 1] - bounds[batch]
            at = np.repeat(bounds[batch] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
            if not len(at):
                continue
            row, place = np.repeat(np.arange(len(batch)), sizes), places[at]
            score, sums = logits(row, place, len(batch), model)
            wrong = labels[batch] - 1 / (1 + np.exp(-np.clip(score, -30, 30)))
            used, back = np.unique(place, return_inverse=True)
            pull = np.column_stack([wrong[row], wrong[row, None] * (sums[row] - model.factors[place])])
            slope = np.stack([np.bincount(back, x, len(used)) for x in pull.T], 1)
            slope -= 0.02 * np.column_stack([model.weights[used], model.factors[used]])
            steps[used] += slope**2
            change = 0.1 * trust[used] * slope / np.sqrt(steps[used])
            model.weights[used] += change[:, 0]
            model.factors[used] += change[:, 1:]
    return Model(terms, model.weights, model.factors, outside)


def toxicity(text: Column, model: Model) -> Column:
    """Chance from 0 to 1 that each whole text is toxic; null and empty texts get that of no terms."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        scores = [np.empty(0)]
        for part in words.slices(pa.record_batch({"text": column}), "text", 1 << 19):
            rows, places = term_sets(part.column("text"), model.terms)
            scores.append(1 / (1 + np.exp(-np.clip(logits(rows, places, len(part), model)[0], -30, 30))))
        return pa.array(np.concatenate(scores), pa.float64())

    return score(text)


def fitted(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE) -> Model:
    """Fit on the labelled documents outside fold 0 of 5; at most ``per_label`` of each label."""
    known = labels.where((fold("doc_id", 5) != 0) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    share = known.agg(F.avg("toxic")).first()[0]
    sample = labelled_sample(known, docs, "toxic", per_label).dropna().dropDuplicates(["text"])
    return fitted_in_task(
        sample, ["doc_id", "text"], lambda rows: fit(rows["text"].tolist(), rows["toxic"].to_numpy(float), share or 0.0)
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    ``held_out`` marks the documents whose labels the model has not seen.  One row for each row of
    ``documents``.
    """
    docs = read_documents(spark, data_dir)
    model = fitted(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", toxicity(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
