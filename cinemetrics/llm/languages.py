"""Language of every word and text by a linear-chain conditional random field.

A word's features are its letter n-grams, with marks at both ends so that prefixes and suffixes
are features of their own, and the word itself.  Transitions say how readily a writer switches
languages.  Forward-backward gives the probability of each language for each word; a text's
language is the one with the largest share of its words.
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
from cinemetrics.llm.tables import read_documents

UNKNOWN = "und"
#: Labelled documents of each language that the model is fitted on.
SAMPLE = 200
#: Weights of each kind of feature.
BUCKETS = 1 << 16
#: Words in a chain; a longer text is several chains, so that no text needs more memory than others.
CHAIN = 128
STEPS = 25


@dataclass(frozen=True)
class Model:
    """Fitted weights: their size depends on the number of languages only."""

    languages: tuple[str, ...]
    features: np.ndarray  # kind of feature, bucket, language
    transitions: np.ndarray  # from, to


@dataclass
class Featured:
    """Words of a column and the buckets of their features."""

    rows: np.ndarray
    starts: np.ndarray  # in ``grams``
    grams: np.ndarray  # kind, place
    lexicon: np.ndarray


def featured(column: pa.Array) -> Featured:
    data, offsets = words.text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    starts, ends, rows = words.word_spans(data, offsets, words.IN_LETTERS)
    lexicon = (words.span_hashes(data, starts, ends) >> np.uint64(48)).astype(np.int64)
    before = 2 * np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))  # two marks lie between rows, as many as n-grams look ahead
    marked = np.zeros(len(data) + 2 * len(offsets) + 2, np.uint32)
    marked[np.arange(len(data)) + before + 1] = np.where(words.IN_LETTERS[data], data, 0)
    two = marked[:-2] << np.uint32(8) | marked[1:-1]
    three = two[:-1] << np.uint32(8) | marked[2:-1]
    four = three << np.uint32(8) | marked[3:]
    inside = np.repeat(starts - np.r_[0, np.cumsum(ends - starts)[:-1]], ends - starts) + np.arange((ends - starts).sum())
    inside = inside + before[inside]
    grams = np.stack([(g[inside] * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64) for g in (two[:-1], three, four)])
    return Featured(rows, np.r_[0, np.cumsum(ends - starts)[:-1]].astype(np.int64), grams, lexicon)


def emissions(found: Featured, features: np.ndarray) -> np.ndarray:
    """Score of each language for each word."""
    if not len(found.rows):
        return np.zeros((0, features.shape[2]), np.float32)
    total = features[3][found.lexicon]
    for kind in range(3):
        total = total + np.add.reduceat(features[kind][found.grams[kind]], found.starts, axis=0)
    return total


def marginals(scores: np.ndarray, used: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward-backward over chains at once: ``scores`` is chain, place, language; ``used`` marks the words."""
    seen = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(seen), np.ones_like(seen)
    forward[:, 0] = seen[:, 0] / seen[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, scores.shape[1]):
        step = forward[:, t - 1] @ move * seen[:, t]
        forward[:, t] = step / step.sum(axis=1, keepdims=True)
    for t in range(scores.shape[1] - 2, -1, -1):
        step = (backward[:, t + 1] * seen[:, t + 1]) @ move.T
        backward[:, t] = np.where(used[:, t + 1, None], step / step.sum(axis=1, keepdims=True), 1)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True)


def chained(rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Chain and place of each word, for words in the order of their rows."""
    first = np.r_[True, rows[1:] != rows[:-1]] if len(rows) else np.zeros(0, bool)
    place = np.arange(len(rows)) - np.maximum.accumulate(np.where(first, np.arange(len(rows)), 0))
    return np.cumsum(first | (place % length == 0)) - 1, place % length


def word_languages(found: Featured, model: Model) -> np.ndarray:
    """Probability of each language for each word."""
    scores = emissions(found, model.features)
    chain, place = chained(found.rows, CHAIN)
    if not len(chain):
        return scores
    table = np.zeros((chain[-1] + 1, min(CHAIN, place.max() + 1), scores.shape[1]), np.float32)
    used = np.zeros(table.shape[:2], bool)
    table[chain, place], used[chain, place] = scores, True
    return marginals(table, used, model.transitions)[chain, place]


def fit(texts: list[str], labels: list[str]) -> Model:
    """Fit on labelled texts.

    Sequences of two stretches are made of the texts, often from different languages, so that the
    model sees words in both states of a switch.
    """
    languages = tuple(sorted(set(labels)))
    found = featured(pa.array(texts, pa.large_string()))
    truth = np.array([languages.index(x) for x in labels], np.int64)[found.rows]
    stretch, place = chained(found.rows, CHAIN // 8)
    rng = np.random.default_rng(0)
    order = rng.permutation(stretch[-1] + 1 if len(stretch) else 0)
    chain, place = order[stretch] // 2, place + order[stretch] % 2 * (CHAIN // 8)
    features = np.zeros((4, BUCKETS, len(languages)), np.float32)
    transitions = np.zeros((len(languages), len(languages)), np.float32)
    if not len(stretch):
        return Model(languages, features, transitions)
    used = np.zeros((chain.max() + 1, CHAIN // 4), bool)
    used[chain, place] = True
    truths = np.zeros(used.shape, np.int64)
    truths[chain, place] = truth
    follows = used[:, 1:] & used[:, :-1]
    counted = np.zeros(transitions.shape)
    np.add.at(counted, (truths[:, :-1][follows], truths[:, 1:][follows]), 1)
    sizes = np.diff(np.r_[found.starts, found.grams.shape[1]])
    squares = np.full(features.shape, 1e-8, np.float32)
    for _ in range(STEPS):
        table = np.zeros((*used.shape, len(languages)), np.float32)
        table[chain, place] = emissions(found, features)
        likely = marginals(table, used, transitions)
        wrong = -likely[chain, place]
        wrong[np.arange(len(truth)), truth] += 1
        for language in range(len(languages)):
            each = np.repeat(wrong[:, language], sizes)
            for kind in range(4):
                slope = (
                    np.bincount(found.lexicon, wrong[:, language], BUCKETS)
                    if kind == 3
                    else np.bincount(found.grams[kind], each, BUCKETS)
                ) - 0.1 * features[kind, :, language]
                squares[kind, :, language] += slope**2
                features[kind, :, language] += 0.1 * slope / np.sqrt(squares[kind, :, language])
        expected = np.einsum("ctl,ctm->lm", likely[:, :-1] * follows[:, :, None], likely[:, 1:])
        transitions += (0.2 * np.log((counted + 1) / (expected + 1))).astype(np.float32)
    return Model(languages, features, transitions)


def language(text: Column, model: Model) -> Column:
    """``language`` and ``share`` (the part of the words in it) of each whole text.

    A text without words in letters is ``und`` with share 0, as is null.
    """

    @F.arrow_udf("language string, share double")
    def told(column: pa.Array) -> pa.Array:
        names, shares = [], []
        for part in words.slices(pa.record_batch({"text": column}), "text", 1 << 18):
            found = featured(part.column("text"))
            each = word_languages(found, model)
            totals = np.stack([np.bincount(found.rows, x, len(part)) for x in each.T], 1) if len(each) else np.zeros((len(part), 1))
            count, best = totals.sum(axis=1), totals.argmax(axis=1)
            names += [model.languages[b] if n else UNKNOWN for b, n in zip(best, count, strict=True)]
            shares.append(np.clip(totals.max(axis=1) / np.maximum(count, 1e-9), 0, 1))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(shares) if shares else [], pa.float64())], ["language", "share"]
        )

    known = text.rlike(r"\p{L}") if model.languages else F.lit(False)
    return F.when(known, told(text)).otherwise(F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("share")))


def fitted(docs: DataFrame, per_language: int = SAMPLE) -> Model:
    """Fit on the labelled documents outside fold 0 of 5; at most ``per_language`` of each language."""
    labels = docs.where((fold("doc_id", 5) != 0) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = labelled_sample(labels, docs, "lang", per_language).dropna()
    return fitted_in_task(sample, ["lang", "doc_id", "text"], lambda rows: fit(rows["text"].tolist(), rows["lang"].tolist()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``.

    ``held_out`` marks the documents that the model has not learned from.  One row for each row of
    ``documents``.
    """
    docs = read_documents(spark, data_dir)
    told = docs.select("doc_id", language(F.col("text"), fitted(docs)).alias("told"))
    return told.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        F.col("told.language").alias("lang_pred"),
        F.col("told.share").alias("score"),
    )
