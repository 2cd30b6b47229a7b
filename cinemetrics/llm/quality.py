"""Quality rules for documents, kept as one bit for each rule beside the measurements.

Every rule is evaluated once.  A policy is a set of rules; applying another version of it, or
asking what one rule costs, reads the bits only and never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.llm.tables import read_documents

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words in a window; a window that a text holds twice counts as repeated.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A document fails the rule where ``fails`` (SQL over the measurements) is true."""

    bit: int
    fails: str


#: Bits are never given to another rule, so that stored ledgers keep their meaning.
RULES = {
    "few_words": Rule(0, "n_words < 20"),
    "repeated_passages": Rule(1, "100 * n_repeat_words > 30 * n_words"),
    "repeated_lines": Rule(2, "2 * n_dup_lines > n_lines"),
    "long_words": Rule(3, "word_chars > 40 * n_words"),
    "symbols": Rule(4, "n_symbols > n_words"),
}
#: The rules of each version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "full": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << RULES[name].bit for name in rules)


def measured(docs: DataFrame) -> DataFrame:
    """Measurements of each whole text; null text has no words and measures 0 everywhere.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words`` (words inside
    windows of eight words that the text holds at least twice, the first time included).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = docs.select(
        "doc_id",
        F.regexp_extract_all(text, F.lit(f"({WORD})")).alias("words"),
        lines.alias("lines"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
    )
    hashed = read.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    windows = F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - WINDOW + 1, F.lit(0))),
        lambda first, i: F.xxhash64(first, *(F.get("hashes", i + k) for k in range(1, WINDOW))),
    )
    windowed = hashed.withColumn("windows", windows).drop("hashes")
    # Only a text that repeats a window is sorted: equal windows then stand side by side.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda window, i: F.struct(window.alias("w"), i.alias("i"))))
    ordered = windowed.withColumn("placed", F.when(repeats, placed)).drop("windows")
    twice = F.filter(
        "placed",
        lambda at, k: at.w.eqNullSafe(F.get("placed", k + 1).w) | at.w.eqNullSafe(F.get("placed", k - 1).w),
    )
    starts = ordered.withColumn("starts", F.sort_array(F.transform(twice, lambda at: at.i))).drop("placed")
    covered = F.aggregate(
        F.transform(
            "starts", lambda at, k: F.least(F.coalesce(F.get("starts", k + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))
        ),
        F.lit(0).cast("long"),
        lambda total, words: total + words,
    )
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("starts")


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements, and ``failures``: the bits of the rules that the document fails."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(0) for rule in RULES.values()]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured(docs).withColumn("failures", failures.cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``failed`` (rows that fail it) and ``only`` (rows
    that would pass without it)."""
    chosen = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    counts = entries.groupBy(chosen.alias("failures")).count()
    rules = F.explode(
        F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << RULES[name].bit).alias("bit")) for name in POLICIES[policy]))
    )
    failed = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    return (
        counts.withColumn("r", rules)
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(failed, F.col("count"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("only"),
        )
    )


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base rules and of the full policy."""
    return ledger(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        passes("full").alias("kept"),
        "failures",
    )
