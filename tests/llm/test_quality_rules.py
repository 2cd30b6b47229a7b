"""Quality measurements against a plain implementation, and policies over the stored bits."""

import re

import pytest
from pyspark.sql import functions as F

from cinemetrics.llm import quality

ROW = "doc_id long, text string, n_words string"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = {}
    for window in windows:
        counts[window] = counts.get(window, 0) + 1
    repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def texts():
    passage = "one two three four five six seven eight nine"
    return [
        None, "", " \t\n\x0b\x0c\r ", "word", "é ü 😀 |#|", passage, f"{passage}\n{passage}\n{passage}",
        f"x {passage} y {passage[:-5]} z", "a " * 5000, "a b " * 30 + "\n" + "a b " * 30, "-" * 3000,
        "\n\n".join(f"line {k % 3}" for k in range(40)), " ".join(map(str, range(30000))),
    ]


def test_measurements_equal_the_plain_ones(spark, texts):
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], ROW)
    got = {r.doc_id: r for r in quality.ledger(docs).collect()}
    for k, text in enumerate(texts):
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(text), repr(text)[:80]


def test_policies_and_ablation(spark):
    varied = " ".join(f"w{k}" for k in range(50))
    docs = spark.createDataFrame([(1, varied, ""), (2, "a few", ""), (3, "#### " * 4, ""), (4, None, "")], ROW)
    entries = quality.ledger(docs)
    assert [r.doc_id for r in entries.where(quality.passes("full")).collect()] == [1]
    cost = {r.rule: (r.failed, r.only) for r in quality.ablation(entries, "full").collect()}
    assert cost["few_words"] == (3, 2) and cost["symbols"] == (1, 0)
    assert quality.ledger(docs.where(F.lit(False))).count() == 0
