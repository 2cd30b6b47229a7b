"""Mix sources to target weights by giving every document a whole number of copies.

A source's target over its size is the number of copies that each of its documents should have.
The whole part is taken at once.  The fractional part is rounded by the pivotal method: two
documents of a source meet, and words move at random from one to the other until one of them is
taken whole or not at all, so the words of the source stay the same throughout and each document
keeps its chance.  The other one goes on to the next meeting.  Meetings run in small groups; what
each group leaves open meets again in fewer groups, until one document of the source is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.llm.tables import cut, read_documents
from cinemetrics.operators.positions import number_within

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names; they repeat.
WEIGHTS = (1, 2, 3)
#: A source gives at most so many times its size.
MOST_COPIES = 3
#: Documents that meet in one group, on average.
GROUP = 48


def document_units(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, rows``: size in words; rows that agree in all three are one unit."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size").agg(
        F.count(F.lit(1)).alias("rows")
    )


def source_targets(units: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, units, target``: targets share all words by weight.

    A target stops at ``most`` times the size of its source; the others share what is left by
    weight until none is above.  Sources are ordered by code point with null last.
    """
    sources = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count(F.lit(1)).alias("units")
    )
    ranked = number_within(sources.withColumn("unnamed", F.col("source").isNull()), [], ["unnamed", "source"])
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("pos") - 1, F.lit(len(weights))) + 1)
    weighted = cut(ranked.select("source", "source_size", "units", weight.alias("weight")))
    level, full = 0.0, -1
    while True:  # the level only rises, and each pass adds a full source
        above = F.col("weight") * F.lit(level) >= most * F.col("source_size")
        now = weighted.agg(
            F.sum("source_size").alias("words"),
            F.count_if(above).alias("full"),
            F.sum(F.when(above, most * F.col("source_size"))).alias("fixed"),
            F.sum(F.when(~above, F.col("weight"))).alias("open"),
        ).first()
        if not now.open or now.full == full:
            break
        level, full = ((now.words or 0) - (now.fixed or 0)) / now.open, now.full
    target = F.least(F.col("weight") * F.lit(level), (most * F.col("source_size")).cast("double"))
    return weighted.select("source", "source_size", "units", target.alias("target"))


def _chance(*of: Column) -> Column:
    """A number from 0 to 1 that depends on the values only, so that reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(1 << 53))


def _meet(state: Column, other: Column) -> Column:
    """One meeting: ``state`` holds the open document and those already decided."""
    mine, theirs = state.open, other
    words = mine.words + theirs.words
    give = F.least(mine.size - mine.words, theirs.words)  # what could move to the open document
    take = F.least(theirs.size - theirs.words, mine.words)
    gain = _chance(mine.doc_id, theirs.doc_id, mine.size, theirs.size) * (give + take) < take
    keeps = F.when(gain, theirs.words <= mine.size - mine.words).otherwise(mine.words > theirs.size - theirs.words)
    whole = F.when(gain, ~keeps).otherwise(keeps)  # whether the decided one is taken
    gone = F.when(keeps, theirs).otherwise(mine)
    stays = F.when(keeps, mine).otherwise(theirs)
    left = F.greatest(F.when(whole, words - gone.size).otherwise(words), F.lit(0.0))
    return F.struct(
        F.struct(stays.size.alias("size"), stays.doc_id.alias("doc_id"), left.alias("words")).alias("open"),
        F.concat(
            state.decided, F.array(F.struct(gone.size.alias("size"), gone.doc_id.alias("doc_id"), whole.alias("taken")))
        ).alias("decided"),
    )


def rounded(shares: DataFrame) -> DataFrame:
    """Decide for every row of ``source, doc_id, size, words, units`` whether it is taken whole.

    ``words`` (0 to ``size``) is the expected part of the row and ``units`` the number of rows of
    the source.  The words taken from a source differ from the sum of its ``words`` by half a row
    at most.  Returns ``source, doc_id, size, taken``.
    """
    groups = F.ceil(F.col("units") / GROUP)
    open_rows = shares.select("source", "doc_id", "size", "words", groups.alias("groups"))
    decided, step = [], 0
    member = F.struct(F.col("size").cast("double").alias("size"), "doc_id", F.col("words").cast("double").alias("words"))
    while True:
        group = F.pmod(F.xxhash64("doc_id", "size", F.lit(step)), F.col("groups"))
        met = open_rows.groupBy("source", "groups", group.alias("group")).agg(
            F.sort_array(F.collect_list(member), asc=False).alias("rows")
        )
        none = F.array().cast("array<struct<size:double,doc_id:bigint,taken:boolean>>")
        result = F.aggregate(
            F.slice("rows", 2, F.greatest(F.size("rows") - 1, F.lit(0))),
            F.struct(F.get("rows", F.lit(0)).alias("open"), none.alias("decided")),
            _meet,
        )
        met = cut(met.select("source", "groups", result.alias("r")))
        decided.append(met.select("source", F.inline("r.decided")))
        last = F.col("groups") <= 1
        decided.append(
            met.where(last).select("source", "r.open.size", "r.open.doc_id", (2 * F.col("r.open.words") >= F.col("r.open.size")).alias("taken"))
        )
        open_rows = met.where(~last).select("source", "r.open.*", F.ceil(F.col("groups") / GROUP).alias("groups"))
        step += 1
        if open_rows.isEmpty():
            return reduce(DataFrame.unionByName, decided).withColumn("size", F.col("size").cast("long"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, rows, source_size, target, copies``, one row for each unit of
    ``document_units``: rows that agree in id, source and size have the same number of copies.
    Texts without words are taken as often as their source allows in full, which adds no words.
    """
    units = cut(document_units(docs))
    targets = source_targets(units, weights, most).withColumnRenamed("source", "of")
    shared = units.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    shared = cut(shared.withColumn("whole", F.floor(copies)).withColumn("part", copies - F.floor(copies)))
    weight = F.col("size") * F.col("rows")
    taken = rounded(
        shared.where((weight > 0) & (F.col("part") > 0)).select(
            "source", "doc_id", weight.alias("size"), (weight * F.col("part")).alias("words"), "units"
        )
    ).select(F.col("source").alias("s"), F.col("doc_id").alias("d"), F.col("size").alias("z"), "taken")
    same = F.col("source").eqNullSafe(F.col("s")) & F.col("doc_id").eqNullSafe(F.col("d")) & (weight == F.col("z"))
    return shared.join(taken, same, "left").select(
        "doc_id", "source", "size", "rows", "source_size", "target",
        (F.col("whole") + F.coalesce(F.col("taken"), F.lit(False)).cast("int")).cast("long").alias("copies"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mixed`` takes it, with all its columns."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    chosen = mixed(docs).where("copies > 0").select(
        F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), F.col("size").alias("_size"), "copies"
    )
    same = (
        F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_source")) & (size == F.col("_size"))
    )
    repeated = docs.join(chosen, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document: ``doc_id, size, source_size, target, taken`` (words, copies counted)."""
    mix = mixed(read_documents(spark, data_dir)).withColumn("taken", F.col("size") * F.col("copies"))
    each = F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", each.alias("row")).drop("row")
