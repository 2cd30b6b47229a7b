"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.tables import cut


def components(links: DataFrame, known: DataFrame | None = None, passes: int | None = None) -> DataFrame:
    """``id, component_id`` for every id in ``links`` (``a, b``): the smallest id that links reach.

    Each pass gives an id the smallest component among its neighbours and then that component's own
    component, so long chains shorten quickly.  ``known``, the result for a part of the links, saves
    passes.  After a given number of ``passes`` a component may still be in several parts, each with an
    id of its own; ids of one part are always connected.

    The joins are sort-merge joins at every size, so Spark's driver never holds links or components.
    """
    both = cut(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct())
    found = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component_id"))
    if known is not None:
        earlier = known.select("id", F.col("component_id").alias("earlier")).hint("merge")
        found = found.join(earlier, "id", "left").select("id", F.least("component_id", "earlier").alias("component_id"))
    found = cut(found)
    while passes is None or passes > 0:
        near = both.join(found.withColumnRenamed("id", "b").hint("merge"), "b").groupBy(F.col("a").alias("id"))
        lower = found.join(near.agg(F.min("component_id").alias("near")).hint("merge"), "id").select(
            "id", F.least("component_id", "near").alias("via"), F.col("component_id").alias("was")
        )
        jump = found.select(F.col("id").alias("via"), F.col("component_id").alias("further")).hint("merge")
        now = cut(lower.join(jump, "via").select("id", F.least("via", "further").alias("component_id"), "was"))
        found = now.select("id", "component_id")
        if passes is not None:
            passes -= 1
        elif now.where("component_id <> was").isEmpty():
            break
    return found
