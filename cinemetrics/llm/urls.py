"""Judge captured pages by the block lists that were in force when they were fetched.

List changes become intervals in which a domain is listed.  Each capture meets the intervals of its
host and of the domains above it, and those that hold its fetch time count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Scheme, any user part, and the host: an address in brackets, or all up to the port, path, query or fragment.
HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/\\?#]*@)?(\[[^\]/\\?#]*\]|[^/\\?#:\s]*)"


def host_of(url: str | Column) -> Column:
    """Host of a URL in lower case, without a final dot; null where there is none.

    It is read from the text, so that a URL whose path or host breaks the strict rules has one too.
    """
    return F.nullif(F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.$", ""), F.lit(""))


def listed_intervals(changes: DataFrame) -> DataFrame:
    """``domain, since, until`` from ``domain, changed_at, listed``; ``until`` is null while it lasts.

    Of several changes at one time, a listing wins.  Changes without domain or time don't count.
    """
    known = changes.dropna(subset=["domain", "changed_at", "listed"])
    states = known.groupBy(F.lower("domain").alias("domain"), "changed_at").agg(F.max("listed").alias("listed"))
    later = Window.partitionBy("domain").orderBy("changed_at")
    ended = states.withColumn("until", F.lead("changed_at").over(later)).where("listed")
    return ended.select("domain", F.col("changed_at").alias("since"), "until")


def judged(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``page_id, host, listed_domain, blocked`` for every row of ``page_id, url, fetched_at``.

    ``listed_domain`` is the longest domain of the host that was listed at ``fetched_at``; the start
    of an interval belongs to it and the end doesn't.  A page without a readable host or a time is
    not blocked.  Repeated rows are judged each.
    """
    rows = captures.select(F.monotonically_increasing_id().alias("row"), "page_id", host_of("url").alias("host"), "fetched_at")
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    named = rows.withColumn("domain", F.explode_outer(F.when(F.col("host").isNotNull(), above)))
    active = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    met = named.join(listed_intervals(changes).withColumnRenamed("domain", "listed"), (F.col("domain") == F.col("listed")) & active, "left")
    found = met.groupBy("row", "page_id", "host").agg(F.max_by("listed", F.length("listed")).alias("listed_domain"))
    return found.select("page_id", "host", "listed_domain", F.col("listed_domain").isNotNull().alias("blocked"))
