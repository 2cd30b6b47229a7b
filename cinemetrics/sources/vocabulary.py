"""The tag vocabulary that classifies catalog tags as genre, feature or year."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetrics import schema

# A vocabulary up to this size is compiled into the plan as literal IN-lists (hash
# sets evaluated inside generated code).  A larger one stays a table and is joined.
MAX_LISTED_ROWS = 10_000


@dataclass(frozen=True)
class Vocabulary:
    genres: tuple[str, ...]
    features: tuple[str, ...]
    years: tuple[str, ...]
    other: str = schema.OTHER_LABEL
    #: ``(kind, tag)`` rows of a large vocabulary, whose lists above are empty.
    table: DataFrame | None = None

    @classmethod
    def default(cls) -> Vocabulary:
        years = tuple(
            str(y) for y in range(schema.DEFAULT_FIRST_YEAR, schema.DEFAULT_LAST_YEAR + 1)
        )
        return cls(schema.DEFAULT_GENRES, schema.DEFAULT_FEATURES, years, schema.OTHER_LABEL)

    @classmethod
    def from_table(cls, vocab: DataFrame, max_rows: int = MAX_LISTED_ROWS) -> Vocabulary:
        """A vocabulary from a ``(kind, tag)`` table; kinds are genre, feature, year and other.

        At most ``max_rows + 1`` rows are ever fetched.
        """
        known = vocab.select("kind", "tag").where(F.col("kind").isin("genre", "feature", "year", "other"))
        known = known.where(F.col("tag").isNotNull())
        rows = known.limit(max_rows + 1).collect()
        if len(rows) > max_rows:
            other = known.where("kind = 'other'").agg(F.min("tag")).first()[0]
            return cls((), (), (), schema.OTHER_LABEL if other is None else other, known)
        by_kind: dict[str, list[str]] = {"genre": [], "feature": [], "year": [], "other": []}
        for kind, tag in rows:
            by_kind[kind].append(tag)
        other = sorted(by_kind["other"])[0] if by_kind["other"] else schema.OTHER_LABEL
        return cls(
            tuple(sorted(set(by_kind["genre"]))),
            tuple(sorted(set(by_kind["feature"]))),
            tuple(sorted(set(by_kind["year"]))),
            other,
        )

    def marked(self, rows: DataFrame, tag: Column, kind: str, flag: str) -> DataFrame:
        """Add ``flag``: whether ``tag`` is a known ``genre``, ``feature`` or ``year``."""
        if self.table is None:
            listed = {"genre": self.genres, "feature": self.features, "year": self.years}[kind]
            return rows.withColumn(flag, F.coalesce(tag.isin(*listed), F.lit(False)))
        known = self.table.where(F.col("kind") == kind).select(F.col("tag").alias("_known")).distinct()
        joined = rows.withColumn("_tag", tag).join(known, F.col("_tag") == F.col("_known"), "left")
        return joined.withColumn(flag, F.col("_known").isNotNull()).drop("_tag", "_known")
