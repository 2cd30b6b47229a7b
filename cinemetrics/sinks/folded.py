"""Tables that each load brings up to date, kept as a few segments that only ever get added.

A table has a *fold*: it reduces rows to one current state, such as the newest record per film or the sum
per user, and gives the same result however the rows were split up and folded before.  A load folds only
its own rows and writes them as one segment.  Reading folds the live segments together.  Whenever eight
segments cover equally many loads, they are folded into one, so the work for each load stays steady and a
reader meets few segments, however many loads there were.

``<root>/loads=<first>-<last>/`` holds what these loads came to.  Spark marks a segment when its whole job has
committed; others do not count, so a load that stops part way changes nothing.  Loads are numbered, and
one that is there already is not added again.  Segments that a wider one covers stay for readers that
started earlier; :meth:`FoldedTable.superseded` lists them for a clean-up.  One writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

#: Segments of one size that are folded into the next.
FAN = 8


@dataclass(frozen=True)
class Segment:
    first: int
    last: int
    path: str


@dataclass(frozen=True)
class FoldedTable:
    root: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]
    #: Columns whose values get folders of their own, so that readers of one value skip the others.
    partitioned: tuple[str, ...] = ()

    def _segments(self, spark: SparkSession) -> list[Segment]:
        """Committed segments, each followed by those it covers."""
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        found = []
        for name in names:
            loads = re.fullmatch(r"loads=(\d+)-(\d+)-\w+", name)
            path = f"{self.root.rstrip('/')}/{name}"
            if loads and files.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")):
                found.append(Segment(int(loads[1]), int(loads[2]), path))
        return sorted(found, key=lambda s: (s.first, -s.last, s.path))

    def live(self, spark: SparkSession) -> list[Segment]:
        """The widest segments, which together hold every load once."""
        widest: list[Segment] = []
        for segment in self._segments(spark):
            if not widest or segment.last > widest[-1].last:
                widest.append(segment)
        return widest

    def superseded(self, spark: SparkSession) -> list[str]:
        """Paths of segments that new readers no longer use."""
        live = self.live(spark)
        return [segment.path for segment in self._segments(spark) if segment not in live]

    def _stored(self, spark: SparkSession, segments: list[Segment]) -> DataFrame:
        rows = spark.createDataFrame([], self.schema)
        for segment in segments:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(segment.path))
        return rows

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        path = f"{self.root.rstrip('/')}/loads={first}-{last}-{uuid.uuid4().hex}"
        self.fold(rows).write.partitionBy(*self.partitioned).parquet(path)

    def add(self, rows: DataFrame, number: int | None = None) -> None:
        """Bring the table up to date with ``rows``; a load whose ``number`` is there already changes nothing."""
        spark = rows.sparkSession
        live = self.live(spark)
        expected = live[-1].last + 1 if live else 0
        if number is None:
            number = expected
        if number < expected:
            return
        self._write(rows, number, number)
        live.append(Segment(number, number, ""))
        while len(live) >= FAN and len({s.last - s.first for s in live[-FAN:]}) == 1:
            first = live[-FAN].first
            merged = [s for s in self.live(spark) if s.first >= first]
            self._write(self._stored(spark, merged), first, number)
            live[-FAN:] = [Segment(first, number, "")]

    def read(self, spark: SparkSession) -> DataFrame:
        """The current state; no rows before the first load."""
        return self.fold(self._stored(spark, self.live(spark)))
