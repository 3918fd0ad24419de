"""A keyed Parquet table that micro-batches change, merged when it is read.

A micro-batch appends only its own changed rows, as version ``N`` of the table.
Reading takes the newest row of each key: the one with the latest instant
in column ``newest`` or, if none is named, of the latest version. Once the changes
since the last whole version outnumber its rows, or are in more than
``MOST_PARTS`` parts, they are merged into a new whole version. So on a large
table a small batch costs what it holds, and reading stays proportional
to the table.

Every attempt to write has a folder of its own. It becomes visible only when
a small commit marker, written after the data, names it; neither folders nor
markers are ever overwritten. A replayed batch writes the same version
again, of which one attempt counts, so replays change nothing and a reader
always finds a complete table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prlens.functions.time import instant
from prlens.session import delete_folder

MOST_PARTS = 50
_MARKER = "version long, attempt string, whole boolean, rows long"
_VERSION = T.StructField("_version", T.LongType())


class KeyedTable:
    """The table at ``path`` with one row per ``keys``; a null key equals a null key."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str] = (),
                 newest: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.newest = newest
        self.written: list[Row] = []  # by this object, which may delete them

    def versions(self) -> list[Row]:
        """Committed markers, the oldest version first, whole ones after changes of the same number."""
        try:
            found = self.spark.read.schema(_MARKER).parquet(f"{self.path}/_commits/*").collect()
        except AnalysisException:  # nothing is committed yet
            return []
        return sorted(found, key=lambda r: (r.version, r.whole, r.attempt))

    def parts(self, before: int | None = None) -> list[Row]:
        """The newest whole version and one attempt of each later change, up to but not including ``before``."""
        found = [r for r in self.versions() if before is None or r.version < before]
        whole = [r for r in found if r.whole][-1:]
        later = {r.version: r for r in found if not r.whole and (not whole or r.version > whole[0].version)}
        return whole + list(later.values())

    def read(self) -> DataFrame:
        """The current rows (none before the first commit)."""
        return self._merged(self.parts())

    def change(self, rows: DataFrame, version: int) -> None:
        """Commit the changed ``rows`` of micro-batch ``version``, at most one per key."""
        before = self.parts(version)
        # The first rows of a table are all there is.
        changed = self._write(rows, version, whole=not before)
        later = [r.rows for r in before if not r.whole] + [changed.rows]
        if before and (sum(later) > before[0].rows or len(later) > MOST_PARTS):
            self._write(self._merged([*before, changed]), version, whole=True)
            self._clean()

    def replace(self, rows: DataFrame, version: int) -> None:
        """Commit ``rows`` as the whole table."""
        self._write(rows, version, whole=True)
        self._clean()

    def _merged(self, parts: list[Row]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(T.StructType([*self.schema, _VERSION])).parquet(*map(self._folder, parts))
        names = self.schema.fieldNames()
        if len(parts) > 1:
            others = [c for c in names if c not in self.keys]
            newest = instant(rows, self.newest) if self.newest else F.lit(0)
            rows = (rows.groupBy(*self.keys).agg(F.max(F.struct(newest.alias("_newest"), "_version", *others)).alias("_row"))
                    .select(*self.keys, *[F.col("_row")[c].alias(c) for c in others]))
        return rows.select(names)

    def _folder(self, part: Row) -> str:
        return f"{self.path}/v={part.version:012d}-{part.attempt}"

    def _marker(self, part: Row) -> str:
        return f"{self.path}/_commits/v={part.version:012d}-{part.attempt}"

    def _write(self, rows: DataFrame, version: int, whole: bool) -> Row:
        part = Row(version=version, attempt=uuid.uuid4().hex, whole=whole, rows=0)
        rows.select(*self.schema.fieldNames(), F.lit(version).cast("long").alias("_version")).write.parquet(self._folder(part))
        count = self.spark.read.schema(self.schema).parquet(self._folder(part)).count()
        part = Row(**{**part.asDict(), "rows": count})
        self.spark.createDataFrame([part], _MARKER).coalesce(1).write.parquet(self._marker(part))
        self.written.append(part)
        return part

    def _clean(self) -> None:
        """Delete what this object wrote before the last whole version but one, which readers may still use."""
        whole = [r for r in self.written if r.whole]
        if len(whole) < 2:
            return
        for part in self.written[:self.written.index(whole[-2])]:
            delete_folder(self.spark, self._marker(part))
            delete_folder(self.spark, self._folder(part))
            self.written.remove(part)
