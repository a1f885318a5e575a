"""Windows over series that are too long for one task, computed chunk by chunk with the same result.

A frame borrows the few rows it needs from neighbouring chunks. A scan is carried from chunk to chunk
through one summary row each.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikeline.cluster import broadcast_if_small, checkpoint, join_null_safe
from strikeline.operators.frames import Frame
from strikeline.operators.scans import OrderingSpec, Scan, apply_scans

# About the most chunks that one series is cut into. It bounds every per-series list of cuts or summaries.
_MAX_CHUNKS = 8192

_OVERLAP_FLAG = "_borrowed"


@dataclass(frozen=True)
class ChunkedRows:
    """Long series whose rows carry the number of their chunk in the column named ``chunk``."""

    rows: DataFrame
    series: OrderingSpec
    chunk: str
    n_chunks: int
    n_tasks: int
    windowed: bool = False

    @classmethod
    def cut(
        cls, rows: DataFrame, series: OrderingSpec, chunk_rows: int, n_tasks: int
    ) -> ChunkedRows:
        """Cut series, whose rows carry their count as ``group_rows``, into chunks of ``chunk_rows`` on average.

        A row's hash decides whether it starts a chunk. So it doesn't matter how rows crowd in time, and
        the rerun of a lost task finds the same cuts.
        """
        rows = checkpoint(rows)
        spacing = F.greatest(
            F.lit(chunk_rows), F.ceil(F.col("group_rows") / _MAX_CHUNKS)
        )
        starts = rows.where(F.pmod(F.xxhash64(*series.order), spacing) == 0).groupBy(
            *series.groups
        )
        cuts = checkpoint(
            starts.agg(
                F.sort_array(F.collect_set(F.struct(*series.order))).alias("_cuts")
            )
        )
        n_chunks, most_cuts = (
            cuts.agg(F.sum(F.size("_cuts") + 1), F.max(F.size("_cuts")))
            .fillna(0)
            .first()
        )

        chunk = next(
            name
            for name in map("_chunk_{}".format, count())
            if name not in rows.columns
        )
        rows = join_null_safe(
            rows, broadcast_if_small(cuts, n_chunks), series.groups, "left"
        )
        rows = rows.withColumn(chunk, F.when(F.col("_cuts").isNull(), -1).otherwise(0))
        # A binary search among the cuts, unrolled so that it stays in compiled code.
        for bit in reversed(range(most_cuts.bit_length())):
            further = F.col(chunk) + 2**bit
            reached = F.get("_cuts", further - 1) <= F.struct(*series.order)
            rows = rows.withColumn(
                chunk, F.when(reached, further).otherwise(F.col(chunk))
            )
        return cls(rows.drop("_cuts", "group_rows"), series, chunk, n_chunks, n_tasks)

    @property
    def own_columns(self) -> tuple[str, ...]:
        return (self.chunk,)

    def with_frames(self, frames: Mapping[str, Frame]) -> ChunkedRows:
        rows = self._reusable_rows()
        padded = rows.withColumn(_OVERLAP_FLAG, F.lit(False))
        if before := max(frame.before for frame in frames.values()):
            padded = padded.unionByName(self._lent_rows(rows, before, F.asc, F.desc))
        if after := max(frame.after for frame in frames.values()):
            padded = padded.unionByName(self._lent_rows(rows, after, F.desc, F.asc))
        window = self._within_chunk.window()
        framed = self._shuffled(padded).withColumns(
            {name: frame.over(window) for name, frame in frames.items()}
        )
        return replace(
            self,
            rows=framed.where(~F.col(_OVERLAP_FLAG)).drop(_OVERLAP_FLAG),
            windowed=True,
        )

    def with_scans(self, scans: Mapping[str, Scan]) -> ChunkedRows:
        rows = self._reusable_rows()
        within_chunk = self._within_chunk
        place = F.struct(*self.series.order)
        summaries = apply_scans(rows, within_chunk, scans).groupBy(*within_chunk.groups)
        summaries = summaries.agg(
            *(scan.summary(name, place).alias(name) for name, scan in scans.items())
        )

        across_chunks = OrderingSpec(self.series.groups, (self.chunk,))
        starts = F.struct(
            *(
                scan.carry(name, across_chunks).alias(name)
                for name, scan in scans.items()
            )
        )
        carries = broadcast_if_small(
            summaries.select(*within_chunk.groups, starts.alias("_carries")),
            self.n_chunks,
        )
        carried = join_null_safe(
            self._shuffled(rows), carries, within_chunk.groups, "left"
        )
        return replace(
            self,
            rows=apply_scans(carried, within_chunk, scans, "_carries"),
            windowed=True,
        )

    @property
    def _within_chunk(self) -> OrderingSpec:
        return self.series._replace(groups=(*self.series.groups, self.chunk))

    def _shuffled(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.n_tasks, *self._within_chunk.groups)

    def _reusable_rows(self) -> DataFrame:
        """Each step reads its input more than once, which must not repeat the windows of earlier steps."""
        return checkpoint(self.rows) if self.windowed else self.rows

    def _lent_rows(
        self, rows: DataFrame, reach: int, onward: Callable, backward: Callable
    ) -> DataFrame:
        """Copy the ``reach`` rows at one end of every chunk to the chunks beyond it that need them.

        Those are the chunks of the next ``reach`` such rows, which also covers chunks shorter than that.
        """
        keys = self.series.groups
        order = self.series.order
        from_end = Window.partitionBy(*keys, self.chunk).orderBy(*map(backward, order))
        along_series = Window.partitionBy(*keys).orderBy(*map(onward, order))
        return (
            rows.withColumn("_depth", F.row_number().over(from_end))
            .where(F.col("_depth") <= reach)
            .withColumn(
                "_takers",
                F.collect_set(self.chunk).over(along_series.rowsBetween(1, reach)),
            )
            .withColumn(
                self.chunk, F.explode(F.array_except("_takers", F.array(self.chunk)))
            )
            .select(*rows.columns, F.lit(True).alias(_OVERLAP_FLAG))
        )
