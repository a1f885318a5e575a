"""Exact substring deduplication of a corpus, using one suffix array per shard.

Sharding is content-based, so all occurrences of a substring land in the same shard and no cross-shard comparison is
needed. Each window of ``min_bytes`` has an anchor that depends only on its bytes. A window whose anchor is unique in
the corpus cannot be a duplicate. The remaining windows are merged into passages and partitioned by a routing key
(``route``) derived from their anchor. Within a shard, adjacent suffix array entries identify the duplicates. Longer
windows are routed with the shortest window they start with, as trailing bytes (``overhang``) on its passage, so one
sort handles multiple window lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline.cluster import (
    broadcast_if_small,
    join_aggregates,
    get_shared_folder,
    unique_column_name,
)
from strikeline.llm import arrays
from strikeline.llm.disk_queue import Workspace
from strikeline.llm.expressions import bind, merge_runs
from strikeline.llm.induced_sort import SuffixBlock, sorted_suffixes
from strikeline.llm.minimizers import anchor_segments
from strikeline.llm.sieve import prefilter_by_key
from strikeline.llm.staging import (
    get_local_path,
    qualified,
    row_key,
    get_shuffle_partitions,
    stage_table,
)
from strikeline.llm.tasks import Columns, map_batches

_KEY_TYPE = "struct<scope: long, content: long>"
# Anchors with at most this many hits are routed by a text chunk that contains them. Neighbouring anchors then share a
# route, so a duplicated chunk is shuffled as one passage. More frequent anchors each get their own route.
_SMALL_HIT_COUNT = 64
_CHUNK_BITS = 13
_MIN_HOT_PASSAGES = 128
_MIN_SHARD_BYTES = 1 << 18
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Duplicate criteria and partitioning settings. Only ``min_bytes`` and ``keep_first`` affect the result.

    Each task sorts at most roughly ``shard_bytes``. A route is split if its passage count exceeds the per-task average
    or ``max_route_passages``. Arrays and queues larger than ``spill_bytes`` spill to ``spill_dir``, which must be on a
    mounted file system. It defaults to the shared folder; if that is not mounted, tasks sort in memory, which requires
    about 25 times the shard size.
    """

    min_bytes: int = 400
    shard_bytes: int = 16 << 20
    max_route_passages: int = 20_000
    spill_bytes: int = 8 << 20
    spill_dir: str | None = None
    keep_first: bool = False

    def __post_init__(self) -> None:
        if self.min_bytes < 1 or self.shard_bytes < 1:
            raise ValueError("min_bytes and shard_bytes must be positive")


def find_duplicate_spans(
    docs: DataFrame,
    search: RepeatSearchConfig = RepeatSearchConfig(),
    output_col: str = "spans",
    **extra_lengths: int,
) -> DataFrame:
    """Add a ``spans`` column with the maximal byte ranges covered by duplicated substrings of ``min_bytes``.

    Each span has a ``start`` and an exclusive ``stop`` offset into the UTF-8 bytes of ``text``. Occurrences may be in
    the same document and may overlap, but never cross document boundaries. All occurrences are marked, except that
    ``keep_first`` skips the earliest one in the document with the lowest id. ``extra_lengths`` maps additional output
    columns to their minimum lengths.

    Null, empty and short texts have no spans, and long texts are not truncated. A duplicate row counts as another
    occurrence of its text, but with ``keep_first`` identical rows get the same spans. Ids may be non-unique or null;
    nulls sort last. Output columns overwrite existing columns of the same name.
    """
    lengths = {output_col: search.min_bytes, **extra_lengths}
    n, *_ = windows = sorted(set(lengths.values()))
    if n < 1:
        raise ValueError("all lengths must be positive")
    texts = docs.select(
        row_key(), utf8_text(), F.lit(0), _occurrence_order(search.keep_first)
    )
    texts = texts.toDF("key", "data", "overhang", "place")
    offset_ranges = _find_duplicate_offsets(
        texts, search, windows, sorted({max(n // 4, 1), n - n // 16, n})
    )
    spans_by_window = F.map_from_entries(F.collect_list(F.struct("window", "spans")))
    key_col = unique_column_name("key", docs)
    span_map_col = unique_column_name("found", docs)
    spans = stage_table(
        _merge_spans(offset_ranges, F.col("window"))
        .groupBy("key")
        .agg(spans_by_window)
        .toDF(key_col, span_map_col),
        "repeat-spans",
    )
    candidates, unmatched = prefilter_by_key(
        docs.withColumn(key_col, row_key()), spans, key_col
    )
    joined = candidates.join(spans, key_col, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    span_columns = {
        name: F.coalesce(F.col(span_map_col)[length], F.array())
        for name, length in lengths.items()
    }
    return joined.withColumns(span_columns).drop(key_col, span_map_col)


def remove_duplicate_spans(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text``, preserving all rows and columns.

    Partially covered characters are removed entirely, so the text stays valid UTF-8. Text may become empty, and nulls
    are preserved. For prose, ``passages.remove_repeated_passages`` also avoids splitting or merging words.
    """
    spans_col = unique_column_name("spans", docs)
    remaining_text = F.array_join(
        segments_outside_spans(F.col(spans_col), whole_characters=True), ""
    )
    text = F.when(F.size(spans_col) > 0, remaining_text).otherwise(F.col("text"))
    return (
        find_duplicate_spans(docs, search, spans_col)
        .withColumn("text", text)
        .drop(spans_col)
    )


def bytes_outside_spans(spans: Column) -> Column:
    """Concatenate the bytes of ``text`` that fall outside ``spans``."""
    return F.array_join(segments_outside_spans(spans), "").cast("binary")


def segments_outside_spans(spans: Column, whole_characters: bool = False) -> Column:
    """Return the segments of ``text`` outside ``spans``, dropping partial characters if ``whole_characters`` is set."""

    def extract_segments(data: Column) -> Column:
        def align_to_char_boundary(offset: Column, direction: int) -> Column:
            if not whole_characters:
                return offset
            positions = [offset + direction * step for step in range(4)]
            continuation_flags = [
                F.substring(data, pos + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
                for pos in positions
            ]
            return F.coalesce(
                *(
                    F.when(~is_continuation, pos)
                    for pos, is_continuation in zip(positions, continuation_flags)
                ),
                offset,
            )

        def extract_segment(start: Column, stop: Column) -> Column:
            start = align_to_char_boundary(start, 1)
            stop = align_to_char_boundary(stop, -1)
            return F.substring(
                data, start + 1, F.greatest(stop - start, F.lit(0))
            ).cast("string")

        starts = F.concat(F.array(F.lit(0)), spans["stop"])
        stops = F.concat(spans["start"], F.array(F.length(data)))
        return F.zip_with(starts, stops, extract_segment)

    return bind(utf8_text(), extract_segments)


def utf8_text() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def _occurrence_order(order_by_doc: bool) -> Column:
    """Build the occurrence sort key for the start of a document. The key is constant unless ``order_by_doc`` is set."""
    doc_sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("tie"),
    )
    return F.struct(
        *([doc_sort_key.alias("text")] if order_by_doc else []),
        F.lit(0).alias("offset"),
    )


def _find_duplicate_offsets(
    texts: DataFrame,
    search: RepeatSearchConfig,
    windows: Sequence[int],
    anchor_lengths: Sequence[int],
) -> DataFrame:
    """Return the ranges (``first`` to ``last``) of duplicate start offsets in ``data``, per ``key`` and ``window``.

    The trailing ``overhang`` bytes are only used to complete longer windows. ``place`` is the occurrence sort key.

    Identical passages are deduplicated first. If a route is still skewed enough to overload its shard, its passages are
    searched recursively as standalone texts, using the next longer anchor length.
    """
    spark, (anchor_length, *remaining_lengths) = texts.sparkSession, anchor_lengths
    occurrences = stage_table(
        _build_candidate_passages(texts, windows, anchor_length), "passages"
    )
    routes = (
        occurrences.select("passage", "n_bytes")
        .distinct()
        .groupBy(F.col("passage.scope").alias("route"))
    )
    routes = stage_table(
        routes.agg(F.count("*").alias("n_passages"), F.sum("n_bytes").alias("n_bytes")),
        "routes",
    )
    totals = routes.agg(
        F.sum("n_bytes"), F.sum("n_passages"), F.max("n_passages")
    ).first()
    n_bytes, n_passages, max_route_size = (total or 0 for total in totals)
    skew_threshold = min(
        max(_MIN_HOT_PASSAGES, n_passages // get_shuffle_partitions(spark)),
        search.max_route_passages,
    )

    first_occurrence, is_duplicate = (
        (F.min("place"), F.lit(False))
        if search.keep_first
        else (_occurrence_order(False), F.count("*") > 1)
    )
    passages = occurrences.groupBy(F.col("passage").alias("key"), "data", "overhang")
    passages = passages.agg(
        first_occurrence.alias("place"), is_duplicate.alias("copied")
    )
    if remaining_lengths and max_route_size > skew_threshold:
        skewed_routes = broadcast_if_small(
            routes.where(F.col("n_passages") > skew_threshold),
            n_passages // skew_threshold,
        )
        join_condition = F.col("key.scope") == F.col("route")
        skewed, non_skewed = (
            passages.join(skewed_routes, join_condition, how)
            for how in ("left_semi", "left_anti")
        )
        # Two copies are enough to detect a passage as a duplicate.
        skewed = skewed.withColumn(
            "data", F.explode(F.array_repeat("data", 1 + F.col("copied").cast("int")))
        )
        skewed_matches = _search_skewed_passages(
            stage_table(skewed, "hot-passages"), search, windows, remaining_lengths
        )
        skewed_ranges = stage_table(
            _merge_spans(skewed_matches, F.lit(1)), "repeat-spans"
        ).select("key", "window", F.inline("spans"))
        matches = _search_shards(non_skewed, n_bytes, search, windows).union(
            skewed_ranges.withColumn("stop", F.col("stop") - 1)
        )
    else:
        matches = _search_shards(passages, n_bytes, search, windows)

    offset_ranges = occurrences.select("key", "passage", "offset").join(
        matches.withColumnRenamed("key", "passage"), "passage"
    )
    offset_ranges = offset_ranges.select(
        "key",
        "window",
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("first", "last")),
    )
    if not search.keep_first:
        return offset_ranges
    originals = occurrences.groupBy("passage").agg(first_occurrence.alias("original"))
    duplicates = join_aggregates(
        occurrences.drop("data"), originals, ["passage"]
    ).where(F.col("place") > F.col("original"))
    duplicates = duplicates.withColumn("window", F.explode(F.lit(windows))).where(
        "n_bytes >= window"
    )
    return offset_ranges.union(
        duplicates.selectExpr("key", "window", "offset", "offset + n_bytes - window")
    )


def _search_skewed_passages(
    passages: DataFrame,
    search: RepeatSearchConfig,
    windows: Sequence[int],
    anchor_lengths: list[int],
) -> DataFrame:
    """Search skewed passages with longer anchors, falling back to a separate search per window length.

    The fallback uses the whole window as its anchor. Each route then contains only substrings of one short text, so it
    has few distinct passages regardless of how often they occur.
    """
    if len(anchor_lengths) > 1:
        return _find_duplicate_offsets(passages, search, windows, anchor_lengths)

    def search_window(window: int) -> DataFrame:
        data = F.substring(
            "data", 1, F.length("data") - F.col("overhang") + (window - windows[0])
        )
        return _find_duplicate_offsets(
            passages.withColumns({"data": data, "overhang": F.lit(0)}),
            search,
            [window],
            [window],
        )

    return reduce(DataFrame.union, map(search_window, windows))


def _search_shards(
    passages: DataFrame,
    n_bytes: int,
    search: RepeatSearchConfig,
    windows: Sequence[int],
) -> DataFrame:
    """Repartition passages into shards by route, and run the suffix array search with one task per shard."""
    spark = passages.sparkSession
    min_partitions = min(
        get_shuffle_partitions(spark), math.ceil(n_bytes / _MIN_SHARD_BYTES)
    )
    shards = passages.repartition(
        max(min_partitions, math.ceil(n_bytes / search.shard_bytes), 1), "key.scope"
    )
    shards = (
        shards.sortWithinPartitions("place") if search.keep_first else shards
    ).drop("place")
    workspace = Workspace(
        search.spill_dir or get_local_path(qualified(spark, get_shared_folder(spark))),
        search.spill_bytes,
    )
    search_shard = partial(
        _search_shard,
        windows=windows,
        keep_first=search.keep_first,
        workspace=workspace,
    )
    return map_batches(
        shards, search_shard, f"key {_KEY_TYPE}, window int, first int, last int"
    )


def _merge_spans(offset_ranges: DataFrame, length: Column) -> DataFrame:
    """Extend each start offset to ``length`` bytes and merge into maximal ``spans``, per ``key`` and ``window``."""

    def merge_intervals(spans: Column) -> Column:
        # Intervals may be nested. Sorting starts and stops independently removes nesting and preserves coverage.
        sorted_spans = F.arrays_zip(
            *(F.sort_array(spans[bound]).alias(bound) for bound in ("start", "stop"))
        )
        return merge_runs(
            sorted_spans,
            lambda prev, curr: curr["start"] <= prev["stop"],
            lambda first, last: first.withField("stop", last["stop"]),
        )

    span = F.struct(
        F.col("first").alias("start"), (F.col("last") + length).alias("stop")
    )
    grouped = offset_ranges.groupBy("key", "window").agg(
        F.collect_set(span).alias("spans")
    )
    return grouped.withColumn("spans", merge_intervals(F.col("spans")))


def _build_candidate_passages(
    texts: DataFrame, windows: Sequence[int], k: int
) -> DataFrame:
    """Extract all windows with a non-unique anchor, merging adjacent windows on the same route into passages.

    The ``passage`` key uses the route as its scope. Identical passages have the same key.
    """
    window = windows[0]
    max_overhang = windows[-1] - windows[0]
    body_length = F.length("data") - F.col("overhang")
    bodies = texts.select("key", F.substring("data", 1, body_length).alias("data"))
    raw_segments = map_batches(
        bodies,
        partial(_split_into_segments, window=window, k=k),
        f"key {_KEY_TYPE}, anchor long, first int, last int, hits int",
    )
    segments = stage_table(raw_segments, "segments")
    anchors = segments.groupBy("anchor").agg(
        F.sum("hits").alias("n_hits"),
        F.min(F.xxhash64("key", F.shiftright("first", _CHUNK_BITS))).alias("stretch"),
    )
    shared_anchors = stage_table(anchors.where(F.col("n_hits") > 1), "shared-anchors")
    candidates = prefilter_by_key(segments, shared_anchors, "anchor").candidates.join(
        shared_anchors, "anchor"
    )
    route_by_anchor = (F.col("n_hits") > _SMALL_HIT_COUNT) & F.lit(k < window)
    route = F.when(route_by_anchor, F.col("anchor")).otherwise(F.col("stretch"))

    def can_merge(prev: Column, curr: Column) -> Column:
        return (
            ~curr["alone"]
            & (curr["route"] == prev["route"])
            & (curr["first"] == prev["last"] + 1)
        )

    def compute_overhang(segment: Column, index: Column) -> Column:
        """Extend up to the next gap, since a longer window is a duplicate only if all its shorter windows are."""
        last_offset = F.aggregate(
            F.slice("pieces", index + 2, max_overhang),
            segment["last"],
            lambda acc, next_segment: F.when(
                next_segment["first"] == acc + 1, next_segment["last"]
            ).otherwise(acc),
            lambda acc: F.when(
                acc + window == body_length, acc + F.col("overhang")
            ).otherwise(acc),
        )
        return F.least(last_offset - segment["last"], F.lit(max_overhang))

    def extract_passage(segment: Column, overhang: Column) -> Column:
        data = F.substring(
            "data",
            segment["first"] + 1,
            segment["last"] - segment["first"] + window + overhang,
        )
        fields = {
            "offset": segment["first"],
            "route": segment["route"],
            "data": data,
            "overhang": overhang,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    sorted_segments = F.sort_array(
        F.collect_set(
            F.struct(
                "first", "last", route.alias("route"), route_by_anchor.alias("alone")
            )
        )
    )
    merged_segments = merge_runs(
        sorted_segments,
        can_merge,
        lambda first, last: first.withField("last", last["last"]),
    )
    segments_by_key = stage_table(
        candidates.groupBy("key").agg(merged_segments.alias("pieces")), "wanted-pieces"
    )
    extracted = F.inline(
        F.zip_with("pieces", F.transform("pieces", compute_overhang), extract_passage)
    )
    extracted = (
        prefilter_by_key(texts, segments_by_key, "key")
        .candidates.join(segments_by_key, "key")
        .select("key", "place", extracted)
    )
    passage_key = F.struct(
        F.xxhash64("route").alias("scope"),
        F.xxhash64("data", "overhang").alias("content"),
    )
    sort_key = F.col("place").withField(
        "offset", F.col("place.offset") + F.col("offset")
    )
    return extracted.withColumns(
        {"place": sort_key, "passage": passage_key, "n_bytes": F.length("data")}
    ).drop("route")


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int, k: int
) -> Iterator[Columns]:
    for batch in batches:
        blocks = list(anchor_segments(*arrays.flatten_bytes(batch["data"]), window, k))
        if blocks:
            segments = {
                name: np.concatenate([block[name] for block in blocks])
                for name in blocks[0]
            }
            yield {**segments, "key": batch["key"].take(segments["text"])}


class _DuplicateWindowMarker:
    """Marks the start offsets of duplicate windows by streaming over the suffix array, where they are adjacent."""

    def __init__(
        self, window: int, keep_first: bool, is_start: np.ndarray, workspace: Workspace
    ) -> None:
        self.window = window
        self.marks = workspace.zeros(len(is_start), np.bool_)
        self._keep_first = keep_first
        self._is_start = is_start
        # Minimum start offset seen so far in the run carried over from the previous batch.
        self._open = np.zeros(0, np.int32)

    def add(self, suffixes: SuffixBlock) -> None:
        run_ids = np.cumsum(suffixes.common < self.window)
        start_mask = self._is_start[suffixes.position]
        starts = np.append(self._open, suffixes.position[start_mask])
        start_run_ids = np.append(0 * self._open, run_ids[start_mask])
        if len(starts):
            run_offsets = np.flatnonzero(arrays.run_starts(start_run_ids))
            run_sizes = np.diff(run_offsets, append=len(start_run_ids))
            min_starts = np.minimum.reduceat(starts, run_offsets)
            self.marks[
                starts[
                    (
                        starts != min_starts.repeat(run_sizes)
                        if self._keep_first
                        else (run_sizes > 1).repeat(run_sizes)
                    )
                ]
            ] = True
            self._open = min_starts[start_run_ids[run_offsets] == run_ids[-1]]


def _search_shard(
    batches: Iterator[pa.RecordBatch],
    windows: Sequence[int],
    keep_first: bool,
    workspace: Workspace,
) -> Iterator[Columns]:
    """Sort the suffixes of one shard's passages and yield the start offset ranges of duplicate windows."""
    passage_batches = []

    def encode_batches() -> Iterator[np.ndarray]:
        for batch in batches:
            data, offsets = arrays.flatten_bytes(batch["data"])
            # take() copies the metadata columns, so they don't keep the batch's data buffer in memory.
            metadata = batch.select(["key", "copied", "overhang"]).take(
                np.arange(len(batch))
            )
            passage_batches.append((metadata, offsets + np.arange(len(offsets))))
            yield np.insert(
                data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
            )
        yield np.array([_END], np.uint16)

    def build_start_mask(
        metadata: pa.RecordBatch, offsets: np.ndarray, window: int
    ) -> np.ndarray:
        sizes = np.diff(offsets)
        n_excluded = np.minimum(
            np.maximum(metadata["overhang"].to_numpy() + windows[0], window), sizes
        )
        return np.tile([True, False], len(sizes)).repeat(
            np.column_stack([sizes - n_excluded, n_excluded]).ravel()
        )

    text = workspace.gather(encode_batches())
    if len(text) == 1:
        return
    is_start = workspace.gather(
        chain(
            (
                build_start_mask(*passage_batch, windows[0])
                for passage_batch in passage_batches
            ),
            [np.zeros(1, np.bool_)],
        )
    )
    markers = [
        _DuplicateWindowMarker(window, keep_first, is_start, workspace)
        for window in windows
    ]
    for suffixes in sorted_suffixes(text, _FIRST_BYTE + 256, windows[-1], workspace):
        for marker in markers:
            marker.add(suffixes)

    for window, marks in ((marker.window, marker.marks) for marker in markers):
        for metadata, offsets in passage_batches:
            in_duplicate_passage = np.repeat(
                metadata["copied"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            duplicate_mask = (
                marks[: offsets[-1]] | in_duplicate_passage
            ) & build_start_mask(metadata, offsets, window)
            marks = marks[offsets[-1] :]
            first, stop = (
                np.flatnonzero(np.diff(duplicate_mask, prepend=False)).reshape(-1, 2).T
            )
            passage_indices = offsets.searchsorted(first, "right") - 1
            first = first - offsets[passage_indices]
            last = stop - 1 - offsets[passage_indices]
            matches = {
                "key": metadata["key"].take(passage_indices),
                "first": first,
                "last": last,
            }
            yield matches | {"window": np.full(len(first), window)}
