"""Mix sources to target weights with proportionate-fair scheduling (Baruah et al., 1996), in pure Spark SQL.

Block ``j`` (zero-based) of a source with weight ``w`` is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. No deadline is ever
missed, so after any ``t`` slots each source's block count differs from ``w * t`` by less than one.

Weights are expressed as integer tickets per period, so the schedule repeats exactly. Only one period is computed,
distributed across all tasks, and each block's slot is derived from it arithmetically. If the period is longer than
the corpus, only a prefix is computed. The number of sources is unbounded.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from strikeline.cluster import broadcast_if_small, max_group_rows
from strikeline.llm.deadlines import earliest_deadline_first
from strikeline.llm.expressions import div
from strikeline.llm.sieve import prefilter_by_key
from strikeline.llm.staging import get_shuffle_partitions, stage_table

Weights = Mapping[str | None, float] | DataFrame

# Periods up to this length are always computed in full and broadcast.
_SHORT_PERIOD = 10_000
# At this period length, tickets are as precise as the floating-point weights themselves.
_MAX_PERIOD = 2**53
# Caps N when handling skew: a hash tie with more than 1/N of all rows is split into at most N parts.
_MAX_TIES = 500
_TURNS_PER_ROW = 10_000
# A listed source's stream key is its prefixed name, so the catch-all stream cannot collide with it and sorts last.
_LISTED, _OTHERS = "0", "1"
_RANGE_KEYS = ("stream", "hash_range")
_SHUFFLE_BY = ("doc_id", "text")


def tempered_weights(
    docs: DataFrame, temperature: float = 2.0, epochs: int = 1
) -> DataFrame:
    """Compute a temperature-scaled ``weight`` per ``source`` that downsamples large sources.

    Each source gets a share of the corpus proportional to ``size ** (1 / temperature)``, capped at what it can supply
    in ``epochs`` passes. Its weight is that share as a row count, at least one. Null is treated as its own source.
    """
    sizes = stage_table(
        docs.groupBy(F.col("source").cast("string").alias("source")).count(),
        "source-sizes",
    )
    total_rows, max_size = (
        n_rows or 1 for n_rows in sizes.agg(F.sum("count"), F.max("count")).first()
    )
    tempered = (F.col("count") / max_size) ** (1 / temperature)
    # Sum as decimals so the result does not depend on summation order.
    scale = float(sizes.agg(F.sum(tempered.cast("decimal(28, 20)"))).first()[0] or 1)
    target_rows = F.greatest(
        F.round(tempered * total_rows / scale).cast("long"), F.lit(1)
    )
    return sizes.select(
        "source", F.least(target_rows, F.col("count") * epochs).alias("weight")
    )


def schedule_mix(
    docs: DataFrame,
    weights: Weights,
    block_docs: int = 1,
    epochs: int = 1,
    shuffle_by: Sequence[str] = _SHUFFLE_BY,
    seed: int = 0,
) -> DataFrame:
    """Assign every row a position in a mix that interleaves each ``source`` in proportion to ``weights``.

    Each source's rows are shuffled by a seeded hash of ``shuffle_by``, repeated ``epochs`` times and split into blocks
    of ``block_docs``. Each row is returned once per epoch, with:

    - ``mix_epoch``, and ``mix_weight``, its source's normalized weight;
    - ``mix_block``, and that block's ``mix_release``, ``mix_deadline`` and ``mix_slot``;
    - ``mix_position``, the sort key of the mix;
    - ``in_mix``, true until the first slot whose source is exhausted. Later rows are surplus, and those scheduled
      beyond the slots that the whole corpus could fill may have a null slot and position.

    ``weights`` is a mapping, or a DataFrame of ``source`` and an integer ``weight`` (the source's slots per period).
    The weight for the key None is shared by null and unlisted sources. Rows without a positive weight are returned
    once, with null schedule positions and ``in_mix`` false. Sources without rows are ignored, and the others keep their
    proportions. Deadline ties go to the source that sorts first. Rows with equal hashes, such as duplicates, get
    consecutive ranks. Text is only hashed, so any value is accepted. Output columns replace inputs of the same name.

    Ranks are computed from counts per hash range and a window within each range, so a large source is distributed
    across all tasks. Groups of equal hashes that are too large for one task are split as well.
    """
    _, scheduled, mix_columns = _build_schedule(
        docs, weights, block_docs, epochs, shuffle_by, seed
    )
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in mix_columns
    ]
    return scheduled.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in mix_columns.items()),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_docs: int = 1,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``schedule_mix`` includes in the mix, in mix order and with their original columns.

    The schedule is computed from hashes only. Full rows are shuffled twice: once to match them to their positions by
    index within a hash range, and once to sort them. Ranges with no selected rows are filtered out beforehand.
    """
    rows, scheduled, mix_columns = _build_schedule(
        docs, weights, block_docs, epochs, _SHUFFLE_BY, seed
    )
    assignments = scheduled.where(mix_columns["in_mix"]).select(
        *_RANGE_KEYS, "in_range", mix_columns["mix_position"].alias("position")
    )
    assignments = stage_table(assignments, "mix-seats")
    combined = prefilter_by_key(
        rows, assignments.select(*_RANGE_KEYS).distinct(), *_RANGE_KEYS
    ).candidates.unionByName(assignments, allowMissingColumns=True)
    positions = F.collect_list("position").over(
        Window.partitionBy(*_RANGE_KEYS, "in_range")
    )
    matched = combined.withColumn(
        "in_range", F.coalesce("in_range", _row_index_in_range())
    ).withColumn("positions", positions)
    positioned = matched.where(F.col("draw").isNotNull()).select(
        "row", F.explode("positions").alias("position")
    )
    return positioned.orderBy("position").select("row.*")


class _Schedule(NamedTuple):
    """Hashed input ``rows``, the same rows ``scheduled`` per epoch, and the output column expressions (``places``)."""

    rows: DataFrame
    scheduled: DataFrame
    places: dict[str, Column]


def _build_schedule(
    docs: DataFrame,
    weights: Weights,
    block_docs: int,
    epochs: int,
    shuffle_by: Sequence[str],
    seed: int,
) -> _Schedule:
    if block_docs < 1 or epochs < 1:
        raise ValueError("block_docs and epochs must be positive")
    spark = docs.sparkSession
    stream_weights = _weights_to_df(spark, weights)
    n_weights = stream_weights.count()
    range_bits = (8 * get_shuffle_partitions(spark)).bit_length() - 1
    shuffle_hash = F.xxhash64(F.lit(seed), *shuffle_by)
    rows = (
        docs.select(
            F.struct("*").alias("row"),
            _stream().alias("own"),
            shuffle_hash.alias("draw"),
        )
        .join(
            broadcast_if_small(stream_weights, n_weights),
            F.col("own") == F.col("stream"),
            "left",
        )
        .select("row", F.coalesce("stream", F.lit(_OTHERS)).alias("stream"), "draw")
        .withColumn("hash_range", F.shiftright("draw", 64 - range_bits))
    )
    counts = stage_table(rows.groupBy("stream", "hash_range").count(), "mix-counts")
    n_rows, max_range_rows = (
        count or 0 for count in counts.agg(F.sum("count"), F.max("count")).first()
    )
    n_salts = min(get_shuffle_partitions(spark), _MAX_TIES)
    skew_threshold = max(max_group_rows(spark), n_rows // n_salts)
    if max_range_rows > skew_threshold:
        rows = _split_large_ties(rows, skew_threshold, n_salts)
        counts = stage_table(rows.groupBy("stream", "hash_range").count(), "mix-counts")

    sizes = counts.groupBy("stream").agg(F.sum("count").alias("size"))
    weighted = sizes.join(stream_weights.where(F.col("weight") > 0), "stream")
    if isinstance(weights, DataFrame):
        streams = stage_table(
            weighted.withColumnRenamed("weight", "tickets"), "mix-streams"
        )
    else:
        weights_table = weighted.toArrow()
        tickets = weights_to_tickets(weights_table["weight"].to_pylist())
        streams = spark.createDataFrame(
            weights_table.append_column("tickets", pa.array(tickets, pa.int64()))
        ).drop("weight")
    length = streams.agg(F.sum("tickets")).first()[0] or 0
    stream_tickets = F.col("tickets")
    size = F.col("size")
    period = stage_table(
        schedule_period(streams, length, max(_SHORT_PERIOD, n_rows * epochs + 1)),
        "mix-period",
    )

    def with_slot(blocks: DataFrame) -> DataFrame:
        turns = blocks.withColumn("turn", F.col("block") % stream_tickets)
        # Broadcast short periods: only there do enough rows share a turn to skew a shuffle join.
        joined = turns.join(
            F.broadcast(period) if length <= _SHORT_PERIOD else period,
            ["stream", "turn"],
            "left",
        )
        period_start = F.try_multiply(
            div(F.col("block"), stream_tickets), F.lit(length)
        )
        return joined.withColumn("slot", F.try_add(period_start, "phase"))

    first_missing_blocks = streams.withColumn(
        "block", div(size * epochs + block_docs - 1, block_docs)
    )
    cutoff_slot = with_slot(first_missing_blocks).agg(F.min("slot")).first()[0] or 0

    rank_offset = F.sum("count").over(
        Window.partitionBy("stream").orderBy("hash_range")
    ) - F.col("count")
    first_ranks = counts.select(
        "stream", "hash_range", rank_offset.alias("first_rank")
    ).join(streams, "stream", "left")
    ranked = (
        rows.withColumn("in_range", _row_index_in_range())
        .join(broadcast_if_small(first_ranks, counts.count()), ["stream", "hash_range"])
        .withColumn(
            "epoch",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(stream_tickets.isNull(), 0).otherwise(epochs - 1)
                )
            ),
        )
        .withColumn(
            "rank", F.col("epoch") * size + F.col("first_rank") + F.col("in_range")
        )
    )
    block, slot = F.col("block"), F.col("slot")
    mix_columns = {
        "mix_epoch": F.col("epoch"),
        "mix_weight": F.coalesce(stream_tickets / max(length, 1), F.lit(0.0)),
        "mix_block": F.when(stream_tickets.isNotNull(), block),
        "mix_release": _release_slot(block, stream_tickets, length),
        "mix_deadline": _deadline_slot(block, stream_tickets, length),
        "mix_slot": slot,
        "mix_position": slot * block_docs + F.col("rank") % block_docs,
        "in_mix": F.coalesce(slot < cutoff_slot, F.lit(False)),
    }
    return _Schedule(
        rows,
        with_slot(ranked.withColumn("block", div(F.col("rank"), block_docs))),
        mix_columns,
    )


def _row_index_in_range() -> Column:
    return (
        F.row_number().over(
            Window.partitionBy(*_RANGE_KEYS).orderBy(F.asc_nulls_last("draw"))
        )
        - 1
    )


def weights_to_tickets(weights: Sequence[float]) -> list[int]:
    """Convert ``weights`` to the smallest integers in the same ratio, reading each float as a simple fraction.

    If none exist below 2 ** 53, the ratio is rounded to that precision. A positive weight gets at least one ticket.
    """
    approximations = [Fraction(weight).limit_denominator(10**9) for weight in weights]
    exact = [
        fraction if float(fraction) == weight else Fraction(weight)
        for fraction, weight in zip(approximations, weights)
    ]
    max_weight = max(exact, default=0) or 1
    denominator = 1
    for fraction in exact:
        denominator = min(
            math.lcm(denominator, (fraction / max_weight).denominator), _MAX_PERIOD
        )
    scale = min(
        denominator,
        int(_MAX_PERIOD / max(math.fsum(weight / max_weight for weight in weights), 1)),
    )
    return [
        max(1, round(fraction / max_weight * scale)) if fraction else 0
        for fraction in exact
    ]


def schedule_period(streams: DataFrame, length: int, n_slots: int) -> DataFrame:
    """Schedule the first ``n_slots`` of a period of ``length`` slots, in which each stream gets ``tickets`` turns.

    Return the ``phase`` (slot within the period) of each ``stream`` and ``turn``.
    """
    tickets = F.col("tickets")
    first_turn = F.col("first")
    turn = F.col("turn")
    # Turns released later cannot affect these slots. Of the rest, at most one per stream is scheduled after them.
    n_slots = min(n_slots, length)
    n_turns = div(
        tickets.cast("decimal(19, 0)") * n_slots + (length - 1), max(length, 1)
    )
    chunks = streams.withColumn(
        "first", F.explode(F.sequence(F.lit(0), n_turns - 1, F.lit(_TURNS_PER_ROW)))
    )
    chunks = chunks.repartition(
        get_shuffle_partitions(streams.sparkSession), "stream", "first"
    )
    turns = chunks.withColumn(
        "turn",
        F.explode(
            F.sequence(first_turn, F.least(first_turn + _TURNS_PER_ROW, n_turns) - 1)
        ),
    )
    release = _release_slot(turn, tickets, length)
    deadline = _deadline_slot(turn, tickets, length)
    jobs = turns.select(
        "stream", "turn", release.alias("release"), deadline.alias("deadline")
    )
    scheduled = earliest_deadline_first(
        jobs, length if n_slots == length else n_slots + streams.count()
    )
    return scheduled.where(F.col("phase") < n_slots).select("stream", "turn", "phase")


def _split_large_ties(rows: DataFrame, skew_threshold: int, n_salts: int) -> DataFrame:
    """Salt ``hash_range`` so each hash with over ``skew_threshold`` rows gets its own ranges, preserving hash order.

    Tied rows are indistinguishable and the salt is non-deterministic, so the result is materialized.
    """
    tie_key = F.struct("stream", "draw")
    skewed_groups = (
        rows.groupBy("stream", "draw")
        .count()
        .where(F.col("count") > skew_threshold)
        .collect()
    )
    hot_keys = F.array(
        *(
            F.struct(F.lit(row.stream), F.lit(row.draw).cast("long"))
            for row in skewed_groups
        )
    )
    hot_keys = hot_keys.cast("array<struct<stream: string, draw: long>>")
    n_preceding = F.size(F.filter(hot_keys, lambda hot_key: hot_key < tie_key))
    salt = F.when(
        F.array_contains(hot_keys, tie_key), F.monotonically_increasing_id() % n_salts
    ).otherwise(-1)
    salted_range = F.struct(
        "hash_range", n_preceding.alias("n_passed"), salt.alias("part")
    )
    return stage_table(rows.withColumn("hash_range", salted_range), "mix-rows")


def _weights_to_df(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate ``weights`` and return them as a DataFrame of ``stream`` and ``weight``."""
    if isinstance(weights, DataFrame):
        if (
            not isinstance(weights.schema["weight"].dataType, IntegralType)
            or not weights.where("weight < 0").isEmpty()
        ):
            raise ValueError("weights in a table must be whole and not negative")
        return weights.groupBy(_stream().alias("stream")).agg(
            F.sum("weight").alias("weight")
        )
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    columns = {
        "source": list(weights),
        "weight": [float(weight) for weight in weights.values()],
    }
    table = pa.table(
        columns, pa.schema({"source": pa.string(), "weight": pa.float64()})
    )
    return spark.createDataFrame(table).select(_stream().alias("stream"), "weight")


def _stream() -> Column:
    """Return the stream key for a row's source, assuming the source is listed. Never null."""
    return F.coalesce(
        F.concat(F.lit(_LISTED), F.col("source").cast("string")), F.lit(_OTHERS)
    )


def _release_slot(block: Column, tickets: Column, period: int) -> Column:
    return _time_to_slot(block.cast("decimal(19, 0)") * period, tickets)


def _deadline_slot(block: Column, tickets: Column, period: int) -> Column:
    return _time_to_slot(
        (block + 1).cast("decimal(19, 0)") * period + tickets - 1, tickets
    )


def _time_to_slot(time: Column, tickets: Column) -> Column:
    """Return ``time // tickets``, or null if it risks a 64-bit overflow.

    Only surplus rows of a source with near-zero weight can reach that limit.
    """
    return F.when(time.cast("double") / tickets < 2.0**62, div(time, tickets))
