"""Parallel earliest-deadline-first scheduling of unit-time jobs (Dekel and Sahni, 1983).

The timeline is recursively halved into spans. A bottom-up pass records, for each span containing a job's release time,
whether the job would be scheduled in that span if there were no backlog of earlier jobs. A job that does not fit
without a backlog cannot fit with one. A top-down pass therefore fills the first half of each span with the
earliest-deadline jobs among the backlog and those that fit, and assigns the rest to the second half. The result is
identical to scheduling the slots sequentially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikeline.cluster import max_group_rows
from strikeline.llm.staging import stage_table


def earliest_deadline_first(jobs: DataFrame, n_slots: int) -> DataFrame:
    """Add ``phase``, the slot assigned to each job, at or after its ``release`` and before its ``deadline``.

    All deadlines must be feasible within ``n_slots``. Deadline ties are broken by ascending ``stream``.
    """
    n_levels = max(n_slots - 1, 0).bit_length()
    # Spans up to this level fit in one ``stretch``, which a single task processes, so these levels share a shuffle.
    n_local_levels = min(n_levels, max_group_rows(jobs.sparkSession).bit_length() - 1)
    release = F.col("release")
    phase = F.col("phase")
    served = F.col("served")

    def is_bit_set(col_name: str, level: int) -> Column:
        return F.getbit(col_name, F.lit(level)) == 1

    def repartition_by_slot_range(df: DataFrame, slot: Column) -> DataFrame:
        return df.withColumn("stretch", F.shiftright(slot, n_local_levels)).repartition(
            "stretch"
        )

    jobs = repartition_by_slot_range(
        jobs.withColumn("fits", F.lit(0).cast("long")), release
    )
    for level in range(n_levels):
        schedule = (
            _schedule_within_span if level <= n_local_levels else _schedule_across_spans
        )
        fits_child_span = is_bit_set("fits", level - 1) if level else F.lit(False)
        # Candidates for the second half are the first half's overflow and the jobs that fit the second half alone.
        waiting = (
            fits_child_span == is_bit_set("release", level - 1)
            if level
            else F.lit(True)
        )
        end = F.shiftleft(F.shiftright(release, level) + 1, level)
        jobs = schedule(
            jobs.withColumns({"waiting": waiting, "end": end}), 1 << max(level - 1, 0)
        )
        fits_span = F.when(F.col("waiting"), served).otherwise(fits_child_span)
        jobs = jobs.withColumn(
            "fits", F.col("fits") + F.shiftleft(fits_span.cast("long"), level)
        )

    jobs = stage_table(jobs.withColumn("phase", F.lit(0).cast("long")), "deadline-jobs")
    for level in reversed(range(n_levels)):
        if level == n_local_levels - 1:
            jobs = repartition_by_slot_range(jobs, phase)
        schedule = (
            _schedule_within_span if level < n_local_levels else _schedule_across_spans
        )
        end = phase + (1 << level)
        waiting = (release < phase) | ((release < end) & is_bit_set("fits", level))
        jobs = schedule(jobs.withColumns({"waiting": waiting, "end": end}), 1 << level)
        jobs = jobs.withColumn("phase", F.when(served, phase).otherwise(F.col("end")))
    return jobs.drop("stretch", "fits", "waiting", "end", "served")


def _schedule_within_span(jobs: DataFrame, n_slots: int) -> DataFrame:
    """For each ``end``, mark the ``n_slots`` ``waiting`` jobs with the earliest deadlines as ``served``."""
    window = Window.partitionBy("stretch", "end", "waiting").orderBy(
        "deadline", "stream"
    )
    return jobs.withColumn(
        "served", F.col("waiting") & (F.row_number().over(window) <= n_slots)
    )


def _schedule_across_spans(jobs: DataFrame, n_slots: int) -> DataFrame:
    """Mark jobs as ``served`` like ``_schedule_within_span``, for spans too large for a single task.

    Jobs due by ``end`` are aggregated into a count, which leaves one job per stream to rank.
    """
    jobs = stage_table(jobs, "deadline-jobs")
    sort_key = F.struct("deadline", "stream")
    deferrable_key = F.when(F.col("deadline") > F.col("end"), sort_key).alias("urgency")
    job_counts = jobs.where("waiting").groupBy("end", deferrable_key).count()
    ranked = job_counts.withColumn(
        "place", F.sum("count").over(Window.partitionBy("end").orderBy("urgency"))
    )
    cutoffs = (
        ranked.where(F.col("place") > n_slots)
        .groupBy("end")
        .agg(F.min("urgency").alias("first_left"))
    )
    served = F.col("waiting") & F.coalesce(sort_key < F.col("first_left"), F.lit(True))
    return (
        jobs.join(stage_table(cutoffs, "left-over"), "end", "left")
        .withColumn("served", served)
        .drop("first_left")
    )
