"""Deterministic, size-bounded sampling of classifier training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_OVERSAMPLING = 4


def sample_texts(
    labelled_df: DataFrame, samples_per_label: int, max_labels: int
) -> DataFrame:
    """Return the ``samples_per_label`` distinct ``text`` values with the lowest hashes for each non-null ``label``.

    Rows are prefiltered by a hash threshold, so only a small multiple of the sample size is shuffled. Raises
    ``ValueError`` if there are more than ``max_labels`` labels, since the two limits together bound the sample size.
    """
    text_hash = F.xxhash64("text")
    label_counts = (
        labelled_df.groupBy("label")
        .agg(F.approx_count_distinct(text_hash))
        .take(max_labels + 1)
    )
    if len(label_counts) > max_labels:
        raise ValueError(f"more than {max_labels} distinct labels")
    if not label_counts:
        return labelled_df.select("label", "text")
    oversampled_size = _OVERSAMPLING * max(samples_per_label, 10)
    fractions = F.create_map(
        *(
            F.lit(value)
            for label, n in label_counts
            for value in (label, oversampled_size / max(n, 1))
        )
    )
    scaled_hash = F.shiftrightunsigned(text_hash, 11) / float(1 << 53)
    candidates = (
        labelled_df.where(scaled_hash < fractions[F.col("label")])
        .select("label", "text")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy(scaled_hash, "text"))
    return (
        candidates.withColumn("rank", rank)
        .where(F.col("rank") <= samples_per_label)
        .drop("rank")
    )
