"""Train a hierarchical Pitman-Yor n-gram model (Teh, 2006) on every token of a corpus.

In Chinese restaurant process terms, each context is a restaurant and the words that follow it are its dishes. Each
table adds one customer to the same dish in the parent restaurant, whose context is one word shorter, so contexts share
statistics through their parents.

N-grams are sharded by their own hash to avoid skew from frequent words or contexts. A Gibbs sweep runs one step per
n-gram length. Each step resamples all n-grams of that length in parallel, conditioned on the others' previous table
counts, as in distributed samplers for topic models (Newman et al., 2009). It then sends table count *tallies* to the
shorter n-grams and new-table *weights* to the longer ones. Most n-grams are singletons (the ``lone`` message kinds),
which have only one possible seating, so they are tallied once and excluded from the sweeps.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.cluster import new_work_folder, task_count
from strikeline.llm import arrays
from strikeline.llm.ngrams import START, combine_keys, ngrams_up_to, token_blocks
from strikeline.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    pack_array_message,
    apply_per_shard,
    filter_by_kind,
    build_messages,
    shard_of,
    sum_by_kind,
)
from strikeline.llm.seating import sample_table_counts
from strikeline.llm.staging import write_and_reload
from strikeline.llm.tasks import Columns, map_batches
from strikeline.sources.files import HadoopFileSystem

_COUNT_DTYPE = np.dtype([("context", "<i8"), ("parent", "<i8"), ("count", "<i4")])
# Sent from longer n-grams to a shorter one: its customer count as a dish, and its customer and table totals as a context.
_TALLY_DTYPE = np.dtype(
    [("key", "<i8"), ("customers", "<i8"), ("seated", "<i8"), ("opened", "<i8")]
)
# Sent back in reply: its probability as a dish, and its new-table weight and total weight as a context.
_WEIGHTS_DTYPE = np.dtype(
    [("probability", "<f4"), ("opening", "<f4"), ("total", "<f4")]
)
_BYTES_PER_TOKEN = 6
_MIN_SHARD_TOKENS = 200_000


@dataclass(frozen=True)
class PitmanYorConfig:
    """Settings for a model of n-grams up to ``order`` that keeps ``n_samples`` samples after ``burn_in`` sweeps.

    Each task holds the n-grams of about ``task_tokens`` tokens, at 100 bytes each. Task size does not affect results.
    """

    order: int = 2
    discount: float = 0.8
    strength: float = 1.0
    burn_in: int = 2
    n_samples: int = 3
    seed: int = 0
    task_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "discount must lie between 0 and 1, and strength be positive"
            )
        if min(self.order, self.n_samples, self.task_tokens) < 1 or self.burn_in < 0:
            raise ValueError(
                "order, n_samples and task_tokens must be positive, and burn_in not negative"
            )

    def restaurant(
        self, n_customers: np.ndarray | int, n_tables: np.ndarray | int
    ) -> tuple:
        """Return the new-table weight and the total weight for a restaurant's customer and table counts."""
        return self.strength + self.discount * n_tables, self.strength + n_customers


class LanguageModel(NamedTuple):
    """A saved model. ``n_tokens`` and ``n_words`` count total and distinct training tokens, including end tokens.

    ``root`` holds the customer and table counts of the empty context for each sample.
    """

    folder: str
    settings: PitmanYorConfig
    n_shards: int
    n_tokens: int
    n_words: int
    root: list[list[int]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load the model that ``train_language_model`` saved to ``folder``."""
        metadata_json = HadoopFileSystem(spark).read_note(f"{folder}/model.json")
        if metadata_json is None:
            raise FileNotFoundError(f"{folder} holds no finished language model")
        metadata = json.loads(metadata_json)
        return cls(folder, PitmanYorConfig(**metadata.pop("settings")), **metadata)

    def shards(self, spark: SparkSession, length: int) -> DataFrame:
        """Read the ``lone`` (singleton), ``repeated`` and per-sample messages for one n-gram length."""
        shards_df = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{self.folder}/shards")
        return shards_df.where(F.col("kind").endswith(f"-{length}"))


def select_binary_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` cast to binary, treating null text as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"))


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    settings: PitmanYorConfig = PitmanYorConfig(),
) -> LanguageModel:
    """Train on every token and save the model to a new folder, by default under the shared work folder.

    No words or n-grams are pruned. A null or empty text counts as one end token, long texts are not truncated, and
    duplicate rows are counted each time. Empty input produces a model in which every word is out of vocabulary. The
    result does not depend on ids, other columns, row order or cluster size.
    """
    spark = docs.sparkSession
    texts_df = select_binary_text(docs)
    order = settings.order
    folder = folder or new_work_folder(spark, "language-model")
    fs = HadoopFileSystem(spark)
    estimated_tokens = math.ceil(
        texts_df.agg(F.sum(F.length("text") / _BYTES_PER_TOKEN + 1)).first()[0] or 0
    )
    n_shards = task_count(
        spark, estimated_tokens, _MIN_SHARD_TOKENS, settings.task_tokens
    )
    lengths = range(1, order + 1)

    with fs.draft_folder(new_work_folder(spark, "seatings")) as staging_dir:
        counts_df = map_batches(
            texts_df,
            partial(_count_ngrams, settings=settings, n_shards=n_shards),
            MESSAGE_SCHEMA,
        )
        merged_df = write_and_reload(
            apply_per_shard(
                [counts_df], n_shards, partial(_merge_counts, settings, n_shards)
            ),
            f"{staging_dir}/menus",
            "kind",
        )
        totals = sum_by_kind(merged_df)
        # Tables at one length are the customers of the next shorter length; tokens are the customers of the longest.
        n_tables = {n: totals[f"lone-{n}"] + totals[f"tables-{n}"] for n in lengths} | {
            order + 1: totals["tokens"]
        }
        latest_dfs, first_dfs, sample_dfs, root_counts = (
            dict.fromkeys(range(order + 2), merged_df),
            {},
            [],
            [],
        )

        for step_index, (length, sample) in enumerate(_sampler_schedule(settings)):
            input_dfs = [
                filter_by_kind(merged_df, f"repeated-{length}", f"links-{length}"),
                filter_by_kind(
                    first_dfs.get(length, merged_df),
                    f"lone-tallies-{length}",
                    f"lone-sums-{length}",
                ),
                filter_by_kind(latest_dfs[length + 1], f"tallies-{length}"),
                filter_by_kind(latest_dfs[length - 1], f"weights-{length}"),
            ]
            root_weights = (
                1 / (totals["words"] + 1),
                *settings.restaurant(n_tables[2], n_tables[1]),
            )
            resample = partial(
                _resample_seating,
                _SamplerStep(step_index, length, sample, root_weights),
                settings,
                n_shards,
            )
            latest_dfs[length] = write_and_reload(
                apply_per_shard(input_dfs, n_shards, resample),
                f"{staging_dir}/visit-{step_index}",
                "kind",
            )
            first_dfs.setdefault(length, latest_dfs[length])
            n_tables[length] = (
                totals[f"lone-{length}"]
                + sum_by_kind(filter_by_kind(latest_dfs[length], "tables"))["tables"]
            )
            if sample is not None:
                sample_dfs.append(
                    filter_by_kind(latest_dfs[length], f"sample-{sample}-{length}")
                )
                root_counts += [[n_tables[2], n_tables[1]]] if length == 1 else []

        ngrams_df = filter_by_kind(
            merged_df,
            *(
                f"{kind}-{length}"
                for kind in ("lone", "repeated")
                for length in lengths
            ),
        )
        write_and_reload(
            reduce(DataFrame.unionByName, sample_dfs, ngrams_df),
            f"{folder}/shards",
            "kind",
        )

    metadata = {
        "n_shards": n_shards,
        "n_tokens": totals["tokens"],
        "n_words": totals["words"],
        "root": root_counts,
    }
    fs.write_note(
        f"{folder}/model.json", json.dumps({"settings": asdict(settings), **metadata})
    )
    return LanguageModel(folder, settings, **metadata)


class _SamplerStep(NamedTuple):
    """One Gibbs step: the n-gram length it resamples, the sample it belongs to, and the root context's weights."""

    number: int
    length: int
    sample: int | None
    root_weights: tuple[float, float, float]


def _sampler_schedule(settings: PitmanYorConfig) -> Iterator[tuple[int, int | None]]:
    """Yield the n-gram length and sample index of each step, with None for steps that are not saved.

    An initial pass propagates weights up from the unigrams. Sweeps then run from the longest n-grams to the shortest,
    so that each ends in a consistent seating.
    """
    yield from ((length, None) for length in range(1, settings.order))
    for sweep in range(-settings.burn_in, settings.n_samples):
        yield from (
            (length, sweep if sweep >= 0 else None)
            for length in range(settings.order, 0, -1)
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], settings: PitmanYorConfig, n_shards: int
) -> Iterator[Columns]:
    for _, tokens in token_blocks(batches, settings.task_tokens):
        word_keys, _, word_ids = arrays.distinct(tokens)
        lower_order_keys = None
        for length, ngrams in enumerate(
            ngrams_up_to(settings.order, word_keys, word_ids), 1
        ):
            records = np.zeros(len(ngrams.keys), _COUNT_DTYPE)
            records["count"] = np.bincount(
                ngrams.at[word_ids != START], minlength=len(records)
            )
            if lower_order_keys is None:
                records["parent"] = ngrams.keys
            else:
                records["context"], records["parent"] = (
                    lower_order_keys[ngrams.context],
                    lower_order_keys[ngrams.parent],
                )
            # Sort by context within each message, because runs of equal contexts compress very well.
            shards = shard_of(ngrams.keys, n_shards)
            sort_order = np.argsort(shards << 32 | ngrams.context)
            yield build_messages(
                f"counts-{length}", 0, shards, records.take(sort_order)
            )
            lower_order_keys = ngrams.keys


def _merge_counts(
    settings: PitmanYorConfig, n_shards: int, inbox: Inbox
) -> Iterator[Columns]:
    """Aggregate a shard's counts, split off the singleton n-grams, and emit tallies for the initial seating."""
    shard = inbox.shard
    for length in range(1, settings.order + 1):
        records, _ = inbox.records(f"counts-{length}", _COUNT_DTYPE)
        record_keys = (
            combine_keys(records["context"], records["parent"])
            if length > 1
            else records["parent"]
        )
        keys, unique_index, inverse_index = arrays.distinct(record_keys)
        counts = _sums(inverse_index, records["count"], len(keys))
        # Initialize table counts with a power-law approximation from the customer counts (Huang and Renals, 2010).
        is_singleton, tables = counts == 1, (counts**settings.discount).astype(np.int64)
        yield pack_array_message(f"tables-{length}", shard, tables[~is_singleton].sum())
        yield pack_array_message(
            f"lone-{length}", shard, is_singleton.sum(), keys=keys[is_singleton]
        )
        yield pack_array_message(
            f"repeated-{length}",
            shard,
            keys=keys[~is_singleton],
            counts=counts[~is_singleton],
        )
        if length == 1:
            yield from (
                pack_array_message("tokens", shard, counts.sum()),
                pack_array_message("words", shard, np.count_nonzero(counts)),
            )
            continue
        singleton_links, links = (
            _build_backoff_links(records[unique_index[mask]])
            for mask in (is_singleton, ~is_singleton)
        )
        yield pack_array_message(f"links-{length}", shard, **links)
        yield _build_tally_messages(
            f"lone-tallies-{length - 1}",
            shard,
            n_shards,
            singleton_links,
            counts[is_singleton],
            tables[is_singleton],
        )
        yield _build_tally_messages(
            f"tallies-{length - 1}",
            shard,
            n_shards,
            links,
            counts[~is_singleton],
            tables[~is_singleton],
        )


def _resample_seating(
    visit: _SamplerStep, settings: PitmanYorConfig, n_shards: int, inbox: Inbox
) -> Iterator[Columns]:
    """Resample table counts for a shard's repeated n-grams of one length, and send updates to the adjacent lengths."""
    shard, length = inbox.shard, visit.length
    repeated = inbox.arrays(f"repeated-{length}")
    links = inbox.arrays(f"links-{length}")
    keys = repeated["keys"]
    seating = {"customers": repeated["counts"]}
    if length < settings.order:
        if visit.number < settings.order - 1:
            singleton_sums = _sum_tallies(
                keys, inbox.records(f"lone-tallies-{length}", _TALLY_DTYPE)[0]
            )
            yield pack_array_message(f"lone-sums-{length}", shard, **singleton_sums)
        else:
            singleton_sums = inbox.arrays(f"lone-sums-{length}")
        tallies, senders = inbox.records(f"tallies-{length}", _TALLY_DTYPE)
        seating = {
            name: singleton_sums[name] + sums
            for name, sums in _sum_tallies(keys, tallies).items()
        }

    parent_prob, backoff_weight, total_weight = visit.root_weights
    if length > 1:
        weights, _ = inbox.records(f"weights-{length}", _WEIGHTS_DTYPE)
        parent_prob = weights["probability"][links["parent"]].astype(np.float64)
        backoff_weight = weights["opening"][links["context"]]
        total_weight = weights["total"][links["context"]]
    customers = seating["customers"]
    new_table_weight = np.broadcast_to(backoff_weight * parent_prob, len(keys))
    [salt] = np.random.SeedSequence([settings.seed, visit.number]).generate_state(
        1, np.uint64
    )
    tables = sample_table_counts(
        customers,
        new_table_weight,
        settings.discount,
        arrays.mix64(keys.view(np.uint64) ^ salt),
    )

    yield pack_array_message("tables", shard, tables.sum())
    if visit.sample is not None:
        yield pack_array_message(
            f"sample-{visit.sample}-{length}", shard, tables=tables, **seating
        )
    if length > 1:
        yield _build_tally_messages(
            f"tallies-{length - 1}", shard, n_shards, links, customers, tables
        )
    if length < settings.order:
        weights = np.zeros(len(keys), _WEIGHTS_DTYPE)
        weights["probability"] = (
            customers - settings.discount * tables + new_table_weight
        ) / total_weight
        weights["opening"], weights["total"] = settings.restaurant(
            seating["seated"], seating["opened"]
        )
        yield build_messages(
            f"weights-{length + 1}",
            shard,
            senders,
            weights[keys.searchsorted(tallies["key"])],
        )


def _build_backoff_links(records: np.ndarray) -> dict[str, np.ndarray]:
    """Return the lower-order ``keys`` that the records reference, and each record's context and parent index into them."""
    keys, _, inverse_index = arrays.distinct(
        np.concatenate([records["context"], records["parent"]])
    )
    return {
        "keys": keys,
        "context": inverse_index[: len(records)],
        "parent": inverse_index[len(records) :],
    }


def _build_tally_messages(
    kind: str,
    sender: int,
    n_shards: int,
    links: Mapping[str, np.ndarray],
    customers: np.ndarray,
    tables: np.ndarray,
) -> Columns:
    tallies = np.zeros(len(links["keys"]), _TALLY_DTYPE)
    tallies["key"], tallies["customers"] = links["keys"], _sums(
        links["parent"], tables, len(tallies)
    )
    tallies["seated"], tallies["opened"] = (
        _sums(links["context"], n, len(tallies)) for n in (customers, tables)
    )
    return build_messages(kind, sender, shard_of(links["keys"], n_shards), tallies)


def _sum_tallies(keys: np.ndarray, tallies: np.ndarray) -> dict[str, np.ndarray]:
    """Sum the tallies for each of the sorted ``keys``. Other keys are singletons, whose tallies are redundant."""
    index = arrays.find_in_sorted(keys, tallies["key"])
    return {
        name: _sums(index, tallies[name], len(keys) + 1)[:-1]
        for name in _TALLY_DTYPE.names[1:]
    }


def _sums(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(index, values, size).astype(np.int64)
