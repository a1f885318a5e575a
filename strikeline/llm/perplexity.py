"""Score texts with a stored Pitman-Yor model of any size, without broadcasting the model or a vocabulary.

Each block of texts looks up its distinct n-grams in the model's shards, so a common word costs one request per block.
Responses arrive in request order and are used to compute every token's probability under each posterior sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikeline.llm import arrays
from strikeline.llm.ngrams import START, ngrams_up_to, token_blocks
from strikeline.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    pack_array_message,
    apply_per_shard,
    build_messages,
    shard_of,
)
from strikeline.llm.pitman_yor import LanguageModel, PitmanYorConfig, select_binary_text
from strikeline.llm.staging import stage_table
from strikeline.llm.tasks import Columns, map_batches

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
# Larger than the block count of any partition, and prime so that blocks are distributed evenly.
_BLOCKS_PER_PARTITION = 1_000_003


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and the language model scores of its text:

    - ``n_tokens``: the token count, including the end token; ``n_known``: how many of those occur in the training data;
    - ``score``: the sum of the tokens' log10 predictive probabilities, each averaged over the posterior samples;
    - ``perplexity``: ``10 ** (-score / n_tokens)``;
    - ``base_score``: the same sum under a unigram baseline with add-0.5 smoothing.

    Out-of-vocabulary words share one extra vocabulary entry. A null or empty text is one end token, and long texts are
    not truncated. Identical texts score the same, duplicate rows are kept, and ids may be null. Other columns are ignored.
    """
    spark = docs.sparkSession
    settings = model.settings
    n_shards = model.n_shards
    blocks = stage_table(
        map_batches(
            select_binary_text(docs),
            partial(_build_blocks, settings=settings),
            MESSAGE_SCHEMA,
        ),
        "token-blocks",
    )
    n_blocks, n_tokens = (
        total or 1 for total in blocks.agg(F.count("*"), F.sum("number")).first()
    )

    # Replicate the shards and salt the requests, so a corpus far larger than the training data doesn't overload them.
    n_replicas = math.ceil(n_tokens / (2 * n_shards * settings.task_tokens))
    salted_shard = F.col("shard") + n_shards * F.col("copy")
    responses = []
    for length in range(settings.order, 0, -1):
        shards = model.shards(spark, length).withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        requests = map_batches(
            blocks,
            partial(_request_weights, length=length, n_shards=n_shards),
            MESSAGE_SCHEMA,
        )
        requests = requests.withColumn(
            "copy", F.pmod(F.xxhash64("sender"), F.lit(n_replicas))
        )
        salted_dfs = [
            df.withColumn("shard", salted_shard).drop("copy")
            for df in (shards, requests)
        ]
        responses.append(
            stage_table(
                apply_per_shard(
                    salted_dfs,
                    n_shards * n_replicas,
                    partial(_look_up_weights, length, settings),
                ),
                "answers",
            )
        )

    scores = apply_per_shard(
        [blocks, *responses], n_blocks, partial(_score, model), _SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _response_dtype(length: int, settings: PitmanYorConfig) -> np.dtype:
    """Return the dtype for an n-gram's weight, its backoff weight and normaliser as a context, and a unigram's count.

    Highest-order n-grams are never contexts and have the same customer counts in every sample, so a mean weight suffices.
    """
    per_sample = [
        (name, "<f4", (settings.n_samples,)) for name in ("weight", "opening", "total")
    ]
    fields = per_sample if length < settings.order else [("weight", "<f4", (1,))]
    return np.dtype([*fields, ("count", "<i8")] if length == 1 else fields)


def _build_blocks(
    batches: Iterator[pa.RecordBatch], settings: PitmanYorConfig
) -> Iterator[Columns]:
    first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION
    for block_id, (ids, tokens) in enumerate(
        token_blocks(batches, settings.task_tokens), first_block_id
    ):
        id_halves = ids.fill_null(0).to_numpy().view(np.uint32).astype(np.int64)
        null_id_indices = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
        yield pack_array_message(
            "block",
            block_id,
            len(tokens),
            **_dictionary_encode(tokens),
            id_halves=id_halves,
            unnamed=null_id_indices,
        )


def _dictionary_encode(tokens: np.ndarray) -> dict[str, np.ndarray]:
    """Encode a block as sorted ``keys`` and one code per token. Common words get small codes, which compress better."""
    keys, _, key_indices = arrays.distinct(tokens)
    rarity = np.log2(len(tokens) / np.bincount(key_indices)).astype(np.uint8)
    codes = np.empty(len(keys), np.int32)
    codes[rarity.argsort(kind="stable")] = np.arange(len(keys))
    return {
        "keys": keys,
        "rarity": rarity.astype(np.int32),
        "codes": codes[key_indices],
    }


def _words(block: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return each token's index into the keys of a dictionary-encoded block."""
    return block["rarity"].astype(np.uint8).argsort(kind="stable")[block["codes"]]


def _request_weights(
    batches: Iterator[pa.RecordBatch], length: int, n_shards: int
) -> Iterator[Columns]:
    for inbox in (
        Inbox(pa.table(batch[row : row + 1]))
        for batch in batches
        for row in range(len(batch))
    ):
        block = inbox.arrays("block")
        keys = ngrams_up_to(length, block["keys"], _words(block))[-1].keys
        yield build_messages("questions", inbox.shard, shard_of(keys, n_shards), keys)


def _look_up_weights(
    length: int, settings: PitmanYorConfig, inbox: Inbox
) -> Iterator[Columns]:
    requested_keys, senders = inbox.records("questions", np.dtype("<i8"))
    repeated = inbox.arrays(f"repeated-{length}")
    singleton_keys = inbox.arrays(f"lone-{length}")["keys"]
    samples = [
        inbox.arrays(f"sample-{sample}-{length}")
        for sample in range(settings.n_samples)
    ]

    def stack_samples(name: str) -> np.ndarray:
        """Stack a count across samples, appending a row of 0s for unseen n-grams and a row of 1s for singletons."""
        return np.stack([np.append(sample[name], [0, 1]) for sample in samples], axis=1)

    responses = np.zeros(len(repeated["keys"]) + 2, _response_dtype(length, settings))
    weights = stack_samples("customers") - settings.discount * stack_samples("tables")
    if length < settings.order:
        responses["weight"] = weights
        responses["opening"], responses["total"] = settings.restaurant(
            stack_samples("seated"), stack_samples("opened")
        )
    else:
        responses["weight"] = weights.mean(axis=1, keepdims=True)
    if length == 1:
        responses["count"] = np.append(repeated["counts"], [0, 1])
    index = arrays.find_in_sorted(repeated["keys"], requested_keys) + (
        arrays.find_in_sorted(singleton_keys, requested_keys) < len(singleton_keys)
    )
    yield build_messages(
        f"answers-{length}", inbox.shard, senders, responses.take(index)
    )


def _score(model: LanguageModel, inbox: Inbox) -> Iterator[Columns]:
    settings = model.settings
    block = inbox.arrays("block")
    words = _words(block)
    levels = ngrams_up_to(settings.order, block["keys"], words)
    responses = [
        inbox.records(f"answers-{n}", _response_dtype(n, settings))[0]
        for n in range(1, settings.order + 1)
    ]

    mean_probability = np.zeros(len(levels[-1].keys))
    for sample, root in enumerate(model.root):
        probability, backoff_weight, total = np.array(
            [[1 / (model.n_words + 1), *settings.restaurant(*root)]]
        ).T
        for ngrams, response in zip(levels, responses):
            weight = response["weight"][:, sample % response["weight"].shape[1]]
            probability = (
                weight + backoff_weight[ngrams.context] * probability[ngrams.parent]
            ) / total[ngrams.context]
            if ngrams is not levels[-1]:
                backoff_weight, total = (
                    response[name][:, sample].copy() for name in ("opening", "total")
                )
        mean_probability += probability / settings.n_samples

    is_token = words != START
    counts = responses[0]["count"]
    offsets = np.append(np.flatnonzero(~is_token), len(words))
    frequencies = (counts + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1))
    ids = block["id_halves"].astype(np.uint32).view(np.int64)
    yield {
        "doc_id": pa.array(ids, mask=np.isin(np.arange(len(ids)), block["unnamed"])),
        "n_tokens": np.diff(offsets) - 1,
        "n_known": arrays.piece_sums((counts > 0)[words], offsets),
        "base_score": arrays.piece_sums(
            np.log10(frequencies)[words] * is_token, offsets
        ),
        "score": arrays.piece_sums(
            np.log10(mean_probability)[levels[-1].at] * is_token, offsets
        ),
    }
