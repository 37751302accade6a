"""Count tokens across a corpus and sum token weights per text, for vocabularies of any size.

Tokens are 64-bit keys with highly skewed frequencies. A bounded number of the most frequent keys is broadcast and
looked up map-side, so only the remaining rare keys are joined to the distributed table.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymill.llm.batches import (
    Batches,
    build_list_array,
    map_batches,
    find_run_starts,
    slice_batches,
    append_columns,
)
from policymill.llm.documents import ROW_KEY
from policymill.llm.words import Tokens
from policymill.sources.scratch import stage

Tokenizer = Callable[[pa.Array], Tokens]

MAX_BROADCAST_KEYS = 2**19
_MAX_PENDING_KEYS = 2**21


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    run_starts = find_run_starts(keys[order])
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def count_tokens(df: DataFrame, tokenize: Tokenizer) -> DataFrame:
    """Return a staged table of each token `key` in `text` and its `count`, pre-aggregating before the shuffle."""

    def count_partition(batches: Batches) -> Batches:
        pending = []
        for batch in slice_batches(batches):
            pending.append(
                np.unique(
                    tokenize(batch["text"]).values.view(np.int64), return_counts=True
                )
            )
            if sum(len(keys) for keys, _ in pending) > _MAX_PENDING_KEYS:
                pending = [_merge_counts(pending)]
                if len(pending[0][0]) > _MAX_PENDING_KEYS // 2:
                    yield pa.record_batch(list(pending.pop()), ["key", "count"])
        if pending:
            yield pa.record_batch(list(_merge_counts(pending)), ["key", "count"])

    partial_counts = map_batches(
        df.select("text"), count_partition, [], "key bigint, count bigint"
    )
    return stage(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))


def get_most_frequent_keys(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` of the most frequent `key`s, taking only whole frequency buckets."""
    frequency_bucket = F.floor(F.log2("count") * 8)
    histogram = sorted(counts.groupBy(frequency_bucket).count().collect(), reverse=True)
    excluded = [
        bucket
        for (bucket, _), total in zip(
            histogram, np.cumsum([size for _, size in histogram])
        )
        if total > limit
    ]
    return counts.where(frequency_bucket > max(excluded, default=-1)).select("key")


def sum_weights(
    df: DataFrame,
    tokenize: Tokenizer,
    add_weights: Callable[[DataFrame], DataFrame],
    frequent_keys: DataFrame,
) -> DataFrame:
    """Return the row key, `n_tokens`, `n_known` and `score` (sum of token weights) per row of `select_text_rows`.

    `add_weights` adds `weight` and `known` to any DataFrame with a `key` column. `frequent_keys` is broadcast, so its
    size must be bounded; the choice of keys does not affect the result.
    """
    frequent_weights = (
        add_weights(frequent_keys).select("key", "weight", "known").toArrow()
    )
    keys, weights, known = (values.to_numpy() for values in frequent_weights.columns)
    # Missing keys get index -1, which selects the appended defaults and contributes nothing to the sums.
    broadcast_lookup = df.sparkSession.sparkContext.broadcast(
        (pd.Index(keys), np.append(weights, 0), np.append(known, False))
    )

    def score_frequent_tokens(batches: Batches) -> Batches:
        key_index, key_weights, is_known = broadcast_lookup.value
        for batch in slice_batches(batches):
            tokens = tokenize(batch["text"])
            indices = key_index.get_indexer(tokens.values.view(np.int64))
            rare_tokens = tokens.where(indices < 0)
            yield append_columns(
                batch.select(ROW_KEY),
                n_tokens=tokens.counts,
                n_known=tokens.sums(is_known[indices]),
                score=tokens.sums(key_weights[indices]),
                rare=build_list_array(
                    rare_tokens.values.view(np.int64), rare_tokens.offsets
                ),
            )

    partial_scores = map_batches(
        df,
        score_frequent_tokens,
        ROW_KEY,
        "n_tokens bigint, n_known bigint, score double, rare array<bigint>",
    )
    partial_scores = stage(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_scores = (
        add_weights(partial_scores.select("row", F.explode("rare").alias("key")))
        .groupBy("row")
        .agg(
            F.count_if("known").alias("more_known"), F.sum("weight").alias("more_score")
        )
    )
    return partial_scores.join(rare_scores, "row", "left").select(
        *ROW_KEY,
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("more_known")).alias("n_known"),
        (F.col("score") + F.zeroifnull("more_score")).alias("score"),
    )
