"""Select documents that resemble a target distribution using importance resampling.

Target and raw text are each modeled as a multinomial over hashed n-grams. The features are word unigrams, word bigrams
and word-shape bigrams, which can be learned from few examples and in any language. A document's importance weight is
the ratio of its probabilities under the two models. Taking the k highest log weights after adding Gumbel noise samples
k documents without replacement in proportion to their weights (Xie et al., "Data Selection for Language Models via
Importance Resampling", NeurIPS 2023). The models have a fixed number of buckets, so they can be collected and
broadcast at any scale, and no text is shuffled.

A few offensive words barely affect a whole document's ratio. Examples of text to avoid therefore get a separate ratio
against the target, computed over hashed word prefixes so that one stem covers all its inflections. Documents with a
window that scores high on this ratio are excluded from sampling. Both ratios come from the same two scans.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymill.llm.batches import Batches, map_batches, slice_batches, append_columns
from policymill.llm.documents import ROW_KEY, select_text_rows
from policymill.llm.words import Tokens, split_words, word_prefixes, word_shapes
from policymill.operators.joins import broadcast_if_small
from policymill.operators.ranking import with_running_totals
from policymill.sources.scratch import stage

# Weights of longer texts are normalized to this many n-grams, so that document length doesn't dominate.
_WINDOW_NGRAMS = 512
_PREFIX_BYTES = (4, 5, 6, 7, 8)
# The avoid weight is the maximum over sliding windows of this many words, so harmless text can't dilute it.
_WINDOW_WORDS = 256
# One in this many wanted or avoided examples is held out of training, to evaluate on unseen documents.
_FOLDS = 4
_MEMBERSHIP_COLUMNS = ("in_raw", "in_target", "in_avoided")
_COUNT_COLUMNS = (
    "raw_ngrams",
    "target_ngrams",
    "target_beginnings",
    "avoided_beginnings",
)


def _hash_to_uniform(seed: int, *keys: str) -> Column:
    """Hash the seed and key columns to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / 2**52


def _hash_ngram_features(texts: pa.Array, num_buckets: int) -> list[Tokens]:
    words = split_words(texts)
    features = words, words.ngrams(2), word_shapes(texts, words).ngrams(2)
    return [
        Tokens((ngrams.values % num_buckets).view(np.int64), ngrams.offsets)
        for ngrams in features
    ]


def _hash_word_prefixes(texts: pa.Array, num_buckets: int) -> Tokens:
    prefixes = word_prefixes(texts, _PREFIX_BYTES)
    return Tokens((prefixes.values % num_buckets).view(np.int64), prefixes.offsets)


def _max_window_scores(prefixes: Tokens, avoid_ratios: np.ndarray) -> np.ndarray:
    """Return each text's maximum ratio sum over any `_WINDOW_WORDS`-word window, or its total if it is shorter."""
    prefixes_per_word = len(_PREFIX_BYTES)
    ratios = Tokens(avoid_ratios[prefixes.values], prefixes.offsets)
    max_scores = ratios.sums(ratios.values)
    # Compute cumulative sums per text, so that rounding doesn't depend on the other texts in the batch.
    for text_idx in np.flatnonzero(ratios.counts > _WINDOW_WORDS * prefixes_per_word):
        cum_scores = np.append(0, np.cumsum(ratios.of(text_idx)))[::prefixes_per_word]
        max_scores[text_idx] = (
            cum_scores[_WINDOW_WORDS:] - cum_scores[:-_WINDOW_WORDS]
        ).max()
    return max_scores


def _log_ratios(
    counts: np.ndarray, background: np.ndarray, prior_count: float
) -> np.ndarray:
    expected = background * counts.sum() / max(background.sum(), 1)
    return np.log((counts + prior_count) / (expected + prior_count))


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios of target to raw text, and of avoided to target text."""

    log_ratios: np.ndarray
    avoid_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        num_buckets: int = 2**18,
        prior_count: float = 20.0,
        prefix_prior_count: float = 2.0,
        min_avoid_log_ratio: float = 1.5,
    ) -> "ImportanceModel":
        """Fit the models on `text`, assigning rows by the `in_raw`, `in_target` and optional `in_avoided` flags.

        The target model is smoothed towards the raw one by `prior_count` pseudocounts per bucket, so a bucket with
        little evidence has a ratio near 1, and without any target text all ratios are 1. Word prefixes are counted once
        per text, smoothed by `prefix_prior_count`, and add to the avoid weight only if their log ratio is at least
        `min_avoid_log_ratio`.
        """
        flags = (
            _MEMBERSHIP_COLUMNS
            if "in_avoided" in texts.columns
            else _MEMBERSHIP_COLUMNS[:2]
        )

        def count_features(batches: Batches) -> Batches:
            counts = np.zeros((len(_COUNT_COLUMNS), num_buckets), np.int64)
            for batch in slice_batches(batches):
                masks = [
                    batch[flag].fill_null(False).to_numpy(zero_copy_only=False)
                    for flag in flags
                ]
                for ngrams in _hash_ngram_features(batch["text"], num_buckets):
                    for total, mask in zip(counts[:2], masks):
                        total += np.bincount(
                            ngrams.values[mask.repeat(ngrams.counts)],
                            minlength=num_buckets,
                        )
                for total, mask in zip(counts[2:], masks[1:]):
                    if mask.any():
                        distinct_prefixes = _hash_word_prefixes(
                            batch["text"].filter(mask), num_buckets
                        ).as_sets()
                        total += np.bincount(
                            distinct_prefixes.values, minlength=num_buckets
                        )
            bucket_ids = np.flatnonzero(counts.any(axis=0))
            yield pa.record_batch(
                [bucket_ids, *counts[:, bucket_ids]], ["bucket", *_COUNT_COLUMNS]
            )

        schema = ", ".join(f"{name} bigint" for name in ("bucket", *_COUNT_COLUMNS))
        bucket_counts = (
            map_batches(texts.select("text", *flags), count_features, [], schema)
            .groupBy("bucket")
            .sum(*_COUNT_COLUMNS)
            .toArrow()
        )
        bucket_ids, *totals = (values.to_numpy() for values in bucket_counts.columns)
        raw, target, target_prefixes, avoid_prefixes = (
            np.bincount(bucket_ids, total, num_buckets) for total in totals
        )
        avoid_ratios = _log_ratios(avoid_prefixes, target_prefixes, prefix_prior_count)
        return cls(
            _log_ratios(target, raw, prior_count),
            np.where(avoid_ratios >= min_avoid_log_ratio, avoid_ratios, 0),
        )

    def weigh(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Score each row, returning `doc_id`, `text_hash`, `log_weight` and `avoid_weight`.

        `log_weight` is null for a text with no words. `avoid_weight` is the text's maximum window score.
        """
        ratios_bc = docs.sparkSession.sparkContext.broadcast(
            (self.log_ratios, self.avoid_ratios)
        )

        def score_batches(batches: Batches) -> Batches:
            log_ratios, avoid_ratios = ratios_bc.value
            for batch in slice_batches(batches):
                features = _hash_ngram_features(batch["text"], len(log_ratios))
                counts = sum(ngrams.counts for ngrams in features)
                totals = sum(
                    ngrams.sums(log_ratios[ngrams.values]) for ngrams in features
                )
                yield append_columns(
                    batch.select(ROW_KEY),
                    log_weight=pa.array(
                        totals * _WINDOW_NGRAMS / np.maximum(counts, _WINDOW_NGRAMS),
                        mask=counts == 0,
                    ),
                    avoid_weight=_max_window_scores(
                        _hash_word_prefixes(batch["text"], len(avoid_ratios)),
                        avoid_ratios,
                    ),
                )

        text_rows = select_text_rows(docs, id_column, text_column)
        return map_batches(
            text_rows, score_batches, ROW_KEY, "log_weight double, avoid_weight double"
        )


def gumbel_top_k(
    weights: DataFrame, k: int, seed: int = 0, eligible: Column | None = None
) -> DataFrame:
    """Add a 1-based sampling rank, `draw`, to the output of `weigh`, and flag the first k rows as `selected`.

    The noise depends only on the seed, id and text, so duplicate rows get consecutive ranks. Rows that have a null
    weight or aren't `eligible` rank last and are never selected. Each task sorts only its own range partition.
    """
    log_weight = (
        F.col("log_weight")
        if eligible is None
        else F.when(eligible, F.col("log_weight"))
    )
    perturbed = log_weight - F.log(-F.log(_hash_to_uniform(seed, *ROW_KEY)))
    keyed_df = weights.withColumns(
        {"perturbed": perturbed, "origin": F.spark_partition_id()}
    )
    ranked_df = with_running_totals(
        keyed_df, F.lit(1), [F.desc("perturbed"), *ROW_KEY, "origin"]
    )
    rank = F.col("running_total")
    is_selected = (rank <= k) & log_weight.isNotNull()
    return ranked_df.select(
        *weights.columns, rank.alias("draw"), is_selected.alias("selected")
    )


def _find_best_threshold(
    labeled_df: DataFrame, score: Column, false_negative_cost: float
) -> float:
    """Find the `score` threshold that best separates `wanted` rows from the rest.

    Scores are binned by integer, and the result is the midpoint of the lowest-cost range of integer thresholds.
    """
    class_counts = F.count_if(F.col("wanted")).alias("wanted"), F.count_if(
        ~F.col("wanted")
    ).alias("unwanted")
    histogram = (
        labeled_df.where(score.isNotNull())
        .groupBy(F.floor(score).alias("level"))
        .agg(*class_counts)
    )
    bins, positives, negatives = (
        values.to_numpy() for values in histogram.toArrow().sort_by("level").columns
    )
    if not positives.any() or not negatives.any():
        return -np.inf
    costs = np.cumsum(false_negative_cost * positives - negatives)[:-1]
    if not len(costs) or costs.min() >= 0:
        return -np.inf
    last_rejected = costs.argmin()
    return float(bins[last_rejected] + 1 + bins[last_rejected + 1]) / 2


def _sample_labels(
    examples: DataFrame, avoid_examples: DataFrame | None, max_examples: int, seed: int
) -> DataFrame:
    """Sample the examples and return the `wanted`, `avoid` and `held_out` flags for each sampled `doc_id`."""
    examples = examples.select("doc_id", "wanted", F.lit(False).alias("avoid"))
    if avoid_examples is not None:
        examples = examples.union(
            avoid_examples.select("doc_id", F.lit(False), F.lit(True))
        )
    examples = examples.dropna()
    sampled = examples.where(
        _hash_to_uniform(seed + 1, "doc_id") < max_examples / max(examples.count(), 1)
    )
    labels = sampled.groupBy("doc_id").agg(
        F.bool_and("wanted").alias("wanted"), F.bool_or("avoid").alias("avoid")
    )
    return broadcast_if_small(
        labels.withColumn(
            "held_out", _hash_to_uniform(seed + 2, "doc_id") <= 1 / _FOLDS
        )
    )


def select_by_example(
    docs: DataFrame,
    examples: DataFrame,
    k: int | None = None,
    false_negative_cost: float = 20.0,
    max_examples: int = 1_000_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    avoided: DataFrame | None = None,
) -> DataFrame:
    """Resample documents towards labeled examples. Return the `weigh` columns plus `avoided`, `draw` and `selected`.

    `examples` has `doc_id` and `wanted`, and is downsampled to about `max_examples` rows if larger. Most of the wanted
    examples train the target model, and all documents train the raw model. `k` defaults to the number of documents
    above the weight threshold that best separates the remaining examples, where dropping a wanted document costs
    `false_negative_cost` times as much as keeping an unwanted one. Without examples of both classes, every document
    that contains words is selected.

    `avoided` has the `doc_id` of additional examples that are unwanted because of specific words, regardless of
    writing quality. Similar documents are never selected. That threshold is tuned the same way, on held-out examples.

    Examples containing nulls are ignored, and one with conflicting labels counts as unwanted. Null or blank texts are
    never selected. Long texts are scored in full, duplicate rows each get a result, and empty input produces no rows.
    Other columns are ignored.
    """
    labels = _sample_labels(examples, avoided, max_examples, seed)
    wanted, avoid, held_out = map(F.col, ["wanted", "avoid", "held_out"])
    flags = dict(
        zip(_MEMBERSHIP_COLUMNS, [F.lit(True), wanted & ~held_out, avoid & ~held_out])
    )
    texts = (
        select_text_rows(docs, id_column, text_column)
        .join(labels, "doc_id", "left")
        .withColumns(flags)
    )
    weights = stage(ImportanceModel.fit(texts).weigh(docs, id_column, text_column))

    holdout_df = weights.join(labels, "doc_id").where(
        ~flags["in_target"] & ~flags["in_avoided"]
    )
    avoid_cutoff = -_find_best_threshold(
        holdout_df.where(wanted | avoid), -F.col("avoid_weight"), false_negative_cost
    )
    weights = weights.withColumn("avoided", F.col("avoid_weight") > avoid_cutoff)
    eligible = ~F.col("avoided")
    if k is None:
        min_log_weight = _find_best_threshold(
            holdout_df.where(~avoid), F.col("log_weight"), false_negative_cost
        )
        k = weights.where(eligible & (F.col("log_weight") >= min_log_weight)).count()
    return gumbel_top_k(weights, k, seed, eligible)
