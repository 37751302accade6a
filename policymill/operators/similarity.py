"""Exact edit-distance self-join that uses signatures to avoid comparing all pairs within a block.

The shorter of two strings is split into segments. Two edits can affect at most two segments, so the substrings
before, between and after those segments also appear in the longer string: as its prefix, at a small offset, and
as its suffix. For every pair of segments, each string emits a hash of these substrings as a signature, and only
strings that share a signature are compared. The number of signatures is independent of string length. Larger
blocks use more segments, which leaves longer substrings to hash and so fewer false positives. Joining on the
signature also distributes a large block's work across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymill.operators.joins import join_group_aggregates
from policymill.operators.partitioning import repartition_for_fan_out
from policymill.sources.scratch import materialize

MAX_EDITS = 2
_KEYS_PER_SALT = 256

# Every (length difference, offset of the middle substring) reachable within two edits.
_ALIGNMENTS = [
    (length_diff, shift)
    for length_diff in range(MAX_EDITS + 1)
    for shift in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(shift) + abs(length_diff - shift) <= MAX_EDITS
]


def _build_signatures(
    texts: DataFrame, block: Sequence[str], alignments: Sequence[tuple[int, int]]
) -> DataFrame:
    """Build signatures for each alignment, using the segment boundaries of a string shorter by `length_diff`."""
    alignment_structs = [
        F.struct(F.lit(length_diff).alias("growth"), F.lit(shift).alias("shift"))
        for length_diff, shift in alignments
    ]
    text, num_segments, first, second, length_diff, shift = map(
        F.col, ["text", "pieces", "first", "second", "growth", "shift"]
    )
    length = F.length(text) - length_diff

    def segment_start(index: Column) -> Column:
        return F.floor(index * length / num_segments).cast("int")

    prefix = F.substring(text, F.lit(1), segment_start(first))
    middle = F.substring(
        text,
        segment_start(first + 1) + shift + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = F.substring(text, segment_start(second + 1) + length_diff + 1, length)
    return (
        texts.withColumn("first", F.explode(F.sequence(F.lit(0), num_segments - 2)))
        .withColumn("second", F.explode(F.sequence(first + 1, num_segments - 1)))
        .select("*", F.inline(F.array(*alignment_structs)))
        .where((length >= 0) & ((shift == 0) | (second > first + 1)))
        .select(
            *block,
            "text",
            F.xxhash64(*block, length, first, second, prefix, middle, suffix).alias(
                "signature"
            )
        )
    )


def find_similar_pairs(
    df: DataFrame, key: str, text_column: str, block: Sequence[str]
) -> DataFrame:
    """Find all pairs of distinct keys with strings in the same block and a Levenshtein distance of at most two.

    `block` lists the blocking key columns. Returns `key_a` < `key_b` and their minimum `distance`. Rows with a null
    key, text or blocking column are ignored.
    """
    records = materialize(
        df.select(*block, F.col(key).alias("key"), F.col(text_column).alias("text"))
        .dropna()
        .distinct()
    )
    multi_key_blocks = (
        records.groupBy(*block)
        .agg(
            F.count("*").alias("members"),
            (F.min("key") < F.max("key")).alias("is_shared"),
        )
        .where("is_shared")
        .withColumn("pieces", (F.floor(F.log10("members")) + MAX_EDITS + 1).cast("int"))
    )
    candidates = materialize(
        join_group_aggregates(records, multi_key_blocks, block, "members").where(
            "is_shared"
        )
    )

    # Match distinct strings before joining back to keys, so a string shared by many keys is compared only once.
    texts = repartition_for_fan_out(
        candidates.select(*block, "text", "pieces"), [*block, "text"]
    ).distinct()
    index_signatures = _build_signatures(texts, block, [(0, 0)])
    probe_signatures = _build_signatures(texts, block, _ALIGNMENTS).select(
        "signature", F.col("text").alias("other_text")
    )
    # Force a sort-merge join: Spark's size estimates ignore the fan-out, so it might otherwise broadcast either side.
    similar_texts = (
        index_signatures.hint("merge")
        .join(probe_signatures, "signature")
        .where(
            (F.length("text") < F.length("other_text"))
            | (F.col("text") <= F.col("other_text"))
        )
        .select(
            *block,
            "text",
            "other_text",
            F.levenshtein("text", "other_text", MAX_EDITS).alias("distance")
        )
        .where(F.col("distance") >= 0)
        .distinct()
    )
    text_keys = candidates.select(*block, "text", "key")
    # Salt the keys of frequent strings and replicate their matches for each salt to spread the join across tasks.
    num_salts = F.ceil(F.col("count") / _KEYS_PER_SALT)
    counts = text_keys.groupBy(*block, "text").count()
    salted_df = join_group_aggregates(
        text_keys, counts, [*block, "text"], "count"
    ).withColumn("salt", F.pmod(F.xxhash64("key"), num_salts))
    replicated_matches = (
        similar_texts.join(counts, [*block, "text"])
        .join(
            text_keys.withColumnsRenamed({"text": "other_text", "key": "other_key"}),
            [*block, "other_text"],
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )
    return (
        repartition_for_fan_out(salted_df.drop("count"), [*block, "text", "salt"])
        .join(replicated_matches, [*block, "text", "salt"])
        .where(F.col("key") != F.col("other_key"))
        .groupBy(
            F.least("key", "other_key").alias("key_a"),
            F.greatest("key", "other_key").alias("key_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )
