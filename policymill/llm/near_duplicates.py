"""Near-duplicate document detection by Jaccard similarity of word shingles. The join is exact; shingles are 64-bit hashes.

Identical shingle sets are deduplicated first. Most sets have no match, and a prefix filter rules them out using about a
quarter of their shingles. The remaining candidates are joined by `set_join`, and the resulting links are grouped by
distributed connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from policymill.llm.batches import (
    Batches,
    build_list_array,
    map_batches,
    slice_batches,
    append_columns,
)
from policymill.llm.documents import (
    ROW_KEY,
    keep_documents,
    select_text_rows,
    exclude_documents,
)
from policymill.llm.set_join import set_similarity_join
from policymill.llm.words import Tokens, split_words
from policymill.operators.components import connected_components
from policymill.operators.joins import (
    broadcast_if_small,
    join_group_aggregates,
    join_lookup,
)
from policymill.sources.scratch import release_shuffles, stage


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> Tokens:
    return split_words(texts).ngrams(shingle_words, keep_short=True).as_sets()


def _summarize_shingle_sets(
    rows: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return each row's key, a unique `set` id, and the `size`, `digest` and prefix of its shingle set.

    A set of n shingles has at most n - ceil(threshold * n) that are missing from a matching set. The prefix (`shown`)
    holds that many of the smallest shingles plus an extension, so the prefixes of two matching sets overlap by at least
    the smaller set's extension. A set with a match therefore has at most `tolerated` prefix shingles that appear in no
    other prefix.
    """

    def get_prefix_extension(sizes: np.ndarray) -> np.ndarray:
        return 1 + sizes // 10

    def summarize(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sets = _build_shingle_sets(batch["text"], shingle_words)
            min_match_size = -(-sets.counts * percent // 100)
            prefixes = sets.first(
                np.minimum(
                    sets.counts - min_match_size + get_prefix_extension(sets.counts),
                    sets.counts,
                )
            )
            yield append_columns(
                batch.select(ROW_KEY),
                size=sets.counts,
                digest=pa.array(
                    [xxh3_128_digest(sets.of(row)) for row in range(batch.num_rows)],
                    pa.binary(),
                ),
                tolerated=prefixes.counts - get_prefix_extension(min_match_size),
                shown=build_list_array(
                    prefixes.values.view(np.int64), prefixes.offsets
                ),
            )

    schema = "size bigint, digest binary, tolerated bigint, shown array<bigint>"
    return stage(
        map_batches(rows, summarize, ROW_KEY, schema).withColumn(
            "set", F.monotonically_increasing_id()
        )
    )


def _find_candidate_sets(summaries: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return the row key, `set` and `copies` of the distinct sets that pass the prefix filter."""
    duplicate_ids = broadcast_if_small(
        summaries.select("set").join(distinct_sets, "set", "left_anti")
    )
    unshared_counts = (
        summaries.join(duplicate_ids, "set", "left_anti")
        .select("set", F.explode("shown").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.max("set").alias("set"))
        .where(F.col("holders") == 1)
        .groupBy("set")
        .count()
    )
    with_counts = summaries.join(distinct_sets.select("set", "copies"), "set").join(
        unshared_counts, "set", "left"
    )
    return stage(
        with_counts.where(F.zeroifnull("count") <= F.col("tolerated")).select(
            *ROW_KEY, "set", "copies"
        )
    )


def _load_candidate_shingles(
    rows: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Rescan the texts to build the candidates' full shingle sets for `set_similarity_join`."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sets = _build_shingle_sets(batch["text"], shingle_words)
            tokens = build_list_array(sets.values.view(np.int64), sets.offsets)
            yield append_columns(
                batch.select(["set", "copies"]), size=sets.counts, tokens=tokens
            )

    texts = (
        join_lookup(rows, broadcast_if_small(candidates), ROW_KEY, "inner")
        .drop(*ROW_KEY)
        .dropDuplicates(["set"])
    )
    return stage(
        map_batches(
            texts,
            shingle_batches,
            ["set", "copies"],
            "size bigint, tokens array<bigint>",
        )
    )


def _build_duplicate_groups(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each `digest` with its `copies`, the `n_links` per copy, and the key of its group's `first` document."""
    labels = connected_components(
        links.select(F.col("set").alias("node"), "neighbour")
    ).toDF("set", "component")
    labelled = stage(
        distinct_sets.join(
            links.groupBy("set").agg(F.sum("links").alias("links")), "set", "left"
        )
        .join(labels, "set", "left")
        .withColumn("component", F.coalesce("component", "set"))
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("own").alias("first"), F.count("*").alias("sets")
    )
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    return join_group_aggregates(
        labelled, component_stats, ["component"], size="sets"
    ).select("digest", "copies", n_links, "first")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent`, and group the linked ones.

    Returns one row per input row, with `doc_id`, `text_hash`, `n_shingles`, `component_id` (the smallest id in its
    connected component), `n_links` (the number of other rows directly linked to it) and `is_first` (whether it is first
    in its group). Disabling `count_links` omits `n_links` and skips comparing near duplicates that are already connected.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words has one
    shingle. A null or blank text has no shingles and no links. Duplicate rows are linked to each other and get the same
    result. Null ids sort last. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 1 <= percent <= 100:
        raise ValueError("shingle_words must be at least 1, and percent from 1 to 100")
    rows = select_text_rows(docs, id_column, text_column)
    summaries = _summarize_shingle_sets(rows, shingle_words, percent)
    sort_key = F.struct(F.col("doc_id").isNull().alias("last"), *ROW_KEY)
    dedup_aggs = (
        F.min("set").alias("set"),
        F.count("*").alias("copies"),
        F.min(sort_key).alias("own"),
    )
    distinct_sets = stage(
        summaries.where(F.col("size") > 0).groupBy("digest").agg(*dedup_aggs)
    )
    candidate_sets = _load_candidate_shingles(
        rows, _find_candidate_sets(summaries, distinct_sets), shingle_words
    )
    release_shuffles(docs.sparkSession)
    links = set_similarity_join(candidate_sets, percent, count_links)

    digests = summaries.select(*ROW_KEY, "size", "digest")
    grouped = join_group_aggregates(
        digests.where(F.col("size") > 0),
        _build_duplicate_groups(distinct_sets, links),
        ["digest"],
        size="copies",
    )
    first_key = F.coalesce("first", sort_key)
    return grouped.unionByName(
        digests.where(F.col("size") == 0), allowMissingColumns=True
    ).select(
        *ROW_KEY,
        F.col("size").alias("n_shingles"),
        first_key.doc_id.alias("component_id"),
        *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
        (first_key == sort_key).alias("is_first"),
    )


def keep_first_per_group(
    docs: DataFrame,
    groups: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the first document of each group from `find_near_duplicate_groups`, deduplicated by id and text."""
    duplicate_keys = stage(
        groups.groupBy(*ROW_KEY, "is_first")
        .count()
        .where(~F.col("is_first") | (F.col("count") > 1))
        .drop("count")
    )
    unique_docs = exclude_documents(docs, duplicate_keys, id_column, text_column)
    duplicated_first_keys = duplicate_keys.where("is_first")
    if duplicated_first_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        keep_documents(
            docs, duplicated_first_keys, id_column, text_column
        ).dropDuplicates([id_column, text_column])
    )
