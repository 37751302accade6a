"""Exact Jaccard similarity self-join that uses relations between sets to prune comparisons.

Implements both skipping techniques of Wang et al., "Leveraging Set Relations in Exact Set Similarity Join", VLDB 2017.

Index-level skipping: tokens are sorted by ascending frequency, and similar sets must share a prefix token. Each prefix
token's posting list is split into blocks by set size and position. A probe skips a block if the position filter fails
at its first position, and otherwise reads entries only up to the last position that still allows enough overlap.

Answer-level skipping: highly similar sets are clustered around one of them, the pivot, and stored as diffs from it.
Only pivots are compared in full. A cluster's members are bucketed into rings by distance from the pivot, and their
matches are derived from the pivot's: for whole rings at once where the triangle inequality is conclusive, and otherwise
from the diffs alone, in tiles of bounded size. A ring has one index entry per token and size, and a tile returns one
row per member, so even a huge cluster of near-duplicates produces neither long posting lists nor a row per pair.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymill.llm.batches import Batches, map_batches, offsets_to_parent_indices
from policymill.operators.joins import (
    broadcast_if_small,
    join_group_aggregates,
    join_lookup,
)
from policymill.sources.scratch import stage

_FAMILY_DISTANCE = 0.5
# Each ring spans 1 / _RINGS of Jaccard distance from the pivot.
_RINGS = 32
_BLOCK_POSITIONS = 16
_BLOCK_ENTRIES = 4096
_SETS_PER_SALT = 64
_CHUNK_SETS = 512
_CHUNK_TOKENS = 128 * _CHUNK_SETS
_TOKEN_BATCH_SIZE = 2048
# Distances within this tolerance of the threshold are verified in tiles, which use exact integer arithmetic.
_EPSILON = 1e-9


def _ceil_div(numerator: Column, denominator: int) -> Column:
    return F.call_function("div", numerator + (denominator - 1), F.lit(denominator))


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets that share a prefix token, with their `private` token count, shared `prefix` and `anchor`.

    The anchor is the smallest token whose frequency is close to that of the last prefix token. Near-duplicates usually
    have the same anchor, since both their own edits and boilerplate fall outside that frequency range.
    """
    tokens = sets.select("set", F.explode("tokens").alias("token"))
    frequencies = (
        tokens.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .where(F.col("frequency") > 1)
    )
    size, shared = F.col("size"), F.col("shared")
    prefix_length = F.size(shared) - _ceil_div(size * percent, 100).cast("int") + 1
    last_frequency = F.element_at(shared, prefix_length).frequency
    anchor_candidates = F.filter(
        shared,
        lambda entry: entry.frequency.between(last_frequency / 2, last_frequency * 2),
    )
    return stage(
        join_lookup(tokens, frequencies, ["token"], "inner")
        .repartition("set")
        .groupBy("set")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "token"))).alias("shared")
        )
        .join(sets.drop("tokens"), "set")
        .where(prefix_length > 0)
        .select(
            "set",
            "size",
            "copies",
            (size - F.size(shared)).alias("private"),
            F.slice(shared, 1, prefix_length).alias("prefix"),
            F.array_min(anchor_candidates.token).alias("anchor"),
        )
    )


def _diff_from_pivot(tokens_column: str, pivot_column: str) -> dict[str, Column]:
    return {
        "added": F.array_except(tokens_column, pivot_column),
        "removed": F.array_except(pivot_column, tokens_column),
    }


def _jaccard_distance(size: Column) -> Column:
    """Compute the Jaccard distance of a set from its pivot, given its size and its `added` and `removed` tokens."""
    return (F.size("added") + F.size("removed")) / (size + F.size("removed"))


def _assign_rings(sets: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add each set's `ring`, `distance` and diff from its pivot (the most typical set with its anchor, or itself)."""
    pivot_rank = F.struct("private", -F.col("prefix")[0].frequency, "set")
    anchors = prefixes.groupBy("anchor").agg(
        F.min_by("set", pivot_rank).alias("pivot"), F.count("*").alias("sets")
    )
    num_salts = _ceil_div(F.col("sets"), _SETS_PER_SALT)
    tokens = sets.select("set", "tokens")

    assigned = join_group_aggregates(
        prefixes.select("set", "anchor"), anchors, ["anchor"], size="sets"
    )
    non_pivots = assigned.where(F.col("set") != F.col("pivot")).select(
        "set", "pivot", F.pmod(F.xxhash64("set"), num_salts)
    )
    pivots = anchors.where(F.col("sets") > 1).select(
        F.col("pivot").alias("set"), num_salts.alias("salts")
    )
    pivots = tokens.join(broadcast_if_small(pivots), "set").select(
        F.col("set").alias("pivot"),
        F.col("tokens").alias("pivot_tokens"),
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
    )
    pivot_diffs = stage(
        tokens.join(broadcast_if_small(non_pivots.toDF("set", "pivot", "salt")), "set")
        .join(pivots, ["pivot", "salt"])
        .withColumns(_diff_from_pivot("tokens", "pivot_tokens"))
        .select(
            "set",
            "pivot",
            "added",
            "removed",
            _jaccard_distance(F.size("tokens")).alias("distance"),
        )
    )
    distance = F.zeroifnull("distance")
    return stage(
        prefixes.join(
            pivot_diffs.where(F.col("distance") <= _FAMILY_DISTANCE), "set", "left"
        ).select(
            *prefixes.drop("anchor").columns,
            (F.coalesce("pivot", "set") * _RINGS + F.floor(distance * _RINGS)).alias(
                "ring"
            ),
            distance.alias("distance"),
            *[F.coalesce(name, F.array()).alias(name) for name in ("added", "removed")],
        )
    )


def _find_candidate_ring_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Probe the block index for pairs of distinct rings (`left` < `right`) that may contain a match."""
    entries = (
        members.select(
            "ring", "size", "private", F.posexplode("prefix").alias("place", "entry")
        )
        .groupBy("entry.token", "entry.frequency", "size", "ring")
        .agg(F.min(F.col("private") + F.col("place")).alias("position"))
    )

    def max_position(size: str, other_size: str) -> Column:
        return F.col(size) - _ceil_div(
            (F.col(size) + F.col(other_size)) * percent, 100 + percent
        )

    # A set is only probed by sets at least as large, so its indexing prefix is shorter than its probing prefix.
    salt = F.pmod(F.xxhash64("ring"), _ceil_div(F.col("frequency"), _BLOCK_ENTRIES))
    sorted_entries = F.sort_array(F.collect_list(F.struct("position", "ring")))
    blocks = (
        entries.where(F.col("position") <= max_position("size", "size"))
        .groupBy(
            "token",
            F.col("size").alias("block_size"),
            F.floor(F.col("position") / _BLOCK_POSITIONS),
            salt,
        )
        .agg(F.min("position").alias("start"), sorted_entries.alias("block"))
        .select(F.struct("token").alias("list"), "block_size", "start", "block")
    )
    position_limit = max_position("block_size", "size")
    join_condition = (
        (F.struct("token") == F.col("list"))
        & (F.col("block_size") <= F.col("size"))
        & (F.col("position") <= max_position("size", "block_size"))
        & (F.col("start") <= position_limit)
    )
    candidates = F.filter(
        "block",
        lambda entry: (entry.position <= position_limit)
        & (entry.ring != F.col("ring")),
    )
    pairs = entries.join(blocks, join_condition).select(
        "ring", F.explode(candidates.ring).alias("other")
    )
    return pairs.select(
        F.least("ring", "other").alias("left"),
        F.greatest("ring", "other").alias("right"),
    ).distinct()


def _compare_pivots(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the diff (`added`, `removed`) and `distance` from the left pivot to the right pivot of each ring pair."""
    pivot_columns = ["left_pivot", "right_pivot"]
    pivot_exprs = {
        f"{side}_pivot": F.call_function("div", F.col(side), F.lit(_RINGS))
        for side in ("left", "right")
    }
    pairs = stage(pairs.withColumns(pivot_exprs))
    pivot_pairs = (
        pairs.where(F.col(pivot_columns[0]) != F.col(pivot_columns[1]))
        .select(*pivot_columns)
        .distinct()
    )
    pivot_ids = broadcast_if_small(
        pivot_pairs.select(F.explode(F.array(*pivot_columns)).alias("set")).distinct()
    )
    tokens = sets.join(pivot_ids, "set", "left_semi").select("set", "tokens")
    for side in pivot_columns:
        pivot_pairs = join_lookup(
            pivot_pairs, tokens.toDF(side, f"{side}_tokens"), [side], "inner"
        )
    pivot_pairs = pivot_pairs.withColumns(
        _diff_from_pivot("right_pivot_tokens", "left_pivot_tokens")
    ).select(
        *pivot_columns,
        "added",
        "removed",
        _jaccard_distance(F.size("right_pivot_tokens")).alias("distance"),
    )
    return join_lookup(pairs, pivot_pairs, pivot_columns).select(
        "left",
        "right",
        F.zeroifnull("distance").alias("distance"),
        *[F.coalesce(name, F.array()).alias(name) for name in ("added", "removed")],
    )


@dataclass(frozen=True)
class _Differences:
    """Sets encoded as sparse vectors relative to a pivot: +1 for an added token, -1 for a removed token."""

    count: int
    owners: np.ndarray
    tokens: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, added: pa.ListArray, removed: pa.ListArray) -> "_Differences":
        parent_indices = [
            offsets_to_parent_indices(lists.offsets.to_numpy())
            for lists in (added, removed)
        ]
        tokens = [lists.flatten().to_numpy() for lists in (added, removed)]
        signs = np.repeat([1, -1], [len(part) for part in tokens])
        return cls(
            len(added), np.concatenate(parent_indices), np.concatenate(tokens), signs
        )

    def squares(self) -> np.ndarray:
        return np.bincount(self.owners, minlength=self.count)

    def products(self, other: "_Differences") -> np.ndarray:
        """Return the matrix of pairwise inner products, using only tokens that occur on both sides."""
        products = np.zeros((self.count, other.count), np.int64)
        if len(self.tokens) and len(other.tokens):
            common_tokens = np.intersect1d(self.tokens, other.tokens)
            for start in range(0, len(common_tokens), _TOKEN_BATCH_SIZE):
                tokens = common_tokens[start : start + _TOKEN_BATCH_SIZE]
                products += (self._dense(tokens) @ other._dense(tokens).T).astype(
                    np.int64
                )
        return products

    def _dense(self, tokens: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(tokens, self.tokens).clip(max=len(tokens) - 1)
        found = tokens[indices] == self.tokens
        matrix = np.zeros((self.count, len(tokens)), np.float32)
        matrix[self.owners[found], indices[found]] = self.signs[found]
        return matrix


def _solve_tile(
    left: pa.StructArray, right: pa.StructArray, pivot_diff: _Differences, percent: int
) -> np.ndarray:
    """Return a 3 x n array of each linked set's id, link count and connected component (minimum set id) in the tile."""
    left_diffs, right_diffs = (
        _Differences.of(side.field("added"), side.field("removed"))
        for side in (left, right)
    )
    # The Hamming distance (symmetric difference size) is the squared norm of left_diffs - (pivot_diff + right_diffs).
    hamming = (
        np.add.outer(left_diffs.squares(), right_diffs.squares()) + pivot_diff.squares()
    )
    hamming += 2 * (
        pivot_diff.products(right_diffs)
        - left_diffs.products(pivot_diff)
        - left_diffs.products(right_diffs)
    )
    (left_ids, left_sizes, left_copies), (right_ids, right_sizes, right_copies) = (
        [side.field(name).to_numpy() for name in ("set", "size", "copies")]
        for side in (left, right)
    )
    size_sums = np.add.outer(left_sizes, right_sizes)
    linked = 100 * (size_sums - hamming) >= percent * (size_sums + hamming)
    if left_ids.min() == right_ids.min():
        linked &= np.less.outer(left_ids, right_ids)

    sentinel = np.iinfo(np.int64).max
    left_roots, converged = left_ids, False
    while not converged:
        right_roots = np.minimum(
            right_ids, np.where(linked, left_roots[:, None], sentinel).min(axis=0)
        )
        new_left_roots = np.minimum(
            left_roots, np.where(linked, right_roots, sentinel).min(axis=1)
        )
        left_roots, converged = new_left_roots, np.array_equal(
            new_left_roots, left_roots
        )
    result = np.hstack(
        [
            [left_ids, linked @ right_copies, left_roots],
            [right_ids, left_copies @ linked, right_roots],
        ]
    )
    return result[:, result[1] > 0]


def _find_links_in_tiles(
    pairs: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    chunks = stage(
        members.groupBy(
            "ring", F.pmod(F.xxhash64("set"), F.col("chunks")).alias("chunk")
        ).agg(
            F.collect_list(F.struct("set", "size", "copies", "added", "removed")).alias(
                "sets"
            )
        )
    )
    tiles = pairs
    for side in ("left", "right"):
        tiles = tiles.withColumn(
            f"{side}_chunk",
            F.explode(F.sequence(F.lit(0), F.col(f"{side}_ring.chunks") - 1)),
        )
    tiles = tiles.where(
        (F.col("left") != F.col("right"))
        | (F.col("left_chunk") <= F.col("right_chunk"))
    )
    for side in ("left", "right"):
        tiles = tiles.join(
            chunks.toDF(side, f"{side}_chunk", f"{side}_sets"), [side, f"{side}_chunk"]
        )

    def solve_tiles(batches: Batches) -> Batches:
        for batch in batches:
            left, right, added, removed = batch.columns
            results = [np.zeros((3, 0), np.int64)]
            for row in range(batch.num_rows):
                pivot_diff = _Differences.of(added.slice(row, 1), removed.slice(row, 1))
                results.append(
                    _solve_tile(
                        left[row].values, right[row].values, pivot_diff, percent
                    )
                )
            yield pa.record_batch(
                list(np.hstack(results)), ["set", "links", "neighbour"]
            )

    tiles = tiles.select("left_sets", "right_sets", "added", "removed")
    return map_batches(
        tiles, solve_tiles, [], "set bigint, links bigint, neighbour bigint"
    )


def _link_fully_connected_rings(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return link counts and edges for ring pairs where each set in one ring matches every other set in the other."""
    is_self_pair = F.col("left") == F.col("right")
    endpoints = F.stack(
        F.lit(2),
        "left",
        "right_ring.rows",
        "right",
        F.when(~is_self_pair, F.col("left_ring.rows")),
    )
    ring_totals = (
        pairs.select(endpoints.alias("ring", "reached"), is_self_pair.alias("itself"))
        .groupBy("ring")
        .agg(F.sum("reached").alias("reached"), F.bool_or("itself").alias("itself"))
    )
    link_count = F.col("reached") - F.when(F.col("itself"), F.col("copies")).otherwise(
        0
    )
    member_edges = join_lookup(
        members, broadcast_if_small(ring_totals), ["ring"], "inner"
    ).select("set", link_count, "head")
    ring_edges = pairs.select("left_ring.head", F.lit(0), "right_ring.head")
    return member_edges.union(ring_edges).toDF("set", "links", "neighbour")


def set_similarity_join(
    sets: DataFrame, percent: int, count_links: bool = True
) -> DataFrame:
    """Self-join distinct, non-empty sets, linking those with a Jaccard similarity of at least `percent` / 100.

    `sets` is scanned several times. Its columns are `set` (a unique id from 0 to 2^58), `tokens` (distinct bigints),
    `size` (the token count) and `copies` (the number of rows the set represents). The result has `set`, `links` and
    `neighbour`. A set's `links` sum to the total copies of all other sets it matches, and the edges from `set` to
    `neighbour` have the same connected components as the full similarity graph. If `count_links` is false, only the
    edges are valid, and sets already connected through their pivots are never compared.
    """
    members = _assign_rings(sets, _build_prefixes(sets, percent))
    ring_cost = F.sum(
        F.size("added") + F.size("removed") + _CHUNK_TOKENS // _CHUNK_SETS
    )
    rings = stage(
        members.groupBy("ring").agg(
            F.count("*").alias("sets"),
            F.sum("copies").alias("rows"),
            F.min("set").alias("head"),
            F.max("distance").alias("radius"),
            _ceil_div(ring_cost, _CHUNK_TOKENS).alias("chunks"),
        )
    )
    candidates = _find_candidate_ring_pairs(members, percent).union(
        rings.where(F.col("sets") > 1).select("ring", "ring")
    )
    pairs = _compare_pivots(candidates, sets)
    for side in ("left", "right"):
        pairs = pairs.join(
            rings.select(
                F.col("ring").alias(side), F.struct("*").alias(f"{side}_ring")
            ),
            side,
        )

    max_distance = 1 - percent / 100
    radius_sum = F.col("left_ring.radius") + F.col("right_ring.radius") + _EPSILON
    pairs = stage(pairs.where(F.col("distance") - radius_sum <= max_distance))
    longest_hop = (
        F.greatest("left_ring.radius", "distance", "right_ring.radius") + _EPSILON
    )
    skip_verification = (
        F.col("distance") + radius_sum if count_links else longest_hop
    ) <= max_distance
    members = join_group_aggregates(
        members.drop("prefix"), rings, ["ring"], size="sets"
    )
    inferred_links = _link_fully_connected_rings(
        pairs.where(skip_verification), members
    )
    return stage(
        inferred_links.union(
            _find_links_in_tiles(pairs.where(~skip_verification), members, percent)
        )
    )
