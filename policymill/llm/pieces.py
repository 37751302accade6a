"""SentencePiece subword sampling, using forward filtering and backward sampling over the piece lattice.

A segmentation is sampled with probability proportional to the product of its piece probabilities, each raised to
the power `alpha` (Kudo, "Subword Regularization", ACL 2018). No piece can span a byte pair that never occurs in the
vocabulary, so the lattice splits at those pairs into independent chunks, mostly words. The forward pass runs once per
distinct chunk in a batch, and the backward pass once per occurrence. Each random draw depends only on the seed, the
row key and the position in the text, so results are deterministic across repartitioning and task retries.

Text is never normalised, and bytes that no piece covers fall back to byte pieces, so decoding is lossless. Encoding
and decoding each take a single scan with no shuffle; only the vocabulary is broadcast.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from policymill.functions.columns import column
from policymill.llm.batches import (
    Batches,
    build_binary_array,
    to_byte_buffer,
    build_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    slice_batches,
    append_columns,
)
from policymill.operators.frames import require_columns

_SPACE_MARK = "▁"
_SPACE = ord(" ")
_SLICE_BYTES = 512 * 1024
# Low enough that a byte fallback piece is never sampled where a regular piece matches.
_BYTE_LOG_WEIGHT = -1000.0
_COUNTER_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PieceVocabulary:
    """A model's piece bytes and log probabilities (NaN for byte and control pieces), indexed by piece id."""

    spellings: list[bytes]
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    leading_space: bool

    @classmethod
    def load(cls, model_file: str) -> "PieceVocabulary":
        """Load a SentencePiece model, which must have byte fallback.

        Unigram model scores are already log probabilities. BPE model scores are merge ranks, which are converted to
        probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(model.is_byte(byte_ids)):
            raise ValueError(
                f"{model_file} has no byte pieces, so it can't encode every text without loss"
            )
        ids = list(range(model.vocab_size()))
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        is_special = np.any([check(ids) for check in special_checks], axis=0)
        piece_bytes = [
            b"" if skip else piece.replace(_SPACE_MARK, " ").encode()
            for piece, skip in zip(model.id_to_piece(ids), is_special)
        ]
        for value, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([value])

        scores = np.array(model.get_score(ids))[~is_special]
        if np.array_equal(scores, np.round(scores)):
            zipf_weights = 1 / pd.Series(-scores).rank(method="min").to_numpy()
            scores = np.log(zipf_weights / zipf_weights.sum())
        log_probabilities = np.full(len(ids), np.nan)
        log_probabilities[~is_special] = scores
        return cls(
            piece_bytes,
            log_probabilities,
            np.array(byte_ids),
            model.normalize("a").startswith(_SPACE_MARK),
        )

    @cached_property
    def trie(self) -> "_SuffixTrie":
        """The suffix trie used to match regular (non-special) pieces."""
        return _SuffixTrie(
            {
                int(i): self.spellings[i]
                for i in np.flatnonzero(~np.isnan(self.log_probabilities))
            }
        )

    @cached_property
    def _spelling_array(self) -> pa.Array:
        return pa.array(self.spellings, pa.large_binary())

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes. A null list decodes to null; control and null ids are skipped."""
        content, piece_offsets = to_byte_buffer(
            self._spelling_array.take(id_lists.flatten())
        )
        offsets = piece_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = build_binary_array(content, offsets)
        if self.leading_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return pc.if_else(id_lists.is_valid(), texts, None).cast(pa.binary())


class _SuffixTrie:
    """A trie of reversed pieces, plus a lookup table of the byte pairs that occur within any piece."""

    def __init__(self, pieces: dict[int, bytes]):
        # A node's id is its index in `transitions` plus one; the root is 0.
        transitions: dict[int, int] = {}
        piece_by_node: dict[int, int] = {}
        for piece_id, piece_bytes in pieces.items():
            node = 0
            for value in reversed(piece_bytes):
                node = transitions.setdefault(node << 8 | value, len(transitions) + 1)
            piece_by_node[node] = piece_id
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[list(piece_by_node)] = list(piece_by_node.values())
        self.joins = np.zeros(1 << 16, bool)
        self.joins[
            [
                left << 8 | right
                for piece in pieces.values()
                for left, right in zip(piece, piece[1:])
            ]
        ] = True

    def matches(self, content: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray):
        """Yield (length, indices into `ends`, piece ids) for the pieces ending there, from length 1 to `max_lengths`."""
        active = np.arange(len(ends), dtype=np.int32)
        nodes = np.zeros(len(ends), np.int64)
        length = 0
        while len(active):
            length += 1
            nodes = (
                self._steps.get_indexer(nodes << 8 | content[ends[active] - length]) + 1
            )
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            yield length, active[matched], piece_ids[matched]
            still_active = np.flatnonzero((nodes > 0) & (max_lengths[active] > length))
            active = active[still_active]
            nodes = nodes[still_active]


class _Lattice:
    """The segmentation lattices of distinct chunks, after the forward pass.

    A node is the position after a byte in a chunk. Nodes are ordered by that byte's depth in its chunk, so each step
    of the forward pass is vectorised across all chunks. Every chunk starts at node -1. A node's incoming edges are
    stored contiguously, longest first, and `chance` is the probability of an edge given that a path reaches its node.
    """

    def __init__(self, vocabulary: PieceVocabulary, alpha: float, chunks: pa.Array):
        content, offsets = to_byte_buffer(chunks)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        level_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        level_offsets = lengths_to_offsets(level_sizes)
        depth = np.repeat(
            np.arange(1, len(level_sizes) + 1, dtype=np.int32), level_sizes
        )
        chunk_rank = concat_ranges(np.zeros_like(level_sizes), level_sizes)
        ends = offsets[longest_first][chunk_rank] + depth
        self.last_node = np.empty(len(lengths), np.int64)
        self.last_node[longest_first] = level_offsets[
            lengths[longest_first] - 1
        ] + np.arange(len(lengths))

        matches = list(vocabulary.trie.matches(content, ends, depth))
        single_byte_ids = vocabulary.byte_ids[content[ends - 1]]
        single_byte_ids[matches[0][1]] = matches[0][2]
        matches[0] = 1, np.arange(len(ends)), single_byte_ids
        in_degrees = np.zeros(len(ends), np.int32)
        for _, nodes, _ in matches:
            in_degrees[nodes] += 1

        self.first_edge = lengths_to_offsets(in_degrees)
        self.piece, self.length, self.source = np.empty(
            (3, self.first_edge[-1]), np.int32
        )
        write_offsets = self.first_edge[1:].copy()
        for length, nodes, piece_ids in matches:
            write_offsets[nodes] = edges = write_offsets[nodes] - 1
            source_depth = depth[nodes] - length
            self.piece[edges], self.length[edges] = piece_ids, length
            self.source[edges] = np.where(
                source_depth > 0,
                level_offsets[source_depth - 1] + chunk_rank[nodes],
                -1,
            )

        log_weights = np.nan_to_num(
            alpha * vocabulary.log_probabilities, nan=_BYTE_LOG_WEIGHT * max(alpha, 1)
        )
        self.chance = self._filter_forward(
            log_weights[self.piece], in_degrees, level_offsets.tolist()
        )

    def _filter_forward(
        self, edge_values: np.ndarray, in_degrees: np.ndarray, level_offsets: list[int]
    ) -> np.ndarray:
        """Convert edge log weights to conditional probabilities in place."""
        log_mass = np.zeros(len(in_degrees) + 1)
        for start, end in zip(level_offsets, level_offsets[1:]):
            edges = slice(self.first_edge[start], self.first_edge[end])
            group_offsets = self.first_edge[start:end] - edges.start
            scores = log_mass[self.source[edges]] + edge_values[edges]
            max_scores = np.maximum.reduceat(scores, group_offsets)
            masses = np.exp(scores - max_scores.repeat(in_degrees[start:end]))
            totals = np.add.reduceat(masses, group_offsets)
            log_mass[start:end] = max_scores + np.log(totals)
            edge_values[edges] = masses / totals.repeat(in_degrees[start:end])
        return edge_values

    def draw_edges(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample one incoming edge per node: the first whose cumulative probability exceeds the uniform draw."""
        edges = self.first_edge[nodes]
        last_edges = self.first_edge[nodes + 1] - 1
        residuals = uniforms - self.chance[edges]
        pending = np.flatnonzero((residuals >= 0) & (edges < last_edges))
        while len(pending):
            edges[pending] = next_edges = edges[pending] + 1
            residuals[pending] = next_residuals = (
                residuals[pending] - self.chance[next_edges]
            )
            pending = pending[
                (next_residuals >= 0) & (next_edges < last_edges[pending])
            ]
        return edges


def _sample_piece_ids(
    vocabulary: PieceVocabulary, alpha: float, texts: pa.Array, seeds: np.ndarray
) -> pa.Array:
    """Sample one list of piece ids per text."""
    content, offsets = to_byte_buffer(texts)
    if vocabulary.leading_space:
        non_empty = np.diff(offsets) > 0
        content = np.insert(content, offsets[:-1][non_empty], _SPACE)
        offsets = offsets + lengths_to_offsets(non_empty)
    piece_ending_at = np.full(len(content) + 1, -1, np.int32)

    if len(content):
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.trie.joins[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = build_binary_array(content, chunk_offsets).dictionary_encode()
        lattice = _Lattice(vocabulary, alpha, chunks.dictionary)

        nodes = lattice.last_node[chunks.indices.to_numpy()]
        positions = chunk_offsets[1:]
        stream_seeds = (
            seeds.view(np.uint64) - offsets[:-1].view(np.uint64) * _COUNTER_STEP
        )
        stream_seeds = np.repeat(
            stream_seeds, np.diff(np.searchsorted(chunk_offsets, offsets))
        )
        while len(nodes):
            uniforms = (
                splitmix64(stream_seeds + positions.view(np.uint64) * _COUNTER_STEP)
                >> 11
            ).view(np.int64) * 2.0**-53
            edges = lattice.draw_edges(nodes, uniforms)
            piece_ending_at[positions] = lattice.piece[edges]
            nodes = lattice.source[edges]
            positions = positions - lattice.length[edges]
            still_active = np.flatnonzero(nodes >= 0)
            nodes = nodes[still_active]
            positions = positions[still_active]
            stream_seeds = stream_seeds[still_active]

    piece_ends = np.flatnonzero(piece_ending_at >= 0)
    return build_list_array(
        piece_ending_at[piece_ends],
        np.searchsorted(piece_ends, offsets, "right"),
        texts.is_null(),
    )


def encode(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    alpha: float = 0.2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample a segmentation of each text, returning `doc_id`, `piece_ids`, `n_pieces` and a `lossless` round-trip flag.

    An `alpha` of 0 samples segmentations uniformly; large values approach the most probable one. Use a different `seed`
    for each epoch. Each input row produces one output row, and duplicate rows get the same result. An empty text has no
    pieces. A null text has null `piece_ids` and 0 pieces. A null id is hashed into a seed like any other id. Each task
    processes 512 KB at a time, or one whole text if that is longer. Other columns are ignored, and empty input returns
    no rows.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, limit=_SLICE_BYTES):
            ids = _sample_piece_ids(
                broadcast_vocab.value, alpha, batch["text"], batch["seed"].to_numpy()
            )
            yield append_columns(
                batch.select(["doc_id"]),
                piece_ids=ids,
                n_pieces=pc.list_value_length(ids).fill_null(0).cast(pa.int64()),
                lossless=pc.equal(
                    broadcast_vocab.value.spell(ids), batch["text"]
                ).fill_null(True),
            )

    rows = require_columns(docs, [id_column, text_column]).select(
        column(id_column).alias("doc_id"),
        column(text_column).cast("string").cast("binary").alias("text"),
        F.xxhash64(F.lit(seed), column(id_column)).alias("seed"),
    )
    return map_batches(
        rows,
        encode_batches,
        ["doc_id"],
        "piece_ids array<int>, n_pieces bigint, lossless boolean",
    )


def decode(
    encoded: DataFrame,
    vocabulary: PieceVocabulary,
    id_column: str = "doc_id",
    pieces_column: str = "piece_ids",
) -> DataFrame:
    """Decode piece ids, returning `doc_id` and `text`. Null decodes to null; an out-of-vocabulary id raises an error."""
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "piece_ids"):
            yield append_columns(
                batch.select(["doc_id"]),
                text=broadcast_vocab.value.spell(batch["piece_ids"]),
            )

    rows = encoded.select(
        column(id_column).alias("doc_id"), column(pieces_column).alias("piece_ids")
    )
    return map_batches(rows, decode_batches, ["doc_id"], "text binary").withColumn(
        "text", F.col("text").cast("string")
    )
