"""Text scoring with prediction by partial matching (PPM), using a byte-context trie trained on a whole corpus.

Each byte is predicted from the longest context in which it was seen. Longer contexts back off through an escape, whose
count is the number of distinct bytes seen in that context (method C: Moffat, "Implementing the PPM Data Compression
Scheme", 1990). After an escape, those bytes are excluded from the shorter context. The root backs off to a uniform
distribution over bytes.

The trie is stored as a table with one row per node, so it scales with the corpus. A node has at most 256 children and
256 symbols, which bounds the size of every group. A node's symbols are a subset of its parent's, so the exclusion
adjustment is precomputed and stored with the node's escape probability.
"""

from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymill.llm.batches import to_byte_buffer
from policymill.llm.documents import select_text_rows
from policymill.llm.token_tables import (
    MAX_BROADCAST_KEYS,
    count_tokens,
    get_most_frequent_keys,
    sum_weights,
)
from policymill.llm.words import Tokens
from policymill.operators.joins import join_lookup
from policymill.sources.scratch import stage

MAX_ORDER = 6
_ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It marks the end of each text and pads the context before the first symbol.
_BOUNDARY = 0xFF
# Nodes up to this depth (at most 257) are hot join keys that appear on nearly every path, so they are broadcast.
_SHALLOW_DEPTH = 1


def _extract_byte_ngrams(texts: pa.Array, order: int, lower_case: bool) -> Tokens:
    """Pack each symbol and the `order` bytes before it into one big-endian integer."""
    content, offsets = to_byte_buffer(pc.ascii_lower(texts) if lower_case else texts)
    padded = np.insert(
        content, np.concatenate([np.zeros(7, np.int64), offsets[1:]]), _BOUNDARY
    )
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.ndarray(offsets[-1], ">u8", padded, strides=1).astype(np.uint64)
    for position in range(order):
        indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[indices] |= ~np.uint64(_ALPHABET_SIZE ** (position + 1) - 1)
    ngrams &= np.uint64(_ALPHABET_SIZE ** (order + 1) - 1)
    return Tokens(ngrams, offsets)


def _context_node_id(history: Column, depth: Column) -> Column:
    """Return the node id for the last `depth` bytes of `history`: those bytes prefixed with a 1 bit."""
    sentinel_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), depth * 8)
    return history.bitwiseAND(sentinel_bit - 1).bitwiseOR(sentinel_bit)


def _explode_context_nodes(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram `key` into one row per `node` from the root to its full context, and add its `symbol`."""
    exploded = ngrams.withColumn("depth", F.explode(F.lit(list(range(order + 1)))))
    return exploded.withColumns(
        {
            "node": _context_node_id(F.shiftright("key", 8), F.col("depth")),
            "symbol": F.col("key") % _ALPHABET_SIZE,
        }
    )


def _build_trie(counts: DataFrame, order: int) -> DataFrame:
    """Build one row per `node`: `depth`, symbol `counts`, `mass` (total count including escapes) and `log_escape`."""
    nodes = stage(
        _explode_context_nodes(counts, order)
        .groupBy("node", "depth", "symbol")
        .agg(F.sum("count").alias("count"))
        .groupBy("node", "depth")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("symbol", "count"))).alias(
                "counts"
            ),
            F.sum(F.col("count") + 1).alias("mass"),
        )
    )
    parents = nodes.select(
        F.col("node").alias("parent"), F.struct("counts", "mass").alias("above")
    )
    depth = F.col("depth")
    parent = F.col("above")
    symbols = F.map_keys("counts")
    excluded_count = F.aggregate(
        symbols,
        F.lit(0).cast("bigint"),
        lambda total, symbol: total + parent.counts[symbol],
    )
    unseen_fraction = 1 - F.size(symbols) / _ALPHABET_SIZE
    remaining_prob = F.when(depth == 0, unseen_fraction).otherwise(
        (parent.mass - excluded_count) / parent.mass
    )
    log_escape = F.log10(F.try_divide(F.size(symbols) / F.col("mass"), remaining_prob))
    children = nodes.withColumn(
        "parent", F.when(depth > 0, _context_node_id(F.col("node"), depth - 1))
    )
    return stage(
        children.join(parents, "parent", "left").select(
            *nodes.columns, log_escape.alias("log_escape")
        )
    )


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model: the `counts` of all byte n-grams of length `order` + 1, and the `trie` built from them."""

    counts: DataFrame
    trie: DataFrame
    order: int
    lower_case: bool

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        lower_case: bool = False,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "PpmModel":
        """Train on every byte of every row, with contexts of up to `order` bytes. `lower_case` lowercases A-Z."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")
        tokenize = partial(_extract_byte_ngrams, order=order, lower_case=lower_case)
        counts = count_tokens(select_text_rows(docs, id_column, text_column), tokenize)
        return cls(counts, _build_trie(counts, order), order, lower_case)

    def score(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        broadcast_keys: int = MAX_BROADCAST_KEYS,
    ) -> DataFrame:
        """Return each row's `doc_id`, `text_hash`, `score` (log10 probability of the whole text) and `bits_per_byte`.

        The end-of-text marker counts as one extra byte, so null and empty texts are scored too. Duplicate rows and null
        ids are preserved, other columns are ignored, and empty input returns no rows. A model trained on no rows
        scores 8 bits per byte.
        """
        tokenize = partial(
            _extract_byte_ngrams, order=self.order, lower_case=self.lower_case
        )
        frequent_keys = get_most_frequent_keys(self.counts, broadcast_keys)
        scores = sum_weights(
            select_text_rows(docs, id_column, text_column),
            tokenize,
            self._weigh,
            frequent_keys,
        )
        bits = -F.col("score") / log10(2)
        return scores.select(
            "doc_id",
            "text_hash",
            "score",
            (bits / F.col("n_tokens")).alias("bits_per_byte"),
        )

    def _weigh(self, ngrams: DataFrame) -> DataFrame:
        contexts = _explode_context_nodes(ngrams.select("key").distinct(), self.order)
        is_shallow = F.col("depth") <= _SHALLOW_DEPTH
        shallow_nodes = contexts.where(is_shallow).join(
            F.broadcast(self.trie.where(is_shallow).drop("depth")), "node", "left"
        )
        deep_nodes = contexts.where(~is_shallow).join(self.trie.drop("depth"), "node")

        count = F.try_element_at("counts", F.col("symbol"))
        symbol_log_prob = F.max_by(
            F.log10(count / F.col("mass")), F.when(count.isNotNull(), F.col("depth"))
        )
        escape_log_prob = F.zeroifnull(
            F.sum(F.when(count.isNull(), F.col("log_escape")))
        )
        weight = escape_log_prob + F.coalesce(
            symbol_log_prob, F.lit(-log10(_ALPHABET_SIZE))
        )
        weights = (
            shallow_nodes.unionByName(deep_nodes)
            .groupBy("key")
            .agg(weight.alias("weight"), symbol_log_prob.isNotNull().alias("known"))
        )
        return join_lookup(ngrams, weights, ["key"])
