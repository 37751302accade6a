"""A BM25 inverted index that finds all documents above a threshold using block-max WAND, vectorized across queries.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", SIGIR 2011.
"""

import numpy as np
import pandas as pd

from policymill.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from policymill.llm.words import Tokens

_SATURATION, _LENGTH_EFFECT = 1.2, 0.75
_BLOCK_POSTINGS = 16
# Weights are stored as fixed-point integers with this scale, so sums and bounds are exact.
_SCORE_SCALE = 2**24


class Bm25Index:
    """Scores documents by BM25 over the query's distinct terms, normalized by each document's maximum score."""

    def __init__(
        self,
        docs: Tokens,
        doc_frequencies: pd.Series,
        collection_size: int,
        avg_doc_length: float,
    ):
        """Index `docs`, a subset of a collection in which `doc_frequencies[term]` documents contain each term."""
        self._end = len(docs.counts)
        token_ids, terms = pd.factorize(docs.values.view(np.int64))
        self._terms = pd.Index(terms)
        posting_keys, term_freq = np.unique(
            self._key(token_ids, docs.owners), return_counts=True
        )
        term_id, doc_id = np.divmod(posting_keys, self._end + 1)

        doc_freq = doc_frequencies.loc[terms].to_numpy()[term_id]
        idf = np.log(1 + (collection_size - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = _SATURATION * (
            1 - _LENGTH_EFFECT + _LENGTH_EFFECT * docs.counts[doc_id] / avg_doc_length
        )
        weights = idf * term_freq * (_SATURATION + 1) / (term_freq + length_norm)
        normalized_weights = np.ceil(
            _SCORE_SCALE * weights / np.bincount(doc_id, weights)[doc_id]
        ).astype(np.int64)

        # Every posting list ends with a sentinel posting for document `_end`, which marks an exhausted cursor.
        list_ends = np.cumsum(np.bincount(term_id, minlength=len(terms)))
        self._keys = np.insert(
            posting_keys, list_ends, self._key(np.arange(len(terms)), self._end)
        )
        self._weights = np.insert(normalized_weights, list_ends, 0)
        term_id, self._entries = np.divmod(self._keys, self._end + 1)
        self._list_starts = find_run_starts(term_id)
        lengths = np.bincount(term_id)
        block_starts = np.flatnonzero(
            concat_ranges(np.zeros_like(lengths), lengths) % _BLOCK_POSTINGS == 0
        )
        block_id = offsets_to_parent_indices(np.append(block_starts, len(term_id)))
        self._list_max = np.maximum.reduceat(self._weights, self._list_starts)[term_id]
        self._block_max = np.maximum.reduceat(self._weights, block_starts)[block_id]
        self._block_last = np.maximum.reduceat(self._entries, block_starts)[block_id]

    def _key(self, major_key: np.ndarray, doc_id: np.ndarray | int) -> np.ndarray:
        return major_key * (self._end + 1) + doc_id

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return the id of each term, or -1 if it is not in the index."""
        return self._terms.get_indexer(terms.view(np.int64))

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return all (query id, document id, score) hits at or above `threshold`, given (query id, term id) pairs."""
        min_score = max(int(threshold * _SCORE_SCALE), 1)
        query_term_keys = np.sort(queries * len(self._terms) + terms)
        query_id, term_id = np.divmod(
            query_term_keys[find_run_starts(query_term_keys)], max(len(self._terms), 1)
        )
        cursor = self._list_starts[term_id]
        hits = []
        while len(query_id):
            order = np.argsort(
                self._key(query_id, self._entries[cursor]), kind="stable"
            )
            query_id, cursor = query_id[order], cursor[order]
            starts = find_run_starts(query_id)
            group = offsets_to_parent_indices(np.append(starts, len(query_id)))
            doc_id = self._entries[cursor]

            # The pivot is the first document where the posting lists' cumulative upper bound reaches the threshold.
            upper_bounds = lengths_to_offsets(self._list_max[cursor])
            can_reach_threshold = (
                upper_bounds[1:] - upper_bounds[starts][group] >= min_score
            )
            pivot = np.minimum.reduceat(
                np.where(can_reach_threshold, doc_id, self._end), starts
            )
            has_pivot = pivot < self._end
            up_to_pivot = (doc_id <= pivot[group]) & has_pivot[group]
            cursor[up_to_pivot] = self._seek(
                cursor[up_to_pivot], pivot[group[up_to_pivot]]
            )

            # Score the pivot only if its block-max bound also reaches the threshold; otherwise skip past those blocks.
            is_candidate = (
                np.add.reduceat(self._block_max[cursor] * up_to_pivot, starts)
                >= min_score
            )
            matched = np.flatnonzero(
                is_candidate[group] & (self._entries[cursor] == pivot[group])
            )
            scores = np.bincount(
                group[matched], self._weights[cursor[matched]], len(starts)
            )
            is_hit = scores >= min_score
            hits += zip(
                query_id[starts[is_hit]].tolist(),
                pivot[is_hit].tolist(),
                np.minimum(scores[is_hit] / _SCORE_SCALE, 1),
            )

            skip_target = np.minimum.reduceat(
                np.where(up_to_pivot, self._block_last[cursor] + 1, doc_id), starts
            )
            target = np.where(is_candidate, pivot + 1, skip_target).clip(max=self._end)
            cursor[up_to_pivot] = self._seek(
                cursor[up_to_pivot], target[group[up_to_pivot]]
            )
            is_active = has_pivot[group] & (self._entries[cursor] < self._end)
            query_id = query_id[is_active]
            cursor = cursor[is_active]
        return hits

    def _seek(self, cursor: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
        """Return the position of the first posting at or after `doc_id` in each cursor's posting list."""
        return np.searchsorted(
            self._keys, self._keys[cursor] - self._entries[cursor] + doc_id
        )
