"""Detect test items in training documents using BM25 retrieval followed by a question and answer overlap check.

Items are indexed by word bigrams, and every passage of every document is a query. Passages overlap by half, and long
items are indexed in chunks of at most half a passage, so any chunk that occurs in a document is fully contained in
some passage. Case and punctuation are ignored. Documents are only scanned, never shuffled. Items are broadcast in
shards of a measured, bounded size, with one scan per shard; term statistics are computed over all items.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from policymill.functions.columns import column
from policymill.llm.batches import (
    Batches,
    build_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    append_columns,
)
from policymill.llm.bm25 import Bm25Index
from policymill.llm.documents import ROW_KEY, select_text_rows
from policymill.llm.words import Tokens, split_words
from policymill.operators.frames import union_all
from policymill.operators.joins import join_lookup
from policymill.sources.scratch import stage

_TERM_NGRAM_SIZE = 2
_OVERLAP_NGRAM_SIZE = 3
_HALF_PASSAGE = 96
_LEAKS_SCHEMA = (
    "item_id bigint, bm25_share double, question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for reporting a test item as leaked.

    An item is retrieved when a passage reaches `bm25_share` of the BM25 score of one of the item's chunks against
    itself. Overlap is the fraction of the question's or answer's distinct word trigrams that occur around that
    passage; an answer shorter than a trigram must match in full. A long question or answer also passes if any window
    of 96 consecutive distinct trigrams meets the threshold, so an excerpt is detected regardless of the total length;
    the reported overlap still covers the full text. Set `answer_overlap` to 0 to detect questions without their
    answers. Items with fewer than `min_words` words are indistinguishable from chance matches and are never reported.
    """

    bm25_share: float = 0.4
    question_overlap: float = 0.5
    answer_overlap: float = 0.5
    min_words: int = 5


def _chunk_items(items: pa.RecordBatch, min_words: int) -> tuple[Tokens, np.ndarray]:
    """Split each item's terms into even chunks of at most half a passage. Return the chunks and their item indices."""
    words = split_words(items["text"], loosely=True)
    terms = words.first(words.counts * (words.counts >= min_words)).ngrams(
        _TERM_NGRAM_SIZE
    )
    num_chunks = -(-terms.counts // _HALF_PASSAGE)
    item_idx = np.repeat(np.arange(items.num_rows), num_chunks)
    starts = (
        terms.offsets[item_idx]
        + concat_ranges(np.zeros_like(num_chunks), num_chunks)
        * terms.counts[item_idx]
        // num_chunks[item_idx]
    )
    return Tokens(terms.values, np.append(starts, len(terms.values))), item_idx


def _compute_overlap(
    words: np.ndarray, context: np.ndarray, threshold: float
) -> tuple[float | None, bool]:
    """Return a question's or answer's overlap, and whether it or any half-passage window of it meets `threshold`."""
    if not len(words):
        return None, True
    tokens = Tokens(
        np.concatenate([words, context]), lengths_to_offsets([len(words), len(context)])
    )
    ngrams = tokens.ngrams(min(len(words), _OVERLAP_NGRAM_SIZE))
    item_ngrams = dict.fromkeys(ngrams.of(0).tolist())
    context_ngrams = set(ngrams.of(1).tolist())
    cum_matches = lengths_to_offsets([ngram in context_ngrams for ngram in item_ngrams])
    overlap = int(cum_matches[-1]) / len(item_ngrams)
    window = min(len(item_ngrams), _HALF_PASSAGE)
    return (
        overlap,
        max(overlap, int((cum_matches[window:] - cum_matches[:-window]).max()) / window)
        >= threshold,
    )


class _ItemShard:
    """A shard of test items with its BM25 index."""

    def __init__(
        self,
        items: pa.RecordBatch,
        criteria: LeakCriteria,
        doc_freqs: pd.Series,
        size: int,
        length: float,
    ):
        self.criteria = criteria
        self.ids = items["item_id"].to_pylist()
        self.questions, self.answers = (
            split_words(items[name], loosely=True) for name in ("question", "answer")
        )
        chunks, self.item_of_piece = _chunk_items(items, criteria.min_words)
        self.index = Bm25Index(chunks, doc_freqs, size, length)

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], tuple]:
        """Map (text index, item index) to the overlaps and score of the best passage that meets the criteria."""
        words = split_words(texts, loosely=True)
        best = {}
        for text_idx, passage_start, item_idx, score in self._retrieve(words):
            question = self.questions.of(item_idx)
            answer = self.answers.of(item_idx)
            margin = len(question) + len(answer)
            context = words.of(text_idx)[
                max(passage_start - margin, 0) : passage_start
                + 2 * _HALF_PASSAGE
                + margin
            ]
            question_overlap, has_question = _compute_overlap(
                question, context, self.criteria.question_overlap
            )
            answer_overlap, has_answer = _compute_overlap(
                answer, context, self.criteria.answer_overlap
            )
            if has_question and has_answer:
                best[text_idx, item_idx] = max(
                    (question_overlap, answer_overlap, score),
                    best.get((text_idx, item_idx), ()),
                )
        return best

    def _retrieve(self, words: Tokens) -> Iterator[tuple[int, int, int, float]]:
        terms = words.ngrams(_TERM_NGRAM_SIZE)
        term_ids = self.index.term_numbers(terms.values)
        positions = np.flatnonzero(term_ids >= 0)
        text_idx = np.searchsorted(terms.offsets, positions, "right") - 1
        half_idx = (positions - terms.offsets[text_idx]) // _HALF_PASSAGE

        # Passage n of a text spans half-passages n and n + 1.
        num_passages = np.maximum(-(-terms.counts // _HALF_PASSAGE) - 1, 1)
        offsets = lengths_to_offsets(num_passages)
        passage_ids = [
            offsets[text_idx] + (half_idx - shift).clip(0, num_passages[text_idx] - 1)
            for shift in (0, 1)
        ]
        hits = self.index.search(
            np.concatenate(passage_ids),
            np.tile(term_ids[positions], 2),
            self.criteria.bm25_share,
        )
        for passage_id, chunk_idx, score in hits:
            doc_idx = int(np.searchsorted(offsets, passage_id, "right")) - 1
            yield doc_idx, (passage_id - offsets[doc_idx]) * _HALF_PASSAGE, int(
                self.item_of_piece[chunk_idx]
            ), score


def _iter_item_shards(
    items: DataFrame, criteria: LeakCriteria, shard_bytes: int
) -> Iterator[_ItemShard]:
    """Yield at least one shard, collecting only one shard's items to the driver at a time."""
    num_shards = max(
        ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / shard_bytes),
        1,
    )
    items = stage(
        items.distinct().withColumn(
            "shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        )
    )

    def extract_chunk_terms(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            terms, item_idx = _chunk_items(batch, criteria.min_words)
            distinct_terms = terms.as_sets()
            term_lists = build_list_array(
                distinct_terms.values.view(np.int64), distinct_terms.offsets
            )
            yield append_columns(
                batch.select(["shard"]).take(item_idx),
                length=terms.counts,
                terms=term_lists,
            )

    chunks = stage(
        map_batches(
            items, extract_chunk_terms, ["shard"], "length bigint, terms array<bigint>"
        )
    )
    num_chunks, avg_length = chunks.agg(F.count("*"), F.avg("length")).first()
    terms = chunks.select("shard", F.explode("terms").alias("term"))
    term_stats = terms.groupBy("term").agg(
        F.count("*").alias("holders"), F.collect_set("shard").alias("shards")
    )
    for shard_id in range(num_shards):
        shard_stats = (
            term_stats.where(F.array_contains("shards", shard_id))
            .select("term", "holders")
            .toArrow()
        )
        table = items.where(F.col("shard") == shard_id).toArrow()
        batch = pa.record_batch(
            [values.combine_chunks() for values in table.columns], table.column_names
        )
        doc_freqs = pd.Series(
            shard_stats["holders"].to_numpy(), shard_stats["term"].to_numpy()
        )
        yield _ItemShard(batch, criteria, doc_freqs, num_chunks, avg_length or 1)


def _scan_for_leaks(text_rows: DataFrame, shard: _ItemShard) -> DataFrame:
    shard_bc = text_rows.sparkSession.sparkContext.broadcast(shard)
    schema = to_arrow_schema(StructType.fromDDL(_LEAKS_SCHEMA))

    def scan_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            if leaks := shard_bc.value.leaks(batch["text"]):
                text_indices, item_indices = zip(*leaks)
                question_overlaps, answer_overlaps, scores = zip(*leaks.values())
                columns = (
                    [shard_bc.value.ids[idx] for idx in item_indices],
                    scores,
                    question_overlaps,
                    answer_overlaps,
                )
                leak_columns = {
                    field.name: pa.array(values, field.type)
                    for field, values in zip(schema, columns)
                }
                yield append_columns(
                    batch.select(ROW_KEY).take(list(text_indices)), **leak_columns
                )

    return map_batches(text_rows, scan_batches, ROW_KEY, _LEAKS_SCHEMA)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    question_column: str = "text",
    answer_column: str | None = None,
    criteria: LeakCriteria = LeakCriteria(),
    shard_bytes: int = 8 * 1024 * 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item: `doc_id`, `text_hash`, `item_id` and the `LeakCriteria` metrics.

    `items` must have an integer `item_id`. A question or answer that is missing, null or has no words gets a null
    overlap and isn't required to match. Items are deduplicated, but duplicate documents are each reported. Null and
    empty texts never match, and long texts are searched in full. Either table may be empty; other columns are ignored.
    """
    question, answer = (
        (
            F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))
            if name
            else F.lit("")
        )
        for name in (question_column, answer_column)
    )
    test_items = items.select(
        F.col("item_id").cast("bigint").alias("item_id"),
        question.alias("question"),
        answer.alias("answer"),
        F.concat_ws(" ", question, answer).alias("text"),
    )
    text_rows = select_text_rows(docs, id_column, text_column)
    return union_all(
        _scan_for_leaks(text_rows, shard)
        for shard in _iter_item_shards(test_items, criteria, shard_bytes)
    )


def flag_contaminated_documents(
    docs: DataFrame,
    leaks: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, the leaked `item_ids` and the maximum `overlap` per row of `docs`."""
    max_overlap = F.max(F.coalesce("question_overlap", "answer_overlap")).alias(
        "overlap"
    )
    doc_leaks = leaks.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), max_overlap
    )
    return join_lookup(
        select_text_rows(docs, id_column, text_column).select(*ROW_KEY),
        doc_leaks,
        ROW_KEY,
    ).select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("overlap").alias("overlap"),
    )
