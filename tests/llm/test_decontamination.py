import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from policymill.llm.batches import lengths_to_offsets
from policymill.llm.bm25 import Bm25Index
from policymill.llm.decontamination import (
    LeakCriteria,
    find_leaks,
    flag_contaminated_documents,
)
from policymill.llm.words import Tokens
from tests.llm.plain import EDGE_CASE_DOCS, generate_words
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def tokens(term_lists: list[list[int]]) -> Tokens:
    return Tokens(
        np.concatenate(term_lists).astype(np.uint64),
        lengths_to_offsets([len(terms) for terms in term_lists]),
    )


@pytest.mark.parametrize("threshold", [0.05, 0.31, 0.62, 0.99])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = random.Random(3)
    entries = [
        [int(300 ** rng.random()) for _ in range(rng.randint(1, 25))]
        for _ in range(700)
    ]
    queries = [
        [int(400 ** rng.random()) for _ in range(rng.randint(1, 80))] for _ in range(60)
    ]
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean([len(e) for e in entries])

    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / avg_length)
        weights = {
            term: math.log(1 + (700 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * count
            * 2.2
            / (count + length_norm)
            for term, count in Counter(entry).items()
        }
        normalized_scores = [
            sum(weights.get(term, 0) for term in set(query)) / sum(weights.values())
            for query in queries
        ]
        expected |= {
            (query_id, entry_id): score
            for query_id, score in enumerate(normalized_scores)
            if score >= threshold
        }

    index = Bm25Index(tokens(entries), pd.Series(doc_freqs), 700, avg_length)
    query_tokens = tokens(queries)
    term_ids = index.term_numbers(query_tokens.values)
    hits = index.search(
        query_tokens.owners[term_ids >= 0], term_ids[term_ids >= 0], threshold
    )
    assert len(hits) == len(expected) > 0
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("shard_bytes", [1_000_000, 4000])
def test_finds_leaks_regardless_of_position_case_and_punctuation(table, shard_bytes):
    rng = random.Random(4)
    items = [generate_words(rng, size) for size in [12, 30, 60, 97, 500] * 4]
    rows, injected_leaks = [], set()
    for doc_id in range(400):
        words = generate_words(rng, 400)
        if doc_id % 2:
            item = list(items[doc_id // 2 % len(items)])
            item[len(item) // 2] = "changed"
            words[doc_id:doc_id] = (
                [f"{word.upper()}," for word in item] if doc_id % 3 else item
            )
            injected_leaks.add((doc_id, doc_id // 2 % len(items)))
        rows.append((doc_id, " ".join(words)))
    rows.append((400, " ".join(generate_words(rng, 500_000) + items[0])))
    rows.append((401, " ".join(sorted(items[2]))))
    benchmark_df = table(
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)], ITEMS_SCHEMA
    )
    leaks_df = find_leaks(table(rows), benchmark_df, shard_bytes=shard_bytes)
    assert collect_sorted_rows(leaks_df.select("doc_id", "item_id")) == sorted(
        injected_leaks | {(400, 0)}
    )


def test_detects_long_excerpt_from_any_offset_in_item(table):
    rng = random.Random(5)
    item = generate_words(rng, 500)
    starts = range(0, 301, 10)
    texts = [
        generate_words(rng, 50 + start)
        + item[start : start + 200]
        + generate_words(rng, 300)
        for start in starts
    ]
    # Neither a short excerpt nor an item's repetitive padding counts as a leak.
    padded_item = generate_words(rng, 200) + ["0"] * 300
    texts += [
        generate_words(rng, 100) + item[100:120],
        generate_words(rng, 100) + ["0"] * 300,
    ]
    docs_df = table([(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)])
    leaks_df = find_leaks(
        docs_df, table([(1, " ".join(item)), (2, " ".join(padded_item))], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(
        leaks_df.select("doc_id", "item_id", "question_overlap")
    ) == [(doc_id, 1, pytest.approx(0.4, abs=0.03)) for doc_id in range(len(starts))]


def test_long_excerpt_counts_only_toward_its_source_field(table):
    rng = random.Random(6)
    question = generate_words(rng, 500)
    answer = generate_words(rng, 500)
    items_df = table(
        [(1, " ".join(question), " ".join(answer))],
        "item_id bigint, question string, answer string",
    )
    excerpts = [question[300:] + answer[:200], question[300:], answer[:200]]
    docs_df = table(
        [(doc_id, " ".join(words)) for doc_id, words in enumerate(excerpts)]
    )
    assert collect_sorted_rows(
        find_leaks(docs_df, items_df, "question", "answer").select("doc_id")
    ) == [(0,)]


def test_checks_question_and_answer_overlap_separately(table):
    # Synthetic quiz item.
    question = "Which river runs through the old town of Velmora and past its harbour?"
    items_df = table(
        [(1, question, "the Ansel")], "item_id bigint, question string, answer string"
    )
    docs_df = table(
        [
            (1, f"Quiz. {question} It is the Ansel!"),
            (2, f"{question} Nobody knows."),
            (3, "the Ansel"),
        ]
    )

    def collect_leaks(criteria: LeakCriteria) -> list[tuple]:
        leaks_df = find_leaks(docs_df, items_df, "question", "answer", criteria)
        return collect_sorted_rows(
            leaks_df.select("doc_id", "question_overlap", "answer_overlap")
        )

    assert collect_leaks(LeakCriteria()) == [(1, 1.0, 1.0)]
    assert collect_leaks(LeakCriteria(answer_overlap=0)) == [
        (1, 1.0, 1.0),
        (2, 1.0, 0.0),
    ]


def test_handles_edge_case_documents_and_items(table):
    duplicate_item = (1, "said twice in the same words")
    items_df = table(
        [
            duplicate_item,
            duplicate_item,
            (2, None),
            (3, ""),
            (4, "same id"),
            (None, "a row without an id"),
        ],
        ITEMS_SCHEMA,
    )
    flags_df = flag_contaminated_documents(
        table(EDGE_CASE_DOCS), find_leaks(table(EDGE_CASE_DOCS), items_df)
    )
    assert flags_df.count() == len(EDGE_CASE_DOCS)
    assert collect_sorted_rows(flags_df.where("contaminated")) == [
        (None, True, [], 1.0),
        *[(9004, True, [1], 1.0)] * 2,
    ]


def test_empty_input_returns_no_leaks(table):
    assert find_leaks(table(EDGE_CASE_DOCS), table([], ITEMS_SCHEMA)).count() == 0
    assert (
        find_leaks(
            table([]), table([(1, "one two three four five")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
