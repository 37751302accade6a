import random
from collections import Counter

import pytest

from policymill.llm.near_duplicates import (
    keep_first_per_group,
    find_near_duplicate_groups,
)
from policymill.llm.set_join import set_similarity_join
from tests.llm.plain import EDGE_CASE_DOCS, compute_jaccard_components, generate_words
from tests.support import make_df, collect_sorted_rows


def found(docs_df, shingle_size: int, threshold_percent: int) -> Counter:
    return Counter(
        collect_sorted_rows(
            find_near_duplicate_groups(docs_df, shingle_size, threshold_percent)[
                "doc_id", "n_shingles", "component_id", "n_links"
            ]
        )
    )


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randint(0, len(words))
        words[position : position + rng.randint(0, 2)] = generate_words(
            rng, rng.randint(0, 2)
        )
    return words


def generate_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate near-duplicates by randomly editing earlier texts; a third of the base texts share a boilerplate passage."""
    rng = random.Random(seed)
    boilerplate = generate_words(rng, 60)
    texts = [
        generate_words(rng, rng.choice([1, 3, 8, 40, 200])) + boilerplate * (n % 3 == 0)
        for n in range(90)
    ]
    for _ in range(500):
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.choice([0, 1, 1, 2, 6]))
        )
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 40), (3, 100)])
def test_groups_and_link_counts_match_brute_force(table, size, percent):
    rows = [*generate_near_duplicate_corpus(size), *EDGE_CASE_DOCS]
    assert found(table(rows), size, percent) == compute_jaccard_components(
        rows, size, percent
    )


def test_groups_are_unchanged_when_link_counting_is_disabled(table):
    rows = [*generate_near_duplicate_corpus(9), *EDGE_CASE_DOCS]
    groups_df = find_near_duplicate_groups(table(rows), count_links=False)[
        "doc_id", "n_shingles", "component_id"
    ]
    assert Counter(collect_sorted_rows(groups_df)) == Counter(
        row[:3] for row in compute_jaccard_components(rows, 5, 80).elements()
    )


def test_tiling_large_group_near_threshold_preserves_all_links(table):
    rng = random.Random(7)
    base_words = generate_words(rng, 110)
    rows = [
        (
            n,
            " ".join(
                apply_random_edits(rng, base_words, rng.choice([0, 1, 1, 1, 1, 2]))
            ),
        )
        for n in range(2000)
    ]
    assert found(table(rows), 4, 85) == compute_jaccard_components(rows, 4, 85)


def test_similarity_join_output_is_linear_in_near_duplicate_group_size(spark):
    group_size = 20_000
    rows = [
        (set_id, [*range(40), 1000 + set_id], 41, 1) for set_id in range(group_size)
    ]
    links_df = set_similarity_join(
        make_df(
            spark, rows, "set bigint, tokens array<bigint>, size bigint, copies bigint"
        ),
        80,
    )
    assert links_df.count() < 2 * group_size
    assert collect_sorted_rows(
        links_df.groupBy("set").sum("links").groupBy("sum(links)").count()
    ) == [(group_size - 1, group_size)]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(table):
    def build_text(*spans: range) -> str:
        return " ".join(f"w{word_id}" for span in spans for word_id in span)

    long_text_spans = (
        [range(100, 200_100)],
        [range(100, 200_000)],
        [range(100, 150_000), range(300_000, 350_000)],
    )
    rows = list(
        enumerate(
            [
                build_text(range(20)),
                build_text(range(17)),
                build_text(range(4, 20)),
                *(build_text(*spans) for spans in long_text_spans),
            ]
        )
    )
    assert [
        component_id for _, _, component_id, _ in sorted(found(table(rows), 1, 85))
    ] == [0, 0, 2, 3, 3, 5]


def test_deduplication_keeps_one_row_per_group(table):
    docs_df = table(
        [
            *EDGE_CASE_DOCS,
            (3, "SAID twice in the same words"),
            (5, "x"),
            (5, "x"),
            (7, "a row without an id"),
        ]
    )
    deduplicated_df = keep_first_per_group(docs_df, find_near_duplicate_groups(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for doc_id, *_ in collect_sorted_rows(deduplicated_df)] == [
        None,
        3,
        5,
        7,
        9001,
        9002,
        9003,
        9004,
        9005,
    ]


def test_empty_input_returns_no_rows(table):
    assert (
        keep_first_per_group(table([]), find_near_duplicate_groups(table([]))).count()
        == 0
    )
