import math
import random

import pytest

from policymill.llm.ppm import PpmModel
from policymill.llm.token_tables import get_most_frequent_keys
from policymill.llm.word_model import WordModel
from tests.llm.plain import EDGE_CASE_DOCS, ReferencePPMModel, generate_words
from tests.support import make_df, collect_sorted_rows

_rng = random.Random(2)
TRAINING_DOCS = [
    *((n, " ".join(generate_words(_rng, 40))) for n in range(40)),
    (40, "abracadabra"),
    (41, None),
    (42, "a"),
]
SCORING_DOCS = [
    *TRAINING_DOCS[30:],
    *EDGE_CASE_DOCS,
    (50, "abracadabrx"),
    (51, " ".join(generate_words(_rng, 300))),
]
SCORING_DOCS.append((52, "w1 x" * 700_000))


def test_reference_ppm_probabilities_sum_to_one():
    reference_model = ReferencePPMModel([text for _, text in TRAINING_DOCS], 3)
    for context in (b"abr", b"zzz", b" w1", b"xra", b"\xff\xff\xff"):
        assert sum(
            reference_model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, broadcast_keys", [(0, 1000), (2, 0), (4, 100), (6, 100_000)]
)
def test_ppm_scores_match_reference_regardless_of_broadcast_limit(
    table, order, broadcast_keys
):
    reference_model = ReferencePPMModel([text for _, text in TRAINING_DOCS], order)
    scores_df = PpmModel.fit(table(TRAINING_DOCS), order).score(
        table(SCORING_DOCS), broadcast_keys=broadcast_keys
    )
    expected = sorted(reference_model.score(text) for _, text in SCORING_DOCS)
    assert sorted(row.score for row in scores_df.collect()) == pytest.approx(
        expected, rel=1e-9
    )


def test_ppm_escape_excludes_symbols_from_higher_order_context(table):
    [row] = (
        PpmModel.fit(table([(1, "AB")]), order=1, lower_case=True)
        .score(table([(2, "a")]))
        .collect()
    )
    # P('a' | start) = 1/2. The end symbol escapes context 'a' with probability 1/2, then gets 1/(2 + 3) at order 0 with 'b' excluded.
    assert row.score == pytest.approx(math.log10(1 / 2 * 1 / 2 * 1 / 5))
    assert row.bits_per_byte == pytest.approx(math.log2(20) / 2)


def test_models_handle_empty_input(table):
    untrained_model = PpmModel.fit(table([]))
    bits_per_byte = [
        row.bits_per_byte
        for row in untrained_model.score(table(EDGE_CASE_DOCS)).collect()
    ]
    assert bits_per_byte == pytest.approx([8] * len(EDGE_CASE_DOCS))
    assert untrained_model.score(table([])).count() == 0
    assert collect_sorted_rows(
        WordModel.fit(table([])).score(table([(1, "a b")])).drop("text_hash")
    ) == [(1, 3, 0, 0.0)]


@pytest.mark.parametrize("broadcast_keys", [0, 2, 100])
def test_word_model_scores_match_hand_computed_values(table, broadcast_keys):
    model = WordModel.fit(table([(1, "a A\tb"), (2, None)]))
    assert (model.tokens, model.distinct_tokens) == (5, 3)
    scores_df = model.score(
        table([(1, "b É a"), (1, "b É a"), (None, "")]), broadcast_keys=broadcast_keys
    )
    expected_row = (1, 4, 3, pytest.approx(math.log10(2 * 1 * 3 * 3 / 9**4)))
    assert collect_sorted_rows(scores_df.drop("text_hash")) == [
        (None, 1, 1, pytest.approx(math.log10(3 / 9))),
        expected_row,
        expected_row,
    ]


def test_most_frequent_keys_respects_limit_with_tied_counts(spark):
    counts_df = make_df(
        spark,
        [(0, 50), *((key, 7) for key in range(1, 20))],
        "key bigint, count bigint",
    )
    assert collect_sorted_rows(get_most_frequent_keys(counts_df, 10)) == [(0,)]
