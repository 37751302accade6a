import math
import struct
from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from policymill.llm.pieces import PieceVocabulary, decode, encode
from tests.llm.plain import EDGE_CASE_DOCS
from tests.support import get_physical_plan, collect_sorted_rows

_PIECE_PROBABILITIES = {
    b"a": 0.3,
    b"b": 0.2,
    b"ab": 0.25,
    b"ba": 0.05,
    b"aba": 0.1,
    b" ": 0.04,
    b" a": 0.06,
}
TINY_VOCABULARY = PieceVocabulary(
    spellings=[*(bytes([value]) for value in range(256)), *_PIECE_PROBABILITIES],
    log_probabilities=np.concatenate(
        [np.full(256, np.nan), np.log(list(_PIECE_PROBABILITIES.values()))]
    ),
    byte_ids=np.arange(256),
    leading_space=False,
)


def enumerate_segmentations(text: bytes) -> list[tuple[bytes, ...]]:
    if not text:
        return [()]
    prefixes = [piece for piece in _PIECE_PROBABILITIES if text.startswith(piece)]
    return [
        (piece, *rest)
        for piece in prefixes
        for rest in enumerate_segmentations(text[len(piece) :])
    ]


def build_unigram_model_proto() -> bytes:
    """Manually serialize a SentencePiece unigram model protobuf containing the synthetic pieces above."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, piece_type: int, score: float = 0.0) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    normal_type = 1
    unknown_type = 2
    byte_type = 6
    byte_fallback_flag = b"\x98\x02\x01"
    pieces = [
        encode_piece("<unk>", unknown_type),
        *(encode_piece(f"<0x{value:02X}>", byte_type) for value in range(256)),
    ]
    pieces += [
        encode_piece(
            text.decode().replace(" ", "▁"), normal_type, math.log(probability)
        )
        for text, probability in _PIECE_PROBABILITIES.items()
    ]
    return b"".join(
        [
            *pieces,
            encode_field(2, byte_fallback_flag),
            encode_field(3, encode_field(1, b"identity")),
        ]
    )


def test_loading_unigram_model_preserves_probabilities_and_best_segmentations(
    table, tmp_path
):
    (path := tmp_path / "unigram.model").write_bytes(build_unigram_model_proto())
    vocabulary = PieceVocabulary.load(str(path))
    texts = ["babab ba", "bé a", "bbaa"]
    assert np.exp(vocabulary.log_probabilities[257:]) == pytest.approx(
        list(_PIECE_PROBABILITIES.values())
    )
    encoded_rows = collect_sorted_rows(
        encode(table(list(enumerate(texts))), vocabulary, alpha=200)
    )
    assert [ids for _, ids, *_ in encoded_rows] == SentencePieceProcessor(
        model_file=str(path)
    ).encode(texts)


@pytest.mark.parametrize("alpha", [0.0, 0.5, 2.0])
def test_sampled_segmentations_follow_expected_distribution(table, alpha):
    num_samples = 20_000
    encoded_df = encode(
        table([(doc_id, "abab aba") for doc_id in range(num_samples)]),
        TINY_VOCABULARY,
        alpha,
    )
    observed_counts = Counter(
        tuple(TINY_VOCABULARY.spellings[piece_id] for piece_id in row.piece_ids)
        for row in encoded_df.collect()
    )
    weights = {
        segmentation: math.prod(
            _PIECE_PROBABILITIES[piece] ** alpha for piece in segmentation
        )
        for segmentation in enumerate_segmentations(b"abab aba")
    }
    assert set(observed_counts) <= set(weights)
    for segmentation, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert (
            abs(observed_counts[segmentation] - expected)
            <= 4.5 * math.sqrt(expected) + 1
        )


def test_large_alpha_selects_best_segmentation_with_byte_fallback_only_for_oov(table):
    [row] = encode(table([(1, "ababé a")]), TINY_VOCABULARY, alpha=200).collect()
    assert row.piece_ids == [258, 258, *"é".encode(), 262]


def test_sampling_depends_on_key_and_seed_but_not_partitioning(table, vocabulary):
    rows = [
        (doc_id, f"internationalisation of misunderstandings {doc_id % 3}")
        for doc_id in range(60)
    ]
    baseline = collect_sorted_rows(encode(table(rows, partitions=1), vocabulary))
    assert (
        collect_sorted_rows(encode(table(rows[::-1], partitions=7), vocabulary))
        == baseline
    )
    assert collect_sorted_rows(encode(table(rows[5:6]), vocabulary)) == baseline[5:6]
    assert collect_sorted_rows(encode(table(rows), vocabulary, seed=1)) != baseline
    assert len({tuple(ids) for _, ids, *_ in baseline}) > 30


def test_edge_case_and_long_texts_round_trip(table, vocabulary):
    texts = [
        "  two  spaces ",
        " ",
        "▁ the mark ▁itself",
        "<s></s><unk><0x41>",
        "ﬁ ½ e\u0301",
    ]
    texts += ["=" * 30_000, "ab " * 900_000]
    docs_df = table([*EDGE_CASE_DOCS, *enumerate(texts)])
    encoded_df = encode(docs_df, vocabulary)
    assert collect_sorted_rows(decode(encoded_df, vocabulary)) == collect_sorted_rows(
        docs_df.select("doc_id", "text")
    )
    assert collect_sorted_rows(encoded_df.where("doc_id in (9001, 9002)")) == [
        (9001, None, 0, True),
        (9002, [], 0, True),
    ]
    assert encoded_df.where("not lossless or exists(piece_ids, id -> id < 3)").isEmpty()


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(), min_size=30, max_size=60))
def test_arbitrary_text_round_trips(table, vocabulary, texts):
    assert collect_sorted_rows(
        decode(encode(table(list(enumerate(texts))), vocabulary), vocabulary)
    ) == list(enumerate(texts))


def test_invalid_utf8_round_trips(spark, vocabulary):
    # Deliberately invalid UTF-8 test data.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FFC3' AS STRING) AS text")
    assert collect_sorted_rows(
        decode(encode(docs_df, vocabulary), vocabulary).selectExpr("hex(text)")
    ) == [("61FFC3",)]
    assert "Exchange" not in get_physical_plan(encode(docs_df, vocabulary))


def test_empty_input_returns_no_rows(table, vocabulary):
    assert decode(encode(table([]), vocabulary), vocabulary).count() == 0
