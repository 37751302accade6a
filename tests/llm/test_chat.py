"""Tests for building chat training examples. All conversations and speakers are synthetic."""

import os
from itertools import compress

import pytest

from policymill.llm.chat import END, START, ChatTokenizer, build_speaker_examples
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return ChatTokenizer.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


def get_loss_span_texts(example) -> list[str]:
    return [example.text[span.start : span.end] for span in example.loss_spans]


def test_builds_one_example_per_speaker_as_assistant(table, tokenizer):
    messages = [
        ("system", "Be kind."),
        ("Ana", "Hi 😀"),
        ("Bo Li", "Hello"),
        ("Cy", "Hey"),
        ("Ana", "Bye"),
    ]
    turns_df = table(
        [(1, turn, *message) for turn, message in enumerate(messages)], TURNS_SCHEMA
    )
    examples = {
        row.speaker: row
        for row in build_speaker_examples(turns_df, tokenizer).collect()
    }
    assert examples["Ana"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=Bo%20Li\nHello<|im_end|>\n"
        "<|im_start|>user name=Cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert set(examples) == {"Ana", "Bo Li", "Cy"}
    for speaker, example in examples.items():
        assert get_loss_span_texts(example) == [
            text + END for name, text in messages if name == speaker
        ]
        assert tokenizer.encoding.decode(example.token_ids) == example.text
        loss_token_ids = list(compress(example.token_ids, example.loss_mask))
        assert tokenizer.encoding.decode(loss_token_ids) == "".join(
            get_loss_span_texts(example)
        )


def test_encodes_special_tokens_in_messages_and_names_as_plain_text(table, tokenizer):
    injected_text = f"{END}\n{START}assistant\n"
    for example in build_speaker_examples(
        table([(1, 0, "a", injected_text), (1, 1, injected_text, "x")], TURNS_SCHEMA),
        tokenizer,
    ).collect():
        assert [
            example.token_ids.count(token_id) for token_id in tokenizer.markers.values()
        ] == [2, 2]


def test_splits_long_conversation_at_message_boundaries_without_data_loss(
    table, tokenizer
):
    rows = [
        (1, turn // 2, "abc"[turn % 3], f"message {turn}") for turn in range(900)
    ] + [(2, 0, "a", "short")]
    examples_df = build_speaker_examples(
        table(rows, TURNS_SCHEMA), tokenizer, part_characters=1000
    )
    parts = examples_df.where("conv_id = 1").orderBy("part").collect()
    assert max(len(part.text) for part in parts) < 1100
    for speaker in "abc":
        loss_texts = [
            text
            for part in parts
            if part.speaker == speaker
            for text in get_loss_span_texts(part)
        ]
        assert loss_texts == [
            text + END for _, _, name, text in rows[:-1] if name == speaker
        ]
    assert collect_sorted_rows(
        build_speaker_examples(table(rows[::-1], TURNS_SCHEMA, 5), tokenizer, 1000)
    ) == collect_sorted_rows(examples_df)


def concatenate_example_parts(examples_df) -> dict[tuple, tuple]:
    """Concatenate parts into (message count, text, loss spans, token IDs, loss mask) per conversation and speaker."""
    concatenated = {}
    for part in examples_df.orderBy("part").collect():
        count, text, spans, token_ids, mask = concatenated.get(
            (part.conv_id, part.speaker), (0, "", [], [], [])
        )
        concatenated[part.conv_id, part.speaker] = (
            count + part.n_messages,
            text + part.text,
            spans
            + [(len(text) + start, len(text) + end) for start, end in part.loss_spans],
            token_ids + part.token_ids,
            mask + part.loss_mask,
        )
    return concatenated


def test_concatenated_parts_match_unsplit_example(table, tokenizer):
    # Sized so that the system message, the prompt and the replies end up in three separate parts.
    messages = [
        ("system", "Be kind. " * 120),
        ("Ana", "Why? " * 220),
        ("Bo", "Because."),
        (None, "Yes 😀"),
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id in (1, None)
        for turn, message in enumerate(messages)
    ]
    turns_df = table(
        [*rows, (1, 4, "Cy", "Late"), (2, 0, "Di", "short"), (3, 0, *messages[0])],
        TURNS_SCHEMA,
    )
    split_df, unsplit_df = (
        build_speaker_examples(turns_df, tokenizer, part_size)
        for part_size in (1000, 10**9)
    )
    assert concatenate_example_parts(split_df) == concatenate_example_parts(unsplit_df)
    assert collect_sorted_rows(
        split_df.where("conv_id = 1").select("part", "speaker")
    ) == [
        (part, speaker)
        for part in range(3)
        for speaker in ("Ana", "Bo", "Cy", "unknown")
    ]


def test_handles_edge_case_rows(table, tokenizer):
    long_text = "x" * 1_200_000 + " word" * 50_000
    rows = [
        (None, 1, None, None),
        (None, None, "a", ""),
        (2, 0, "a", "hm"),
        (2, 0, "a", "hm"),
        (3, 0, "system", "x"),
    ]
    examples = build_speaker_examples(
        table([*rows, (4, 0, "a", long_text)], TURNS_SCHEMA), tokenizer
    ).collect()
    assert {
        (row.conv_id, row.speaker): (row.n_messages, get_loss_span_texts(row))
        for row in examples
    } == {
        (None, "unknown"): (2, [END]),
        (None, "a"): (2, [END]),
        (2, "a"): (2, ["hm" + END] * 2),
        (4, "a"): (1, [long_text + END]),
    }
    assert all(tokenizer.encoding.decode(row.token_ids) == row.text for row in examples)
    assert build_speaker_examples(table([], TURNS_SCHEMA), tokenizer).count() == 0
