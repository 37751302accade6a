"""Build per-speaker training examples from dialogues with any number of speakers.

In a speaker's example, their own messages use the assistant role and the others use the user role, with the speaker's
name in the message header. The loss covers the content of the assistant messages and their end markers. Each message
is tokenized once and reused across examples. The markers are special tokens with ids after the vocabulary, which
ordinary text never encodes to, so a message containing a literal marker can't spoof another speaker's turn.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from policymill.functions.columns import column
from policymill.llm.batches import SLICE_BYTES, Batches, map_batches
from policymill.operators.frames import require_columns
from policymill.operators.joins import broadcast_if_small, join_lookup
from policymill.operators.ranking import with_running_totals

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"

# Pre-tokenization pattern expected by the byte-level BPE rank files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The tokenizer can't handle unbounded runs of one character class, so very long texts are encoded in chunks.
_CHUNK_PATTERN = re.compile(r".{1,20000}\Z|.{1,19999}\S(?= )|.{1,20000}", re.DOTALL)
_MESSAGE_OVERHEAD_CHARS = len(f"{START}user name=\n{END}\n")
_EXAMPLES_SCHEMA = (
    "part bigint, speaker string, n_messages int, text string, loss_spans array<struct<start: bigint, end: bigint>>, "
    "token_ids array<int>, loss_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTokenizer:
    """A byte-level BPE tokenizer that reserves the two ids after its vocabulary for the start and end markers."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, rank_file: str) -> "ChatTokenizer":
        """Load a tokenizer from a file with a base64 token and its rank on each line."""
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def markers(self) -> dict[str, int]:
        """The special token ids of the start and end markers."""
        start_id = max(self.ranks.values()) + 1
        return {START: start_id, END: start_id + 1}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The tiktoken encoding, including the markers so that they can be decoded."""
        return tiktoken.Encoding(
            "chat",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.markers,
        )

    def segment(
        self, text: str, opens: bool = False, closes: bool = False
    ) -> tuple[str, np.ndarray]:
        """Encode ordinary text with optional start and end markers, returning the rendered text and its token ids."""
        token_ids = [self.markers[START]] * opens
        for chunk in _CHUNK_PATTERN.findall(text):
            token_ids += self.encoding.encode_ordinary(chunk)
        return START * opens + text + END * closes, np.array(
            token_ids + [self.markers[END]] * closes, np.int32
        )


def _format_speaker_header(speaker: str) -> str:
    """Format a non-assistant message header. Unsafe characters are percent-encoded, so names stay distinct."""
    name = re.sub(
        r"[^\w.-]",
        lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()),
        speaker,
    )
    return f"{SYSTEM}\n" if speaker == SYSTEM else f"user name={name}\n"


def _generate_examples(
    messages: list[dict], participants: list[str], tokenizer: ChatTokenizer
) -> Iterator[dict]:
    speakers = dict.fromkeys(message["speaker"] for message in messages)
    headers = {
        speaker: tokenizer.segment(_format_speaker_header(speaker), opens=True)
        for speaker in speakers
    }
    assistant_header = tokenizer.segment("assistant\n", opens=True)
    line_break = tokenizer.segment("\n")
    bodies = [tokenizer.segment(message["text"], closes=True) for message in messages]

    for speaker in (name for name in participants if name != SYSTEM):
        segments, loss_flags = [], []
        for message, body in zip(messages, bodies):
            is_assistant = message["speaker"] == speaker
            segments += [
                assistant_header if is_assistant else headers[message["speaker"]],
                body,
                line_break,
            ]
            loss_flags += [False, is_assistant, False]
        texts, token_ids = zip(*segments)
        ends = np.cumsum([len(text) for text in texts]).tolist()
        yield {
            "speaker": speaker,
            "n_messages": len(messages),
            "text": "".join(texts),
            "loss_spans": [
                (end - len(text), end)
                for text, end, has_loss in zip(texts, ends, loss_flags)
                if has_loss
            ],
            "token_ids": np.concatenate(token_ids),
            "loss_mask": np.repeat(loss_flags, [len(ids) for ids in token_ids]),
        }


def _split_dialogues(messages: DataFrame, part_characters: int) -> DataFrame:
    """Return one row per dialogue and `part`, with its ordered `messages` and the whole dialogue's `participants`.

    Only long dialogues need a range sort and a participant lookup.
    """
    size = F.length("speaker") + F.length("text") + _MESSAGE_OVERHEAD_CHARS
    dialogue_sizes = messages.groupBy("conv_id").agg(F.sum(size).alias("size"))
    long_ids = broadcast_if_small(
        dialogue_sizes.where(F.col("size") > part_characters).select("conv_id")
    )
    short_df = join_lookup(messages, long_ids, ["conv_id"], "left_anti").withColumn(
        "part", F.lit(0).cast("bigint")
    )

    # The last sort key only spreads duplicate messages across range partitions; their relative order doesn't matter.
    long_df = join_lookup(messages, long_ids, ["conv_id"], "left_semi").withColumn(
        "origin", F.spark_partition_id()
    )
    totals = with_running_totals(
        long_df, size, ["turn", "speaker", "text", "origin"], ["conv_id"]
    )
    split_df = totals.select(
        *messages.columns,
        F.floor((F.col("running_total") - size) / part_characters).alias("part"),
    )
    sorted_messages = F.sort_array(F.collect_list(F.struct("turn", "speaker", "text")))
    parts = (
        short_df.unionByName(split_df)
        .groupBy("conv_id", "part")
        .agg(sorted_messages.alias("messages"))
    )

    speaker_lookup = broadcast_if_small(
        long_df.groupBy("conv_id").agg(F.collect_set("speaker").alias("participants"))
    )
    participants = F.coalesce(
        F.sort_array("participants"), F.array_distinct("messages.speaker")
    )
    return join_lookup(parts, speaker_lookup, ["conv_id"]).withColumn(
        "participants", participants
    )


def build_speaker_examples(
    turns: DataFrame,
    tokenizer: ChatTokenizer,
    part_characters: int = 500_000,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Build one training example per dialogue and speaker.

    The output columns are `conv_id`, `part`, `speaker`, `n_messages`, the rendered `text` with its `loss_spans` (code
    point offsets, end-exclusive), and its `token_ids` with their `loss_mask`. 'system' messages keep their role in
    every example and get no example of their own, so a system-only dialogue produces no rows.

    A dialogue longer than `part_characters` is split into parts at message boundaries. Separate tasks render the
    parts, each for all speakers of the whole dialogue. An example then spans several rows, which concatenate in `part`
    order to the unsplit example. `n_messages` and `loss_spans` are relative to each row, and a part with no messages
    from its speaker has no loss. Part numbers can have gaps when a single message is longer than a part.

    Messages are never dropped or truncated. They are ordered by turn (nulls first), then by speaker and text, and
    duplicates are kept. A null text is treated as empty, a null speaker becomes 'unknown', and rows with a null id
    form one dialogue. Other columns are ignored, and empty input produces no rows.
    """
    messages = require_columns(
        turns, [id_column, turn_column, speaker_column, text_column]
    ).select(
        column(id_column).alias("conv_id"),
        column(turn_column).alias("turn"),
        F.make_valid_utf8(
            F.coalesce(column(speaker_column).cast("string"), F.lit(UNKNOWN))
        ).alias("speaker"),
        F.make_valid_utf8(F.coalesce(column(text_column), F.lit(""))).alias("text"),
    )
    tokenizer_bc = turns.sparkSession.sparkContext.broadcast(
        ChatTokenizer(tokenizer.ranks)
    )
    schema = to_arrow_schema(
        StructType(
            [messages.schema["conv_id"], *StructType.fromDDL(_EXAMPLES_SCHEMA)]
        ).toNullable()
    )

    def render_examples(batches: Batches) -> Batches:
        examples, buffered_chars = [], 0
        for dialogue in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            for example in _generate_examples(
                dialogue["messages"], dialogue["participants"], tokenizer_bc.value
            ):
                examples.append(dialogue | example)
                buffered_chars += len(example["text"])
                if buffered_chars >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(examples, schema)
                    examples, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(examples, schema)

    return map_batches(
        _split_dialogues(messages, part_characters),
        render_examples,
        ["conv_id"],
        _EXAMPLES_SCHEMA,
    )
