"""A word unigram model with add-one smoothing, used as a baseline for stronger language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymill.llm.documents import select_text_rows
from policymill.llm.token_tables import (
    MAX_BROADCAST_KEYS,
    count_tokens,
    get_most_frequent_keys,
    sum_weights,
)
from policymill.llm.words import Tokens, split_words
from policymill.operators.joins import join_lookup

_END_OF_TEXT = 0


def _tokenize_with_end_marker(texts: pa.Array) -> Tokens:
    words = split_words(texts)
    return Tokens(
        np.insert(words.values, words.offsets[1:], _END_OF_TEXT),
        words.offsets + np.arange(len(texts) + 1),
    )


@dataclass(frozen=True)
class WordModel:
    """Training token `counts` keyed by 64-bit hash. Each text is tokenized into words plus an end-of-text marker."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> "WordModel":
        """Fit the model by counting tokens across all rows. Null text is treated as empty."""
        counts = count_tokens(
            select_text_rows(docs, id_column, text_column), _tokenize_with_end_marker
        )
        return cls(
            counts, *counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
        )

    def score(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        broadcast_keys: int = MAX_BROADCAST_KEYS,
    ) -> DataFrame:
        """Return `doc_id`, `text_hash`, `n_tokens`, `n_known` and `score` (log10 probability) for each row."""
        text_rows = select_text_rows(docs, id_column, text_column)
        return sum_weights(
            text_rows,
            _tokenize_with_end_marker,
            self._weigh,
            get_most_frequent_keys(self.counts, broadcast_keys),
        )

    def _weigh(self, tokens: DataFrame) -> DataFrame:
        weight = F.log10(
            (F.zeroifnull("count") + 1) / (self.tokens + self.distinct_tokens + 1)
        )
        return join_lookup(tokens, self.counts, ["key"]).withColumns(
            {"weight": weight, "known": F.col("count").isNotNull()}
        )
