"""Helpers for projecting document tables to a common schema and filtering them by operator results."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymill.functions.columns import column
from policymill.operators.frames import require_columns
from policymill.operators.joins import broadcast_if_small

ROW_KEY = ["doc_id", "text_hash"]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _row_key(id_column: str, text_column: str) -> list[Column]:
    return [
        column(id_column).alias("doc_id"),
        F.xxhash64(column(text_column)).alias("text_hash"),
    ]


def select_text_rows(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select `doc_id`, `text_hash` and `text`, which is never null and always valid UTF-8."""
    text = F.make_valid_utf8(F.coalesce(column(text_column).cast("string"), F.lit("")))
    return require_columns(docs, [id_column, text_column]).select(
        *_row_key(id_column, text_column), text.alias("text")
    )


def _join_on_row_key(
    docs: DataFrame, keys: DataFrame, how: str, id_column: str, text_column: str
) -> DataFrame:
    join_keys = broadcast_if_small(
        keys.select(*ROW_KEY).distinct().select(F.struct(*ROW_KEY).alias("key"))
    )
    keyed_docs = docs.select(
        F.struct(*_row_key(id_column, text_column)).alias("key"),
        F.struct("*").alias("row"),
    )
    return keyed_docs.join(join_keys, "key", how).select("row.*")


def keep_documents(
    docs: DataFrame,
    keys: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep documents that match `keys` on `doc_id` and `text_hash`.

    If the keys are small enough to broadcast, no text is shuffled.
    """
    return _join_on_row_key(docs, keys, "left_semi", id_column, text_column)


def exclude_documents(
    docs: DataFrame,
    keys: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents that match `keys` on `doc_id` and `text_hash`; see `keep_documents`."""
    return _join_on_row_key(docs, keys, "left_anti", id_column, text_column)
