"""Mask PII columns before a table is written."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from policymill.functions.hashing import salted_hash
from policymill.operators.frames import map_columns, require_columns


@dataclass(frozen=True)
class MaskingConfig:
    """Columns to hash or drop. Keep the salt secret: hashes of short identifiers can be brute-forced if it leaks."""

    salt: str = field(repr=False)
    hashed: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()


def mask_columns(df: DataFrame, config: MaskingConfig | None = None) -> DataFrame:
    """Hash or drop the configured columns. Hashing is deterministic, so join keys still match across tables.

    Unlike cleaning rules, masking raises on an unknown column name so that a typo can't leave PII exposed.
    """
    if config is None:
        return df
    require_columns(df, [*config.hashed, *config.dropped])
    return map_columns(
        df, config.hashed, lambda value: salted_hash(value, config.salt)
    ).drop(*config.dropped)
