"""Generate a synthetic name, postal code, plate and social security number for each customer key.

Every field is a deterministic function of the seed, locale, name pool and key. Identities therefore need no
shuffle, are consistent between batch and streaming, and remain stable when customers are added.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from policymill.functions.columns import column, isolate_codegen
from policymill.functions.hashing import draw, permute_key
from policymill.operators.frames import distinct_keys, require_columns
from policymill.operators.joins import join_group_aggregates, join_lookup
from policymill.operators.ranking import with_running_totals
from policymill.schema import KEY, PII_COLUMNS, PLATE

DEFAULT_SEED = 42
DEFAULT_LOCALE = "en_US"
MAX_INLINE_NAMES = 50_000

_NAME_KINDS = {"First_Name": "first", "Last_Name": "last"}


def _hyphenate(text: Column, *positions: int) -> Column:
    """Insert a hyphen after each of the given 1-based character positions."""
    for position in sorted(positions, reverse=True):
        text = F.overlay(text, F.lit("-"), position + 1, 0)
    return text


class IdentityGenerator:
    """Generates identities from a name pool (`name_id`, `locale`, `kind` 'first' or 'last', `name_text`).

    A pool of up to `max_inline_names` is inlined in the query plan as a literal. A larger pool is indexed and
    joined, with the same result. Raises ValueError if the locale lacks first or last names.
    """

    def __init__(
        self,
        name_pool: DataFrame,
        seed: int = DEFAULT_SEED,
        locale: str = DEFAULT_LOCALE,
        max_inline_names: int = MAX_INLINE_NAMES,
    ):
        self._label = f"{seed}|{locale}"
        names = name_pool.where(F.col("locale") == locale).select(
            "name_id", "kind", "name_text"
        )
        collected_names = sorted(names.take(max_inline_names + 1))
        self._inline: dict[str, list[str]] = {}
        if len(collected_names) <= max_inline_names:
            for _, kind, text in collected_names:
                self._inline.setdefault(kind, []).append(text)
            self._sizes = {kind: len(texts) for kind, texts in self._inline.items()}
        else:
            self._numbered = with_running_totals(
                names, F.lit(1), ["name_id", "name_text"], ["kind"]
            )
            self._sizes = {
                kind: names.where(F.col("kind") == kind).count()
                for kind in _NAME_KINDS.values()
            }
        for kind in _NAME_KINDS.values():
            if not self._sizes.get(kind):
                raise ValueError(
                    f"the name pool has no {kind} names for locale {locale!r}"
                )

    def attach(self, df: DataFrame, key: str = KEY) -> DataFrame:
        """Add or overwrite the five PII columns with synthetic values. Rows with a null key get nulls.

        Distinct integer keys always get distinct plates. Other key types are hashed to 64 bits first, so collisions
        are possible but very rare.
        """
        is_integer = isinstance(
            require_columns(df, [key]).schema[key].dataType, IntegralType
        )
        numeric_key = (
            column(key).cast("bigint")
            if is_integer
            else F.xxhash64(column(key).cast("string"))
        )

        def draw_for_field(field: str, num_choices: int) -> Column:
            return draw(numeric_key, f"{self._label}|{field}", num_choices)

        plate = F.conv(F.hex(permute_key(numeric_key, f"{self._label}|plate")), 16, 36)
        fields = {
            **{
                name: draw_for_field(kind, self._sizes[kind])
                for name, kind in _NAME_KINDS.items()
            },
            "ZipCode": F.lpad(draw_for_field("zip", 10**5).cast("string"), 5, "0"),
            PLATE: _hyphenate(F.lpad(plate, 13, "0"), 4, 8),
            # SSNs starting with 9 are never issued, so these can't collide with a real one.
            "SSN": _hyphenate(
                (draw_for_field("ssn", 10**8) + 9 * 10**8).cast("string"), 3, 5
            ),
        }
        has_key = column(key).isNotNull()
        result = df.withColumns(
            {
                name: isolate_codegen(F.when(has_key, value))
                for name, value in fields.items()
            }
        )
        for name, kind in _NAME_KINDS.items():
            result = self._spell_out(result, name, kind)
        return result

    def for_keys(self, df: DataFrame, key: str = KEY) -> DataFrame:
        """Build an identity map with one row per distinct non-null key in `df`."""
        return self.attach(distinct_keys(df, key), key)

    def _spell_out(self, df: DataFrame, column_name: str, kind: str) -> DataFrame:
        """Replace the name pool index in `column_name` with the corresponding name."""
        if self._inline:
            name_array = F.from_json(
                F.lit(json.dumps(self._inline[kind])), "array<string>"
            )
            return df.withColumn(
                column_name, F.get(name_array, F.col(column_name).cast("int"))
            )
        names = self._numbered.where(F.col("kind") == kind)
        lookup_df = names.select(
            (F.col("running_total") - 1).alias(column_name),
            F.col("name_text").alias("_text"),
        )
        return (
            join_lookup(df, lookup_df, [column_name])
            .withColumn(column_name, F.col("_text"))
            .drop("_text")
        )


def apply_identity_map(
    df: DataFrame, identity_map: DataFrame, key: str = KEY
) -> DataFrame:
    """Populate the PII columns by left-joining a stored identity map. Unmatched rows get nulls.

    For batch input, rows are counted per key first so that large fleets and null keys don't skew the join.
    Streaming input can't be counted in advance, so it uses a plain lookup join.
    """
    non_pii_df = require_columns(df, [key]).drop(*PII_COLUMNS)
    lookup_df = identity_map.where(F.col(key).isNotNull()).select(key, *PII_COLUMNS)
    if non_pii_df.isStreaming:
        return join_lookup(non_pii_df, lookup_df, [key])
    counts = non_pii_df.groupBy(key).agg(F.count("*").alias("_rows"))
    return join_group_aggregates(
        non_pii_df, join_lookup(counts, lookup_df, [key]), [key], size="_rows"
    ).drop("_rows")
