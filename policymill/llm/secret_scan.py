"""Incremental secret scanning across every version of every file, using only built-in Spark functions.

Each text is a blob, content-addressed by its SHA-256. A ledger holds one row per scanned (blob, rule version) pair,
with any spans found. A run scans only the pairs missing from the ledger, so unchanged and duplicate files are not
rescanned with unchanged rules. Findings are then joined back to every path and version that contains the blob. The
ledger stores only offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policymill.functions.columns import column
from policymill.operators.frames import require_columns
from policymill.operators.joins import (
    fits_broadcast,
    join_group_aggregates,
    join_lookup,
)
from policymill.sources.files import make_folder
from policymill.sources.scratch import stage


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    `pattern` must not match the empty string. Capture group `group` is the secret and must be at the end of the match.
    Matches are leftmost and non-overlapping; those whose secret is shorter than `min_length` are then dropped. A
    finding spans the secret or, with `whole_match`, the entire match, including a prefix such as the variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.pattern}\n{self.group}\n{self.min_length}" + (
            "\nwhole" if self.whole_match else ""
        )
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the published formats of private keys, GitHub and Slack tokens, and signed JWTs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("service_token", r"(?:gh[opsur]_|xox[abprs]-)[A-Za-z0-9-]{24,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"),
)

_LEDGER = (
    "blob binary, rule_version string, spans array<struct<start: bigint, end: bigint>>"
)


def _blob_hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _find_matches(text: Column, rule: SecretRule) -> Column:
    """Return the lengths of the preceding `gap`, the `match` and the `secret` per match, or null if nothing matches."""
    pattern = F.lit(rule.pattern)
    parts = {
        "gap": F.split(text, pattern, -1),
        "match": F.regexp_extract_all(text, pattern, 0),
        "secret": F.regexp_extract_all(text, pattern, rule.group),
    }
    lengths = [
        F.transform(strings, lambda part: F.length(part)).alias(name)
        for name, strings in parts.items()
    ]
    return F.when(text.rlike(rule.pattern), F.arrays_zip(*lengths))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's `text` with its `unseen` rule versions and return ledger rows, still partitioned by `blob`."""
    rule_matches = [
        F.when(
            F.array_contains("unseen", rule.version),
            F.struct(
                F.lit(rule.version).alias("rule_version"),
                F.lit(rule.min_length).alias("min_length"),
                F.lit(rule.whole_match).alias("whole_match"),
                _find_matches(F.col("text"), rule).alias("matches"),
            ),
        )
        for rule in rules
    ]
    cumulative_window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lengths = F.col("found")
    span_length = F.when(F.col("whole_match"), lengths.match).otherwise(lengths.secret)
    span = F.struct((F.col("end") - span_length).alias("start"), "end")
    exploded_matches = F.posexplode_outer("matches").alias("number", "found")
    return (
        blobs.select("blob", F.inline(F.array_compact(F.array(*rule_matches))))
        .select("blob", "rule_version", "min_length", "whole_match", exploded_matches)
        .withColumn("end", F.sum(lengths.gap + lengths.match).over(cumulative_window))
        .groupBy("blob", "rule_version")
        .agg(
            F.sort_array(
                F.collect_list(F.when(lengths.secret >= F.col("min_length"), span))
            ).alias("spans")
        )
    )


class SecretLedger:
    """A ledger of scanned blobs and their findings, stored as Parquet in `folder`.

    Each ledger row is self-contained, so an interrupted run can safely be retried, and a (blob, rule version) pair
    scanned by two concurrent runs is counted only once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[SecretRule] = RULES
    ):
        if not rules:
            raise ValueError("at least one rule is needed")
        self.spark = spark
        self.folder = make_folder(spark, folder)
        self.rules = list(dict.fromkeys(rules))
        self._versions = [rule.version for rule in self.rules]

    def entries(self) -> DataFrame:
        """Read the ledger rows (`blob`, `rule_version`, `spans`) for the current rule versions."""
        return (
            self.spark.read.schema(_LEDGER)
            .parquet(self.folder)
            .where(F.col("rule_version").isin(self._versions))
        )

    def scan(
        self, files: DataFrame, keys: Sequence[str], text_column: str = "text"
    ) -> DataFrame:
        """Scan `files` incrementally and return each row's `keys` (such as path and commit) with its `findings`.

        Findings are structs of `kind`, `start` and `end`, with zero-based, end-exclusive code point offsets. They are
        sorted by start, then by rule order. A null text is treated as empty and has no findings. Duplicate rows and
        null keys are preserved, long texts are not truncated, other columns are ignored, and empty input returns no rows.
        """
        scanned = self._with_findings(
            require_columns(files, [*keys, text_column]), keys, text_column
        )
        return scanned.select("row.*", "findings")

    def redact(
        self,
        files: DataFrame,
        text_column: str = "text",
        length_column: str | None = None,
        marker: str = "[SECRET]",
    ) -> DataFrame:
        """Like `scan`, but return all of `files`, with each run of overlapping findings replaced by one `marker`.

        If `length_column` is given, it is updated for redacted rows. Other rows are unchanged.
        """
        scanned = self._with_findings(
            require_columns(files, [text_column]), files.columns, text_column
        )
        row, findings = F.col("row"), F.col("findings")
        redacted = F.when(
            F.size(findings) > 0, _redact_spans(row[text_column], findings, marker)
        )
        updates = {length_column: F.length("redacted"), text_column: F.col("redacted")}
        columns = [
            F.coalesce(updates.get(name, F.lit(None)), row[name]).alias(name)
            for name in files.columns
        ]
        return scanned.withColumn("redacted", redacted).select(*columns)

    def _with_findings(
        self, files: DataFrame, passthrough_columns: Sequence[str], text_column: str
    ) -> DataFrame:
        text = F.coalesce(column(text_column), F.lit(""))
        blobs = stage(
            files.groupBy(_blob_hash(text).alias("blob")).agg(
                F.count("*").alias("copies")
            )
        )
        self._update(
            files.select(_blob_hash(text).alias("blob"), text.alias("text")), blobs
        )

        rows = files.select(
            F.struct(*map(column, passthrough_columns)).alias("row"),
            _blob_hash(text).alias("blob"),
        )
        findings = stage(self._findings())
        if fits_broadcast(findings):
            joined = join_lookup(rows, F.broadcast(findings), ["blob"])
        else:
            joined = join_group_aggregates(
                rows, blobs.join(findings, "blob", "left"), ["blob"], size="copies"
            )
        return joined.select("row", F.coalesce("findings", F.array()).alias("findings"))

    def _update(self, texts: DataFrame, blobs: DataFrame) -> None:
        seen_versions = (
            self.entries()
            .groupBy("blob")
            .agg(F.collect_set("rule_version").alias("seen"))
        )
        unseen_versions = F.array_except(
            F.lit(self._versions), F.coalesce("seen", F.array())
        )
        pending_blobs = stage(
            blobs.join(seen_versions, "blob", "left")
            .select("blob", unseen_versions.alias("unseen"))
            .where(F.size("unseen") > 0)
        )
        # When few blobs are pending, filter out already scanned texts before the shuffle.
        if not self.entries().isEmpty() and fits_broadcast(
            pending_blobs.select("blob")
        ):
            texts = texts.join(
                F.broadcast(pending_blobs.select("blob")), "blob", "left_semi"
            )
        # Partial aggregation deduplicates map-side, so each task shuffles only one copy of a text.
        distinct_texts = texts.groupBy("blob").agg(F.any_value("text").alias("text"))
        _scan_blobs(distinct_texts.join(pending_blobs, "blob"), self.rules).write.mode(
            "append"
        ).parquet(self.folder)

    def _findings(self) -> DataFrame:
        rule_position = F.array_position(
            F.lit(self._versions), F.col("rule_version")
        ).cast("int")
        spans = self.entries().select(
            "blob", rule_position.alias("number"), F.inline("spans")
        )
        kinds = F.lit([rule.kind for rule in self.rules])

        def to_finding(span: Column) -> Column:
            kind = F.get(kinds, span.number - 1)
            return F.struct(
                kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
            )

        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "number", "end")))
        return spans.groupBy("blob").agg(
            F.transform(sorted_spans, to_finding).alias("findings")
        )


def _redact_spans(text: Column, findings: Column, marker: str) -> Column:
    """Replace each run of overlapping findings with one `marker`.

    With starts and ends sorted independently, a gap occurs exactly where an end is less than the next start.
    """
    gap_starts = F.array_prepend(F.sort_array(findings["end"]), F.lit(0).cast("bigint"))
    gap_ends = F.array_append(findings["start"], F.length(text).cast("bigint"))
    gaps = F.filter(
        F.arrays_zip(gap_starts.alias("start"), gap_ends.alias("end")),
        lambda gap, index: (gap.start < gap.end)
        | (index == 0)
        | (index == F.size(findings)),
    )

    # Slicing a character array is linear in the slice length; `substring` would rescan from the start for every gap.
    def join_segments(characters: Column) -> Column:
        segments = F.transform(
            gaps,
            lambda gap: F.array_join(
                F.slice(characters, gap.start + 1, gap.end - gap.start), ""
            ),
        )
        return F.array_join(segments, marker)

    return F.transform(F.array(F.split(text, "")), join_segments)[0]
