"""CSV deliveries from upstream systems. Each file has its own header and may contain malformed lines.

Spark's CSV reader applies one header to a whole folder and parses broken quoting permissively. This module instead
reads files as text lines, which are splittable at any file size, and joins each line to its file's header.
Multiline records are not supported.

A large delivery may be split into part files that each start with its header, laid out as
`<delivery>/part=<n>/<any name>`. They are treated as one logical file, identified by the delivery's folder.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from policymill.functions.numbers import parse_number
from policymill.functions.text import split_csv_line, undouble_quotes
from policymill.operators.cleaning import read_numbers
from policymill.operators.frames import select_once
from policymill.operators.joins import fits_broadcast, join_lookup
from policymill.operators.partitioning import repartition_for_fan_out
from policymill.schema import KEY, RAW_POLICY_SCHEMA
from policymill.sources.scratch import materialize, stage

# Field values that are read as null (case-sensitive).
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Candidate types for inference, from narrowest to widest.
_INFERRED_TYPES = ("bigint", "double", "string")
_INTEGER, _DECIMAL, _TEXT = range(len(_INFERRED_TYPES))

_PART_OF_DELIVERY = r"/part=-?\d+/[^/]*$"


def _parse_field(field: Column) -> Column:
    return F.when(~field.isin(*MISSING_TOKENS), undouble_quotes(field))


def _infer_narrowest_type(value: Column) -> Column:
    is_integer, is_decimal = (
        parse_number(value, dtype).isNotNull() for dtype in ("bigint", "double")
    )
    return F.when(is_integer, _INTEGER).when(is_decimal, _DECIMAL).otherwise(_TEXT)


def _index_in_header(name: Column) -> Column:
    """Return the zero-based index of the first occurrence of `name` in the file's header, or -1 if absent."""
    return (F.array_position("names", name) - 1).cast("int")


def _normalize_uri(uri: Column) -> Column:
    """Normalize `scheme:///` to `scheme:/`, since local paths are reported in both forms."""
    return F.regexp_replace(uri, "^([a-z]+):///", "$1:/")


def with_line_metadata(text: DataFrame) -> DataFrame:
    """Add file and split metadata to a batch or streaming text source, for `Deliveries.from_lines`."""
    return text.select(
        F.col("_metadata.file_path").alias("origin"),
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("part"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        F.col("value").alias("line"),
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each zero-byte `file` under a folder. Scans skip these files, so they come from Spark's file listing."""
    scan = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    all_files = spark.createDataFrame(
        pa.table({"file": pa.array(scan.inputFiles(), pa.string())})
    )
    non_empty_files = scan.select(_normalize_uri(F.col("_metadata.file_path")))
    return all_files.select(_normalize_uri(F.col("file")).alias("file")).subtract(
        non_empty_files
    )


def write_deliveries(
    headers: DataFrame,
    lines: DataFrame,
    folder: str,
    delivery_cols: Sequence[str],
    order_by: Sequence[str] = (),
    mode: str = "error",
) -> None:
    """Write one file per `delivery_cols` and `part` partition: its `line` from `headers`, followed by its `lines`."""
    partition_cols = [*delivery_cols, "part"]
    all_lines = headers.withColumn("_is_header", F.lit(True)).unionByName(
        lines, allowMissingColumns=True
    )
    sorted_lines = repartition_for_fan_out(
        all_lines, partition_cols
    ).sortWithinPartitions(*partition_cols, F.desc("_is_header"), *order_by)
    writer = sorted_lines.select(*partition_cols, "line").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.mode(mode).partitionBy(*partition_cols).text(folder)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Split each line into `fields` and assign a `status`. The raw text is kept only for malformed lines."""
    fields = F.col("fields")
    width = F.col("width")
    status = F.col("status")
    status_expr = (
        F.when(F.col("line") == "", "empty")
        .when(fields.isNull() | (F.size(fields) > width), "malformed")
        .when(F.size(fields) < width, "short")
        .otherwise("full")
    )
    parsed = select_once(
        lines, "*", split_csv_line(F.col("line")).alias("fields")
    ).withColumn("status", status_expr)
    return parsed.drop("width").withColumns(
        {
            "like_header": F.col("line") == F.col("header"),
            "line": F.when(status == "malformed", F.col("line")),
        }
    )


def _deduplicate_column_names(
    names: Sequence[str], reserved: Sequence[str]
) -> list[str]:
    """Add a numeric suffix to names that are empty or collide case-insensitively with an earlier or `reserved` name."""
    unique_names = []
    seen = {name.lower() for name in reserved}
    for name in names:
        candidates = (f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1))
        unique_names.append(
            next(
                candidate
                for candidate in candidates
                if candidate and candidate.lower() not in seen
            )
        )
        seen.add(unique_names[-1].lower())
    return unique_names


@dataclass(frozen=True)
class Deliveries:
    """A set of delivered files. A file is accepted if its header is well-formed and contains the key column.

    Attributes:
        headers: One row per physical file (`origin`), with its logical `file`, `header` line, column `names` and
            `accepted` flag.
        lines: All non-header lines, split into fields.
        few_files: Whether the measured size of `headers` is small enough to broadcast.
    """

    headers: DataFrame
    lines: DataFrame
    few_files: bool

    @classmethod
    def from_headers_and_lines(
        cls, headers: DataFrame, lines: DataFrame, key: str = KEY
    ) -> Self:
        """Build from `headers` (`origin`, `file`, `header`) and `lines` (`origin`, `part`, `line`).

        `header` is '' for files without one.
        """
        header = F.col("header")
        names = F.coalesce(
            F.transform(F.when(header != "", split_csv_line(header)), undouble_quotes),
            F.array(),
        )
        headers = materialize(
            headers.withColumn("names", names).withColumn(
                "accepted", F.array_contains("names", key)
            )
        )
        can_broadcast = fits_broadcast(headers)
        header_lookup = headers.select(
            "origin", "file", "header", "accepted", F.size("names").alias("width")
        )
        joined = join_lookup(
            lines,
            F.broadcast(header_lookup) if can_broadcast else header_lookup,
            ["origin"],
            "inner",
        )
        return cls(headers, _parse_lines(joined), can_broadcast)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, key: str = KEY) -> Self:
        """Read all files under a folder recursively, including empty ones. `file` holds the file path."""
        lines = with_line_metadata(spark.read.text(folder, recursiveFileLookup=True))
        return cls.from_lines(lines, list_empty_files(spark, folder), key)

    @classmethod
    def from_lines(
        cls, lines: DataFrame, empty_files: DataFrame, key: str = KEY
    ) -> Self:
        """Build from the output of `with_line_metadata` (complete files, still in read order) and `list_empty_files`.

        The lines are scanned twice, to extract headers and to parse fields, then staged in the shared scratch folder.
        """
        first_split = lines.where("in_first_split").withColumn(
            "position", F.monotonically_increasing_id()
        )
        headers = first_split.groupBy("origin").agg(
            F.min_by("line", "position").alias("header")
        )
        delivery_path = F.regexp_replace(
            _normalize_uri(F.col("origin")), _PART_OF_DELIVERY, ""
        )
        headers = headers.union(empty_files.select("file", F.lit(""))).withColumn(
            "file", delivery_path
        )
        deliveries = cls.from_headers_and_lines(
            headers, lines.drop("in_first_split"), key
        )
        staged_lines = stage(deliveries.lines)

        # Positions aren't deterministic across scans, so match the header by its text and remove one occurrence.
        # Any other line with the same text is a record and is added back.
        header_matches = staged_lines.where("like_header").withColumn(
            "part", F.xxhash64("origin")
        )
        body = staged_lines.where(~F.col("like_header")).union(
            header_matches.exceptAll(header_matches.distinct())
        )
        return replace(deliveries, lines=body)

    def _record_lines(self, *layout_exprs: Column) -> DataFrame:
        """Return the valid record lines, joined with `layout_exprs` evaluated once per file."""
        layouts = self.headers.where("accepted").select("origin", *layout_exprs)
        lines = self.lines.where(F.col("status").isin("short", "full"))
        return join_lookup(
            lines,
            F.broadcast(layouts) if self.few_files else layouts,
            ["origin"],
            "inner",
        )

    def files(self) -> DataFrame:
        """Return one row per `file`, with the column `names` in its header and its `accepted` flag."""
        return self.headers.select("file", "names", "accepted").distinct()

    def records(
        self,
        schema: StructType = RAW_POLICY_SCHEMA,
        header_names: Sequence[str] | None = None,
        with_layout: bool = False,
    ) -> DataFrame:
        """Return the records of accepted files: `file`, then the `schema` columns (string, int, bigint or double).

        Fields map to columns by exact header name, using the first occurrence of a duplicate. Missing columns, missing
        trailing fields, `MISSING_TOKENS` and unparseable numbers become null. Values are not trimmed.

        Args:
            header_names: The header names of the schema's columns, if they differ from the schema.
            with_layout: Include each record's input `part`, the `names` in its header, and an `extras` map with the
                string values of columns not in the schema. Otherwise those columns are ignored.
        """
        expected_names = F.lit(list(header_names or schema.names)).cast("array<string>")
        extra_names = F.array_except("names", expected_names)
        lines = self._record_lines(
            F.col("names"),
            F.transform(expected_names, _index_in_header).alias("indexes"),
            F.map_from_arrays(
                extra_names, F.transform(extra_names, _index_in_header)
            ).alias("others"),
        )
        values = F.transform(
            "indexes", lambda index: _parse_field(F.get("fields", index))
        ).alias("values")
        extras = F.transform_values(
            "others", lambda _, index: _parse_field(F.get("fields", index))
        ).alias("extras")
        df = lines.select(
            "file", *(["part", "names", extras] if with_layout else []), values
        )
        string_cols = [
            F.get("values", position).alias(name)
            for position, name in enumerate(schema.names)
        ]
        numeric_types = {
            field.name: field.dataType.simpleString()
            for field in schema
            if field.dataType != StringType()
        }
        return read_numbers(df.select(*df.columns[:-1], *string_cols), numeric_types)

    def malformed_lines(self) -> DataFrame:
        """Return the malformed lines of accepted files, each with a `reason`. Empty lines are excluded."""
        reason = F.when(F.col("fields").isNull(), "broken_quoting").otherwise(
            "surplus_fields"
        )
        malformed = self.lines.where(
            F.col("accepted") & (F.col("status") == "malformed")
        )
        return malformed.select("file", "line", reason.alias("reason"))

    def validate(
        self, expected_cols: Sequence[str] = tuple(RAW_POLICY_SCHEMA.names)
    ) -> DataFrame:
        """Report missing columns, unknown columns and line counts by status for each file, including rejected ones."""
        statuses = ("empty", "malformed", "short", "full")
        count_exprs = {
            f"{status}_lines": F.count_if(F.col("status") == status)
            for status in statuses
        }
        line_counts = self.lines.groupBy("file").agg(
            *[expr.alias(name) for name, expr in count_exprs.items()]
        )
        names = F.col("names")
        expected_names = F.lit(list(expected_cols))
        return join_lookup(self.files(), line_counts, ["file"]).select(
            "file",
            "accepted",
            F.array_join(
                F.sort_array(F.array_except(expected_names, names)), ","
            ).alias("missing_columns"),
            F.array_join(
                F.sort_array(F.array_except(names, expected_names)), ","
            ).alias("unknown_columns"),
            *[F.coalesce(name, F.lit(0)).alias(name) for name in count_exprs],
        )

    def _cells(self) -> DataFrame:
        """Unpivot records to one row per field, with its `file`, `column_name`, header `index` and `value`."""
        column_structs = F.transform(
            F.array_distinct("names"),
            lambda name: F.struct(
                name.alias("column_name"), _index_in_header(name).alias("index")
            ),
        )
        cells = self._record_lines(column_structs.alias("columns")).select(
            "file", "fields", F.inline("columns")
        )
        return cells.withColumn("value", _parse_field(F.get("fields", "index")))

    def infer_types(self) -> DataFrame:
        """Infer the narrowest type that fits all values, and count missing values, per file and column.

        As in most DataFrame libraries, an integer column with missing values is inferred as double.
        """
        value = F.col("value")
        narrowest_type = F.when(value.isNull(), _DECIMAL).otherwise(
            _infer_narrowest_type(value)
        )
        return (
            self._cells()
            .groupBy("file", "column_name")
            .agg(
                F.get(F.lit(list(_INFERRED_TYPES)), F.max(narrowest_type)).alias(
                    "inferred_type"
                ),
                F.count_if(value.isNull()).alias("missing_values"),
            )
        )

    def typed_records(self, reserved: Sequence[str] = ()) -> DataFrame:
        """Return the records with the union of their columns, each cast to its narrowest lossless type.

        Integer columns with nulls stay integers. Columns mixing integers and decimals become strings if a double would
        round the integers. Names that are empty, `reserved` or differ from another only by case get a numeric suffix.
        """
        value = F.col("value")
        widest_type = F.coalesce(
            F.max(F.when(value.isNotNull(), _infer_narrowest_type(value))), F.lit(_TEXT)
        )
        loses_precision = F.bool_or(
            ~parse_number(value, "bigint").between(-(2**53), 2**53)
        )
        lossless_type = F.when(
            (widest_type == _DECIMAL) & loses_precision, _TEXT
        ).otherwise(widest_type)
        columns = (
            self._cells()
            .groupBy("column_name")
            .agg(F.mode("index", True), lossless_type)
            .collect()
        )
        columns.sort(key=itemgetter(1, 0))
        names = [name for name, *_ in columns]
        types = [
            StructType.fromDDL(_INFERRED_TYPES[type_index])
            for *_, type_index in columns
        ]
        return self.records(
            StructType(
                list(
                    map(
                        StructField,
                        _deduplicate_column_names(names, ["file", *reserved]),
                        types,
                    )
                )
            ),
            names,
        )
