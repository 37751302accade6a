"""The delivery archive: a table with one row per line (`file_id`, `line_no`, `line_text`)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymill.sources.deliveries import Deliveries, write_deliveries

LINES_PER_PART = 100_000


def _header_line_agg() -> Column:
    """Return an aggregate expression for a file's first line, or '' if it has none."""
    return F.coalesce(
        F.max(F.when(F.col("line_no") == 1, F.col("line_text"))), F.lit("")
    )


def read_archived_deliveries(archive: DataFrame) -> Deliveries:
    """Read deliveries directly from the archive table, using `file_id` as `file`."""
    origin = F.col("file_id").alias("origin")
    header = F.regexp_replace(_header_line_agg(), "^\ufeff", "").alias("header")
    headers = archive.groupBy(origin).agg(header).withColumn("file", F.col("origin"))
    part = F.floor(F.col("line_no") / LINES_PER_PART).alias("part")
    body = archive.where(F.col("line_no") != 1).select(
        origin, part, F.col("line_text").alias("line")
    )
    return Deliveries.from_headers_and_lines(headers, body)


def restore_files(
    archive: DataFrame,
    folder: str,
    group_by: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Restore each archived file as one delivery in `<folder>/file_id=<id>/`.

    Large deliveries are split into parts to parallelize the write. `group_by` lists additional partition columns
    above `file_id`, which must be constant within a file.
    """
    delivery_cols = [*group_by, "file_id"]
    lines = archive.withColumn("part", F.floor(F.col("line_no") / lines_per_part))
    files = lines.groupBy(*delivery_cols).agg(
        F.collect_set("part").alias("parts"), _header_line_agg().alias("line")
    )
    headers = files.select(*delivery_cols, F.explode("parts").alias("part"), "line")
    body = lines.where(F.col("line_no") != 1).select(
        *delivery_cols, "part", "line_no", F.col("line_text").alias("line")
    )
    write_deliveries(headers, body, folder, delivery_cols, order_by=["line_no"])


def extract_restored_file_id(path: Column) -> Column:
    """Extract the `file_id` from the path of a delivery written by `restore_files`."""
    return F.substring_index(F.substring_index(path, "file_id=", -1), "/", 1).cast(
        "bigint"
    )
