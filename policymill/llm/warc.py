"""Write pages to sharded, byte-for-byte reproducible WARC archives, and read them back.

Records are sorted by URL and id, and range-partitioned into shards of roughly equal size. Boundaries are sampled by row
hash rather than by Spark's random sampling, so they don't depend on the input partitioning. Each task writes one shard
and rolls over to a new file whenever the next compressed record would exceed the size limit. A file is renamed to its
final name only once complete, and becomes part of the archive only once listed in the manifest, which Spark commits
last. Retries are idempotent, writing the same bytes to the same names, and orphaned files from failed tasks are never
read.

Tasks access the folder through PyArrow, so it can be a shared mount, HDFS or an object store. PyArrow reads credentials
from the executors' environment, not from the Hadoop configuration.
"""

import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from math import ceil
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from policymill.functions.columns import column
from policymill.llm import warc_records
from policymill.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    ship_package,
    slice_batches,
)
from policymill.operators.frames import require_columns
from policymill.operators.joins import (
    fits_broadcast,
    join_group_aggregates,
    join_lookup,
)
from policymill.sources.files import exists, make_folder, move
from policymill.sources.scratch import stage

_MB = 1024 * 1024
_MANIFEST = "file string, shard int, records bigint, bytes bigint, sha256 string"
_RECORDS = (
    "page_id bigint, url string, record_id string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, file string, offset bigint"
)
_HEADER_BYTES = 500
# Cap the shard count to bound the sample used to choose boundaries. Beyond the cap, shards grow in size instead.
_MAX_SHARDS = 20_000
_SAMPLES_PER_SHARD = 32
# Including the id and checksum lets the records of a hot URL spread over several shards.
_SORT_KEY = ("url", "page_id", "checksum")
# Hadoop URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(folder: str) -> str:
    """Convert a fully qualified, unescaped Hadoop path to a PyArrow URI."""
    scheme, _, path = folder.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(to_arrow_uri(folder))


def _mark_revisits(pages: DataFrame, index: DataFrame, min_bytes: int) -> DataFrame:
    """Add the `original` that each revisit refers to, and drop the revisit's payload before the shuffle."""
    originals = stage(
        index.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("sha256")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    if fits_broadcast(originals):
        pages = join_lookup(pages, F.broadcast(originals), ["sha256"])
    else:
        pages = join_group_aggregates(pages, originals, ["sha256"], size="copies")
    is_revisit = F.col("original").isNotNull() & ~F.col("original.page_id").eqNullSafe(
        F.col("page_id")
    )
    updates = {
        "original": F.when(is_revisit, F.col("original")),
        "payload": F.when(~is_revisit, F.col("payload")),
    }
    return pages.withColumns(updates).drop("sha256", "copies")


def _to_sort_key(url: str, page_id: int | None, checksum: int) -> tuple:
    """Build a Python sort key that matches Spark's ordering, with null ids first."""
    return url, page_id is not None, page_id or 0, checksum


def _sample_shard_boundaries(index: DataFrame, shard_bytes: int) -> list[tuple]:
    """Return the sort keys at which shards start, sampling rows with probability proportional to size.

    URLs can be long, so the sorted sample is fetched one partition at a time and only the boundaries are kept.
    """
    record_bytes = F.col("payload_bytes") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 1
    num_shards = min(ceil(total_bytes / shard_bytes), _MAX_SHARDS)
    bytes_per_sample = ceil(total_bytes / num_shards / _SAMPLES_PER_SHARD)
    sampled = (
        index.where(
            F.pmod(F.xxhash64(*_SORT_KEY), F.lit(bytes_per_sample)) < record_bytes
        )
        .select(*_SORT_KEY)
        .distinct()
    )
    keys = stage(sampled)
    num_keys = keys.count()
    boundary_positions = {
        num_keys * shard // num_shards for shard in range(1, num_shards)
    }
    sorted_keys = keys.orderBy(*_SORT_KEY).toLocalIterator()
    return [
        _to_sort_key(*key)
        for position, key in enumerate(sorted_keys)
        if position in boundary_positions
    ]


def _assign_shard(spark: SparkSession, cuts: list[tuple]) -> Column:
    ship_package(spark)
    broadcast_boundaries = spark.sparkContext.broadcast(cuts)

    @F.arrow_udf("int")
    def find_shard(urls: pa.Array, ids: pa.Array, checksums: pa.Array) -> pa.Array:
        keys = map(
            _to_sort_key, urls.to_pylist(), ids.to_pylist(), checksums.to_pylist()
        )
        return pa.array(
            [bisect_right(broadcast_boundaries.value, key) for key in keys], pa.int32()
        )

    return find_shard(*_SORT_KEY)


def _assign_records_to_files(
    pages: Iterator[dict], date: str, level: int, file_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (shard, file index within the shard, compressed record) for each page of the sorted input."""
    for shard, shard_pages in groupby(pages, itemgetter("shard")):
        file_index = current_bytes = 0
        for _, duplicates in groupby(shard_pages, itemgetter("page_id", "url", "sha1")):
            for duplicate_index, page in enumerate(duplicates):
                record = warc_records.serialize_record(
                    page, duplicate_index, date, level
                )
                if current_bytes and current_bytes + len(record) > file_bytes:
                    file_index, current_bytes = file_index + 1, 0
                current_bytes += len(record)
                yield shard, file_index, record


def _write_file(
    folder: str, shard: int, file_index: int, records: Iterator[bytes]
) -> dict:
    """Write one file under a temporary name, rename it, and return its manifest entry."""
    file_system, root = _resolve_file_system(folder)
    name = f"pages-{shard:05d}-{file_index:05d}.warc.gz"
    temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
    digest, count, size = hashlib.sha256(), 0, 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_MB
    ) as stream:
        for record in records:
            stream.write(record)
            digest.update(record)
            count, size = count + 1, size + len(record)
    file_system.move(temp_path, f"{root}/{name}")
    return {
        "file": name,
        "shard": shard,
        "records": count,
        "bytes": size,
        "sha256": digest.hexdigest(),
    }


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    revisit_min_bytes: int = 1000,
    shard_bytes: int = 32 * _MB,
    file_bytes: int = 1024 * _MB,
    level: int = 6,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page to `folder`, which must not already contain an archive, and return the manifest.

    Identical payloads of at least `revisit_min_bytes` are deduplicated: the page with the largest id is written as a
    response and the others as revisits. A shard holds about `shard_bytes` uncompressed. A file holds at most
    `file_bytes` compressed, unless a single record is larger. A naive `captured_at` is treated as UTC.

    Null HTML is written as an empty payload, a null or empty URL as about:blank, and null ids sort first. Duplicate
    rows each get a record with a unique record id; if they tie for the largest page id, all are responses.
    Empty input gives an empty manifest. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = make_folder(spark, folder)
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds an archive")
    date = f"{captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at:%Y-%m-%dT%H:%M:%SZ}"

    page_id = column(id_column).cast("bigint")
    url = F.make_valid_utf8(F.coalesce(column(url_column), F.lit("")))
    payload = F.coalesce(column(html_column).cast("binary"), F.lit(b""))
    records = require_columns(pages, [id_column, url_column, html_column]).select(
        page_id.alias("page_id"),
        url.alias("url"),
        payload.alias("payload"),
        F.length(payload).cast("bigint").alias("payload_bytes"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.unhex(F.sha2(payload, 256)).alias("sha256"),
        F.crc32(payload).alias("checksum"),
    )
    index = stage(records.drop("payload", "sha1"))
    boundaries = _sample_shard_boundaries(index, shard_bytes)
    sorted_records = (
        _mark_revisits(records, index, revisit_min_bytes)
        .withColumn("shard", _assign_shard(spark, boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions(*_SORT_KEY, "sha1")
        .drop("checksum")
    )
    schema = to_arrow_schema(StructType.fromDDL(_MANIFEST))

    def write_shard(batches: Batches) -> Batches:
        rows = (
            page
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        for (shard, file_index), file_records in groupby(
            _assign_records_to_files(rows, date, level, file_bytes), itemgetter(0, 1)
        ):
            yield pa.RecordBatch.from_pylist(
                [
                    _write_file(
                        folder, shard, file_index, map(itemgetter(2), file_records)
                    )
                ],
                schema,
            )

    temp_manifest_path = f"{folder}/manifest-{uuid.uuid4().hex}.open"
    map_batches(sorted_records, write_shard, [], _MANIFEST).write.parquet(
        temp_manifest_path
    )
    move(spark, temp_manifest_path, f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file of a committed archive, with `file`, `shard`, `records`, `bytes` and `sha256`."""
    if not exists(spark, f"{folder}/manifest"):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def _read_file(folder: str, entry: dict) -> Iterator[list[dict]]:
    """Yield the records of a manifest entry's file in batches of bounded size."""
    file_system, root = _resolve_file_system(folder)
    records, buffered_bytes, count = [], 0, 0
    with file_system.open_input_stream(
        f"{root}/{entry['file']}", compression=None, buffer_size=_MB
    ) as stream:
        for offset, content in warc_records.members(stream):
            records.append(
                warc_records.parse_record(content)
                | {"file": entry["file"], "offset": offset}
            )
            buffered_bytes, count = buffered_bytes + len(content), count + 1
            if buffered_bytes >= SLICE_BYTES:
                yield records
                records, buffered_bytes = [], 0
    if count != entry["records"]:
        raise ValueError(
            f"{entry['file']} has {count} records, but the manifest says {entry['records']}"
        )
    yield records


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read an archive committed by `write_warc`, one row per record. A corrupt or truncated file fails the read.

    The columns are `page_id`, `url`, `record_id`, `record_type`, `refers_to` (the original's page id, for a revisit),
    `payload_bytes` and `payload_digest` (hex SHA-1) of the full payload, `file`, `offset` and, unless `payloads` is
    false, `payload`, which is null for a revisit. Files are streamed, one per task.
    """
    manifest = read_manifest(spark, folder)
    folder = make_folder(spark, folder)
    schema_ddl = f"{_RECORDS}, payload binary" if payloads else _RECORDS
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_files(batches: Batches) -> Batches:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            for records in _read_file(folder, entry):
                yield pa.RecordBatch.from_pylist(records, schema)

    return map_batches(
        manifest.repartitionByRange(max(manifest.count(), 1), "file"),
        read_files,
        [],
        schema_ddl,
    )
