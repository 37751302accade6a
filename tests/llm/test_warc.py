import gzip
import hashlib
import random
from datetime import datetime

import pytest

from policymill.llm import warc
from policymill.llm.warc import read_warc, write_warc
from tests.llm.plain import generate_words
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURE_TIME = datetime(2025, 6, 1, 12)
SMALL_SIZE_LIMITS = dict(shard_bytes=150_000, file_bytes=20_000)

_rng = random.Random(8)
CRAWLED_PAGES = [
    (
        n,
        f"http://example.org/{0 if n % 3 == 0 else n:03d}",
        " ".join(generate_words(_rng, 200)),
    )
    for n in range(600)
]


def files(directory) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def test_writes_sorted_size_limited_deterministic_files_with_manifest(
    spark, table, tmp_path
):
    manifest = (
        write_warc(
            table(CRAWLED_PAGES, PAGES_SCHEMA),
            str(tmp_path / "one run"),
            CAPTURE_TIME,
            **SMALL_SIZE_LIMITS,
        )
        .orderBy("file")
        .collect()
    )
    write_warc(
        table(CRAWLED_PAGES[::-1], PAGES_SCHEMA, partitions=7),
        str(tmp_path / "other"),
        CAPTURE_TIME,
        **SMALL_SIZE_LIMITS,
    )
    written_files = files(tmp_path / "one run")
    assert written_files == files(tmp_path / "other") and not list(
        tmp_path.rglob("*.open")
    )
    assert [(row.file, row.bytes, row.sha256) for row in manifest] == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in written_files.items()
    ]
    assert (
        len({row.shard for row in manifest}) > 3
        and max(row.bytes for row in manifest) <= 20_000
    )
    assert all(
        row.bytes > 18_000
        for row, next_row in zip(manifest, manifest[1:])
        if row.shard == next_row.shard
    )

    records = (
        read_warc(spark, str(tmp_path / "one run")).orderBy("file", "offset").collect()
    )
    assert [(row.page_id, row.url, row.payload.decode()) for row in records] == sorted(
        CRAWLED_PAGES, key=lambda page: page[1]
    )
    assert len({row.file[:11] for row in records if row.url.endswith("/000")}) > 1
    content_from_offset = gzip.decompress(
        written_files[records[5].file][records[5].offset :]
    )
    assert content_from_offset.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_records_are_sorted_by_full_url_then_page_id(spark, table, tmp_path):
    url_prefix = "http://example.org/" + "p" * 3000
    suffixes = [
        "",
        "!",
        "/",
        *(f"/{i:03d}" for i in range(300)),
        "/é",
        "/é\t",
        "/é 0",
        "/\uff5e",
        "/😀",
    ]
    keys = [(page_id, url_prefix) for page_id in (None, -(2**63), -7, 0, 16)]
    keys += [(1000 - i, url_prefix + suffix) for i, suffix in enumerate(suffixes)]
    pages = [(*key, html) for key, (_, _, html) in zip(keys, CRAWLED_PAGES)]
    manifest_df = write_warc(
        table(pages, PAGES_SCHEMA), str(tmp_path), CAPTURE_TIME, **SMALL_SIZE_LIMITS
    )
    records = (
        read_warc(spark, str(tmp_path), payloads=False)
        .orderBy("file", "offset")
        .collect()
    )
    assert [row.page_id for row in records] == [page_id for page_id, _ in keys]
    assert manifest_df.select("shard").distinct().count() > 1


@pytest.mark.parametrize("small", [True, False])
def test_revisit_records_and_edge_case_rows_round_trip(
    spark, table, tmp_path, monkeypatch, small
):
    monkeypatch.setattr(warc, "fits_broadcast", lambda df: small)
    html_at_threshold = "é" * 500
    html_below_threshold = "x" * 999
    large_html = "\r\n\r\nWARC/1.1\r\n" * 300_000
    expected = [
        (1, "http://a/", html_at_threshold, 3),
        (None, "http://b/", html_at_threshold, 3),
        (3, "http://c/", html_at_threshold, None),
        (3, "http://c/", html_at_threshold, None),
        (4, None, html_below_threshold, None),
        (5, "", html_below_threshold, None),
        (6, "http://é/ a\r\nWARC-Type: revisit", None, None),
        (-7, "http://d/", "", None),
        (8, "http://e/" + "p" * 5000, large_html, None),
    ]
    write_warc(
        table([page[:3] for page in expected], PAGES_SCHEMA),
        str(tmp_path),
        CAPTURE_TIME,
    )
    records_df = read_warc(spark, str(tmp_path))
    assert (
        records_df.select("record_id").distinct().count()
        == records_df.count()
        == len(expected)
    )
    actual_df = records_df[
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    ]
    assert set(collect_sorted_rows(actual_df)) == {
        (
            page_id,
            len(body),
            hashlib.sha1(body).hexdigest(),
            refers_to,
            *(("revisit", None) if refers_to else ("response", body)),
        )
        for page_id, _, html, refers_to in expected
        for body in [(html or "").encode()]
    }
    content = gzip.decompress(b"".join(files(tmp_path).values())).decode()
    first_response = records_df.where("page_id = 3").orderBy("offset").first()
    assert content.count(f"WARC-Refers-To: {first_response.record_id}\r\n") == 2


def test_only_committed_and_intact_files_are_read(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    # Simulate partial files left by a failed run and, further down, a corrupted file.
    (tmp_path / "pages-00000-00000.warc.gz").write_bytes(b"half a file")
    (tmp_path / "pages-00009-00000.warc.gz").write_bytes(b"half a file")
    write_warc(table(CRAWLED_PAGES[:5], PAGES_SCHEMA), str(tmp_path), CAPTURE_TIME)
    assert read_warc(spark, str(tmp_path)).count() == 5
    with pytest.raises(FileExistsError):
        write_warc(table(CRAWLED_PAGES[:5], PAGES_SCHEMA), str(tmp_path), CAPTURE_TIME)

    path = tmp_path / "pages-00000-00000.warc.gz"
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b" w1 ", b" w2 "))
    )
    with pytest.raises(Exception, match="doesn't match its digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_converts_hadoop_paths_to_pyarrow_uris():
    # The bucket and host are placeholders.
    assert (
        warc.to_arrow_uri("s3a://example-bucket/crawl 1")
        == "s3://example-bucket/crawl%201"
    )
    assert (
        warc.to_arrow_uri("hdfs://example.org:8020/50%/#1")
        == "hdfs://example.org:8020/50%25/%231"
    )


def test_supports_directory_names_that_need_uri_escaping(spark, table, tmp_path):
    output_dir = tmp_path / "crawl #1 é%20"
    write_warc(table(CRAWLED_PAGES[:5], PAGES_SCHEMA), str(output_dir), CAPTURE_TIME)
    assert files(output_dir) and read_warc(spark, str(output_dir)).count() == 5


def test_empty_input_produces_empty_archive(spark, table, tmp_path):
    assert (
        write_warc(table([], PAGES_SCHEMA), str(tmp_path), CAPTURE_TIME).count()
        == read_warc(spark, str(tmp_path)).count()
        == 0
    )
