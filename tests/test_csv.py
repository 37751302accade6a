"""Tests for CSV delivery ingestion and CSV export. All files, including malformed lines, are synthetic."""

import csv
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policymill.jobs.deliveries import process_deliveries, process_with_own_columns
from policymill.plans.deliveries import csv_scan
from policymill.plans.deliveries_sql import DELIVERED_CELLS, select_typed_records
from policymill.schema import PII_COLUMNS
from policymill.session import sql_settings
from policymill.sources import deliveries
from policymill.sources.change_log import read_log
from policymill.sources.csv_files import read_csv, write_csv
from policymill.sources.deliveries import Deliveries
from policymill.sources.line_archive import restore_files, extract_restored_file_id
from tests.support import (
    RUN_TIME,
    assert_same_table,
    list_data_files,
    make_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.mark.parametrize("few_files", [True, False])
def test_skips_only_first_line_of_file_split_across_partitions(
    spark, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr(deliveries, "fits_broadcast", lambda _: few_files)
    lines = ["Premium,ID" if n % 100 == 0 else f"{n}.5,{n}" for n in range(3000)]
    (tmp_path / "large.csv").write_text("\r\n".join(lines), newline="")
    (tmp_path / "other order.csv").write_text("\ufeffID,Premium\n-1,NA\n")
    with sql_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        records_df = Deliveries.from_folder(spark, str(tmp_path)).records(
            StructType.fromDDL("ID int, Premium string")
        )
        actual = collect_sorted_rows(records_df.drop("file"))
    assert actual == [(None, "Premium")] * 29 + [(-1, None)] + [
        (n, f"{n}.5") for n in range(3000) if n % 100
    ]


def test_large_archived_file_is_restored_in_parts_with_one_file_id(spark, workspace):
    lines = [
        (-7, line_no, text)
        for line_no, text in enumerate(["ID", *map(str, range(25))], start=1)
    ]
    restored_dir = workspace.folder("restored")
    archive_df = make_df(
        spark, lines[::-1], "file_id bigint, line_no bigint, line_text string"
    )
    restore_files(archive_df, restored_dir, lines_per_part=10)
    parts = [path.read_text().split() for path in sorted(list_data_files(restored_dir))]
    assert [part[0] for part in parts] == ["ID"] * 3
    assert [text for part in parts for text in part[1:]] == list(map(str, range(25)))
    assert collect_sorted_rows(
        Deliveries.from_folder(spark, restored_dir)
        .files()
        .select(extract_restored_file_id(F.col("file")))
    ) == [(-7,)]


def test_processing_quarantines_invalid_input_and_is_idempotent(
    spark, workspace, identities, tmp_path
):
    (tmp_path / "good.csv").write_text('ID,Premium\n1,-5\n2,NA\n\n3,"4\n4,5,6\n,7\n')
    (tmp_path / "keyless.csv").write_text("id,Premium\n9,-5\n")
    (tmp_path / "no bytes.csv").touch()
    output_dir, log_dir, rejects_dir = map(
        workspace.folder, ["output", "log", "rejects"]
    )
    for _ in range(2):
        result = process_deliveries(
            spark, str(tmp_path), output_dir, log_dir, rejects_dir, identities, RUN_TIME
        )
    assert result.counts == {"rows_loaded": 3}
    loaded_df = result.table.select("ID", "Premium", F.length("ZipCode"))
    assert collect_sorted_rows(loaded_df) == [
        (None, 7.0, None),
        (1, None, 5),
        (2, None, 5),
    ]
    assert collect_sorted_rows(read_log(spark, log_dir).select("ID", "rule")) == [
        (1, "negative_removed")
    ]
    malformed_df = spark.read.parquet(f"{rejects_dir}/malformed_lines").drop("file")
    assert collect_sorted_rows(malformed_df) == [
        ('3,"4', "broken_quoting"),
        ("4,5,6", "surplus_fields"),
    ]
    rejected_files = collect_sorted_rows(
        spark.read.parquet(f"{rejects_dir}/rejected_files").select(
            F.substring_index("file", "/", -1)
        )
    )
    assert rejected_files == [("keyless.csv",), ("no%20bytes.csv",)]


def test_filenames_with_special_characters_are_listed_once(spark, tmp_path):
    for name in ("a b.csv", "100%.csv", "a%20b.csv", "é+#.csv"):
        (tmp_path / name).write_text("ID\n1\n")
    assert (
        collect_sorted_rows(
            Deliveries.from_folder(spark, str(tmp_path)).files().select("accepted")
        )
        == [(True,)] * 4
    )


def test_input_is_not_reread_after_parsing(spark, tmp_path):
    (tmp_path / "a.csv").write_text('ID\n1\n"\n')
    source = Deliveries.from_folder(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("ID\n2\n3\n")
    assert (
        collect_sorted_rows(source.records().select("ID")),
        source.malformed_lines().count(),
    ) == ([(1,)], 1)


def test_processing_can_preserve_per_delivery_schema(
    spark, workspace, identities, tmp_path
):
    (tmp_path / "a.csv").write_text(
        'Ref.,ID,PaymentDate,Premium,Ref.\n"0,""7",1,31/1/2020,-5,x\n\t,,soon,2\n'
    )
    (tmp_path / "b.csv").write_text("ID,updated_by\n")
    output_dir, log_dir, rejects_dir = map(
        workspace.folder, ["output", "log", "rejects"]
    )
    for _ in range(2):
        result = process_with_own_columns(
            spark, str(tmp_path), output_dir, log_dir, rejects_dir, identities, RUN_TIME
        )
    assert result.counts == {"rows_loaded": 2}
    rows_by_delivery = {
        path.parts[-3]: list(csv.reader(path.read_text().splitlines()))
        for path in list_data_files(output_dir)
    }
    assert rows_by_delivery["delivery=b.csv"] == [["ID", "updated_by", *PII_COLUMNS]]
    header, *records = rows_by_delivery["delivery=a.csv"]
    assert header == ["Ref.", "ID", "PaymentDate", "Premium", *PII_COLUMNS]
    assert sorted(record[:4] for record in records) == [
        ["", "", "", "2.0"],
        ['0,"7', "1", "2020-01-31", ""],
    ]
    assert collect_sorted_rows(
        read_log(spark, log_dir).select("ID", "column_name", "rule")
    ) == [
        (None, "PaymentDate", "date_unparsable"),
        (1, "PaymentDate", "date_standardized"),
        (1, "Premium", "negative_removed"),
    ]


def test_export_round_trips_arbitrary_text_with_spark_and_python_readers(
    spark, workspace
):
    rng = random.Random(5)

    def generate_text():
        return "".join(
            rng.choices('",\\\r\n \t#aé😀\x00\x01\x85\u2028', k=rng.randrange(6))
        )

    numbers = [float("nan"), float("inf"), float("-inf"), 1e-300, None]
    rows = [
        (generate_text(), rng.choice(numbers), generate_text()) for _ in range(5000)
    ] + [(None, None, None), ("NA", 0.1, "null")]
    df = make_df(spark, rows, "one string, number double, other string")
    export_dir = workspace.folder("export")
    write_csv(df, export_dir)

    expected = [
        (first_text or None, number, second_text or None)
        for first_text, number, second_text in rows
    ]
    assert_same_table(
        read_csv(spark, export_dir, df.schema), make_df(spark, expected, df.schema)
    )
    text_pairs = []
    for path in list_data_files(export_dir):
        with path.open(newline="", encoding="utf-8") as file:
            text_pairs += [
                (record["one"], record["other"]) for record in csv.DictReader(file)
            ]
    assert sorted(text_pairs) == sorted(
        (first_text or "", second_text or "") for first_text, _, second_text in rows
    )


def test_scan_keeps_all_columns_and_infers_lossless_types(spark, tmp_path):
    large_int = 2**53 + 1
    (tmp_path / "a.csv").write_text(
        f"ID,fraction,word,wide\n{large_int},1,1,{large_int}\nNA,2,2,2\n"
    )
    (tmp_path / "b.csv").write_text(
        "ID,fraction,word,wide,Word,file\n3,3.5,x,0.5,a.b,7\n"
    )
    scanned_df = (
        Deliveries.from_folder(spark, str(tmp_path)).typed_records().drop("file")
    )
    assert scanned_df.columns == ["ID", "fraction", "word", "wide", "Word_2", "file_2"]
    assert collect_sorted_rows(scanned_df) == [
        (None, 2.0, "2", "2", None, None),
        (3, 3.5, "x", "0.5", "a.b", 7),
        (large_int, 1.0, "1", str(large_int), None, None),
    ]


def test_scan_of_standard_dataset_is_lossless(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scanned_df = csv_scan(spark, data_dir)
    column_types = dict(scanned_df.dtypes[1:])
    assert set(column_types) == set(
        run_sql(DELIVERED_CELLS, data_dir)["column_name"].to_pylist()
    )
    assert (column_types["ID"], column_types["Notes"]) == ("bigint", "string")
    assert_same_table(scanned_df, run_sql(select_typed_records(column_types), data_dir))
