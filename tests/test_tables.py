"""Tests for table replacement, swaps, compaction and change log persistence."""

from datetime import date, timedelta
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policymill.jobs.cleaning import clean_in_place, clean_table, clean_with_log
from policymill.jobs.compaction import compact_table, get_partition_file_stats
from policymill.session import run_concurrently, sql_settings
from policymill.sources import files, tables
from policymill.sources.change_log import read_log
from policymill.sources.scratch import Workspace, get_scratch_root
from policymill.sources.tables import (
    MissingValueError,
    SchemaChangeError,
    append_rows,
    create_table,
    overwrite_partitions,
    partition_columns,
    read_table,
    replace_rows_by_key,
    replace_table,
    store_table,
    swap_table,
    get_table_location,
)
from tests.support import (
    RUN_TIME,
    list_data_files,
    make_df,
    get_physical_plan,
    make_policy,
    collect_sorted_rows,
)


def test_clean_in_place_changes_schema_only_when_allowed(spark, workspace):
    table = f"spark_catalog.{workspace.table('policies')}"
    rows_before = collect_sorted_rows(
        replace_table(make_df(spark, [make_policy(Premium="-5")]), table)
    )
    with pytest.raises(SchemaChangeError, match="Premium"):
        clean_in_place(spark, table, RUN_TIME)
    assert collect_sorted_rows(spark.table(table)) == rows_before

    assert (
        clean_in_place(spark, table, RUN_TIME, allow_schema_change=True).first().Premium
        == 5.0
    )
    assert clean_in_place(spark, table, RUN_TIME).first().Premium == 5.0


def test_clean_table_overwrites_target_rows_and_schema(spark, workspace):
    source = workspace.table("raw")
    target = workspace.table("clean")
    replace_table(make_df(spark, [("1/2/2020",), (None,)], "Date_lapse string"), source)
    replace_table(spark.range(5), target)
    result = clean_table(spark, source, target, RUN_TIME)
    assert result.counts == {"rows_before": 2, "rows_after": 2}
    assert spark.table(target).columns == [
        "Date_lapse",
        "Processing_Timestamp",
        "Data_Version",
        "Last_Modified",
    ]


def test_swap_keeps_old_table_until_write_succeeds(spark, workspace):
    table = workspace.table("numbers")
    spark.range(3).write.saveAsTable(table)
    with pytest.raises(PySparkException, match="broken on purpose"):
        swap_table(
            spark.table(table).select(
                F.raise_error("broken on purpose").cast("bigint").alias("id")
            ),
            table,
        )
    assert collect_sorted_rows(spark.table(table)) == [(0,), (1,), (2,)]

    assert collect_sorted_rows(
        swap_table(spark.table(table).where("id > 1"), table)
    ) == [(2,)]
    [backup_table] = spark.catalog.listTables(workspace.database, "numbers__before_*")
    assert spark.table(workspace.table(backup_table.name)).count() == 3


def test_swap_preserves_partitioning(spark, workspace):
    table = workspace.table("days")
    df = make_df(spark, [(1, 10), (2, 20)], "value int, part int")
    create_table(spark, table, df.schema, ["part"])
    append_rows(df, table)
    assert collect_sorted_rows(
        swap_table(spark.table(table).where("value = 2"), table)
    ) == [(2, 20)]
    assert partition_columns(spark, table) == ["part"]


def test_partitioned_table_is_fully_replaced_in_dynamic_overwrite_mode(
    spark, workspace
):
    table = workspace.table("days")
    df = make_df(spark, [(1, 10)], "value int, part int")
    with sql_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for _ in range(2):
            create_table(spark, table, df.schema, ["part"])
            append_rows(df, table)
    assert collect_sorted_rows(spark.table(table)) == [(1, 10)]


def test_append_matches_columns_by_name_and_rejects_type_mismatches(spark, workspace):
    table = workspace.table("days")
    df = make_df(spark, [(10, 1)], "part int, value int")
    create_table(spark, table, df.schema, ["part"])
    append_rows(df, table)
    assert spark.table(table).first().asDict() == {"part": 10, "value": 1}
    with pytest.raises(SchemaChangeError):
        append_rows(df.withColumn("value", F.lit("1")), table)


def test_compaction_merges_small_files_splits_large_partitions_and_skips_compact_ones(
    spark, workspace
):
    table = workspace.table("days")
    target_file_bytes = 200_000
    large_partition, small_partition, compact_partition = (
        date(2020, 1, day) for day in (1, 2, 3)
    )

    def make_partition_df(day, row_count, seed):
        return spark.range(row_count, numPartitions=1).select(
            F.rand(seed).alias("value"), F.lit(day).alias("day")
        )

    create_table(
        spark, table, make_partition_df(compact_partition, 0, 0).schema, ["day"]
    )
    assert compact_table(spark, table, target_file_bytes).counts == {
        "partition_rewrites": 0
    }
    append_rows(make_partition_df(compact_partition, 10, 0), table)
    unaffected_files = list_data_files(get_table_location(spark, table))
    make_partition_df(large_partition, 60_000, 1).union(
        make_partition_df(small_partition, 100, 2)
    ).repartition(8).write.insertInto(table)
    rows_before = collect_sorted_rows(spark.table(table))

    assert (
        collect_sorted_rows(compact_table(spark, table, target_file_bytes).table)
        == rows_before
    )
    assert {
        row.day: row.files for row in get_partition_file_stats(spark, table).collect()
    } == {large_partition: 3, small_partition: 1, compact_partition: 1}
    files_after = list_data_files(get_table_location(spark, table))
    assert unaffected_files < files_after
    compact_table(spark, table, target_file_bytes)
    assert list_data_files(get_table_location(spark, table)) == files_after


def test_append_rejects_nulls_in_required_columns(spark, workspace):
    table = workspace.table("keyed")
    schema = StructType.fromDDL("a int not null, b int not null, c int not null, d int")
    create_table(spark, table, schema, ["c"])
    with pytest.raises(MissingValueError) as exc_info:
        append_rows(
            make_df(
                spark,
                [(1, 1, 1, 1), (None, 1, 1, 1), (1, 1, None, None)],
                schema.toNullable(),
            ),
            table,
        )
    assert exc_info.value.columns == ["a", "c"] and spark.table(table).isEmpty()
    append_rows(make_df(spark, [(1, 1, 1, None)], schema.toNullable()), table)
    assert spark.table(table).count() == 1


def test_read_completes_replacement_interrupted_between_renames(
    spark, workspace, monkeypatch
):
    table = workspace.table("numbers")
    original_rename = tables._rename
    replace_table(spark.range(1), table)

    def fail_on_second_rename(session, name, new_name):
        if new_name == table:
            raise OSError("power cut")
        original_rename(session, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables, "_rename", fail_on_second_rename)
        replace_table(spark.range(2), table)
    assert read_table(spark, table).count() == 2


def test_concurrent_jobs_on_different_tables_preserve_all_rows(spark, workspace):
    df = spark.range(6).select("id", (F.col("id") % 3).alias("part"))
    table_names = [
        workspace.table(name)
        for name in ("compacted", "also_compacted", "refreshed", "loaded")
    ]
    for name in table_names:
        store_table(df.coalesce(1), name, partition_by=["part"])

    def append_and_compact(name):
        append_rows(df.where("id = 0"), name)
        compact_table(spark, name)

    for iteration in range(1, 7):
        run_concurrently(
            spark,
            *[partial(append_and_compact, name) for name in table_names[:2]],
            lambda: replace_rows_by_key(
                table_names[2], df.where("id = 1").select("id"), df.where("id = 1")
            ),
            lambda: store_table(df, table_names[3], partition_by=["part"]),
        )
        assert [spark.table(name).count() for name in table_names] == [
            6 + iteration,
            6 + iteration,
            6,
            6,
        ]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode", None) is None


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHash"), (10, "ShuffledHash"), (1, "SortMerge")]
)
def test_replace_rows_by_key_uses_sort_merge_join_only_when_keys_exceed_hash_join_limit(
    spark, workspace, monkeypatch, limit, join
):
    table = workspace.table("keyed")
    schema = "id int, part int"
    plans = []

    def capture_plan_and_overwrite(df, *args):
        plans.append(get_physical_plan(df))
        overwrite_partitions(df, *args)

    monkeypatch.setattr(tables, "overwrite_partitions", capture_plan_and_overwrite)
    monkeypatch.setattr("policymill.operators.joins.BROADCAST_LIMIT_BYTES", limit)
    initial_rows = [(1, 10), (1, 10), (2, 20), (3, 20), (None, 30), (4, 40)]
    store_table(make_df(spark, initial_rows, schema), table, partition_by=["part"])
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        replace_rows_by_key(
            table,
            make_df(spark, [(1,), (2,), (None,)], "id int"),
            make_df(spark, [(1, 10), (5, 50)], schema),
        )
    assert collect_sorted_rows(spark.table(table)) == [
        (1, 10),
        (3, 20),
        (4, 40),
        (5, 50),
    ]
    assert len(plans) == 1 and f"{join}Join" in plans[0]


def test_overwrite_partitions_rejects_table_without_dynamic_overwrite_mode(
    spark, workspace
):
    table = workspace.table("foreign")
    df = make_df(spark, [(1, 10), (2, 20)], "value int, part int")
    df.write.saveAsTable(table, partitionBy="part")
    with pytest.raises(ValueError, match="partitionOverwriteMode"):
        overwrite_partitions(df.limit(1), table)
    assert spark.table(table).count() == 2


@pytest.mark.parametrize("crash", [False, True])
def test_compaction_does_not_rewrite_full_size_files(
    spark, workspace, monkeypatch, crash
):
    table = workspace.table("days")
    original_move = files.move
    df = spark.range(40_000, numPartitions=2).select(
        F.rand(1).alias("value"), F.lit("a b").alias("day")
    )
    store_table(df, table, partition_by=["day"])
    full_size_files = list_data_files(get_table_location(spark, table))
    for _ in range(3):
        append_rows(df.limit(5), table)
    rows_before = collect_sorted_rows(spark.table(table))

    def fail_on_first_backup_move(session, source, target):
        if "__before_" in target:
            raise OSError("power cut")
        original_move(session, source, target)

    if crash:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(files, "move", fail_on_first_backup_move)
            compact_table(spark, table, 200_000)
    assert (
        collect_sorted_rows(compact_table(spark, table, 200_000).table) == rows_before
    )
    assert len(
        list_data_files(get_table_location(spark, table)) - full_size_files
    ) == 1 and all(path.exists() for path in full_size_files)


def test_rerun_without_changes_clears_only_its_run_date_from_change_log(
    spark, workspace
):
    log_dir = workspace.folder("log")
    yesterday = RUN_TIME - timedelta(days=1)
    dirty_df, clean_df = (
        make_df(spark, [(1, premium)], "ID bigint, Premium string")
        for premium in ("-1", "1")
    )
    clean_with_log(dirty_df, log_dir, yesterday)
    clean_with_log(dirty_df, log_dir, RUN_TIME)
    assert read_log(spark, log_dir).count() == 2
    clean_with_log(clean_df, log_dir, RUN_TIME)
    assert collect_sorted_rows(read_log(spark, log_dir).select("run_date")) == [
        (yesterday.date(),)
    ]


def test_scratch_space_uses_session_checkpoint_dir(spark, tmp_path):
    get_scratch_root(spark)
    with sql_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with sql_settings(
            spark, {"spark.checkpoint.dir": str(tmp_path / "it's shared")}
        ):
            workspace = Workspace(spark)
    replace_table(spark.range(1), workspace.table("one"))
    replace_table(spark.range(2), workspace.table("one"))
    assert spark.table(workspace.table("one")).count() == 2
    assert (
        list_data_files(str(tmp_path))
        == list_data_files(str(tmp_path / "it's shared"))
        != set()
    )


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
