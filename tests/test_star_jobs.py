"""Tests for the star schema jobs: table writes, preservation of unaffected data, and failure handling."""

from dataclasses import fields
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policymill import cli
from policymill.jobs import rebuild
from policymill.jobs.cleaning import build_warehouse_rows
from policymill.jobs.erasure import erase_expired
from policymill.jobs.feed import (
    maintain_warehouse,
    merge_customer_feed,
    refresh_facts,
    store_current_customers,
    initialize_clean_table,
    upsert_feed,
)
from policymill.jobs.star import (
    InvalidRowsError,
    StarTables,
    append_facts,
    convert_star,
    load_fact,
    load_star,
    recover_facts,
)
from policymill.operators import star
from policymill.operators.conform import (
    conform_to_schema,
    build_rejection_reasons,
    find_invalid_rows,
    is_valid_row,
)
from policymill.plans.dataset_sql import FACTS, money_sum
from policymill.plans.star import compact_fact_table
from policymill.reports.retention import summarize_contract_starts
from policymill.schema import (
    DIM_CUSTOMER_SCHEMA,
    DIM_VEHICLE_SCHEMA,
    FEED_SCHEMA,
    RAW_POLICY_SCHEMA,
    CONTRACT_START,
)
from policymill.sources.change_log import read_log
from policymill.sources.scratch import Workspace
from policymill.sources.tables import (
    SchemaChangeError,
    convert_table,
    partition_columns,
    replace_table,
    get_table_details,
    get_table_location,
)
from tests.support import (
    RUN_TIME,
    assert_same_table,
    list_data_files,
    make_df,
    message,
    make_policy,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def tables(workspace):
    return rebuild.WarehouseTables.in_database(workspace.database)


def make_cleaned_df(spark, *rows):
    return spark.createDataFrame(
        build_warehouse_rows(make_df(spark, list(rows)), RUN_TIME).toArrow()
    )


def list_table_files(spark, *tables):
    return {
        path
        for table in tables
        for path in list_data_files(get_table_location(spark, table))
    }


@pytest.mark.parametrize(
    ("target", "fitting", "overflowing"),
    [
        (
            "smallint",
            {32767.9: 32767, -32768.9: -32768, -0.5: 0},
            [32768.0, -32769.0, float("inf")],
        ),
        ("bigint", {-(2.0**63): -(2**63)}, [2.0**63, float("-inf")]),
        (
            "decimal(4,2)",
            {
                1.005: Decimal("1.01"),
                -2.675: Decimal("-2.68"),
                99.994: Decimal("99.99"),
            },
            [99.995, -99.995],
        ),
    ],
)
def test_double_casts_detect_overflow_at_type_bounds(
    spark, target, fitting, overflowing
):
    schema = StructType.fromDDL(f"raw double, value {target}")
    df = make_df(
        spark,
        [(n, n) for n in [*fitting, *overflowing, float("nan"), None]],
        "raw double, value double",
    )
    valid_df = df.where(is_valid_row(build_rejection_reasons(df, schema)))
    assert dict(collect_sorted_rows(conform_to_schema(valid_df, schema))) == fitting | {
        "NaN": None,
        None: None,
    }
    rejection_reasons = {
        tuple(reason)
        for row in find_invalid_rows(df, schema).collect()
        for reason in row.faults
    }
    assert rejection_reasons == {
        ("value", "overflow", number) for number in overflowing
    }


def test_star_load_enforces_schema_stores_rejected_rows_and_is_idempotent(
    spark, tables
):
    rows = (
        make_policy(),
        make_policy(Power="110.7", Area=1),
        make_policy(Length="100"),
        make_policy(ID=None, Max_policies="40000"),
    )
    replace_table(make_cleaned_df(spark, *rows), tables.clean)
    for _ in range(2):
        assert collect_sorted_rows(
            load_star(spark, tables.clean, tables, RUN_TIME)
        ) == [
            ("dim_customer", 4, 2, 0, 1),
            ("dim_vehicle", 4, 2, 1, 1),
            ("fact_policy_activity", 4, 3, 1, 1),
        ]
    for table, schema in [
        (tables.dim_customer, DIM_CUSTOMER_SCHEMA),
        (tables.dim_vehicle, DIM_VEHICLE_SCHEMA),
    ]:
        assert spark.table(table).schema == schema.toNullable()
    assert partition_columns(spark, tables.fact_policy_activity) == [CONTRACT_START]
    [rejected_row] = spark.table(tables.rejected_facts).collect()
    assert rejected_row.Last_Name == "Verwick"
    assert list(map(tuple, rejected_row.faults)) == [
        ("customer_id", "missing", None),
        ("Max_policies", "overflow", 40000),
    ]


def test_strict_load_fails_before_writing_fact_table(spark, tables):
    loaded_rows = collect_sorted_rows(
        load_fact(
            make_cleaned_df(spark, make_policy()), tables, RUN_TIME, strict=True
        ).table.select("customer_id")
    )
    with pytest.raises(InvalidRowsError):
        load_fact(
            make_cleaned_df(
                spark, make_policy(ID=2), make_policy(Date_start_contract="soon")
            ),
            tables,
            RUN_TIME,
            strict=True,
        )
    assert (
        collect_sorted_rows(
            spark.table(tables.fact_policy_activity).select("customer_id")
        )
        == loaded_rows
        == [(1,)]
    )


def test_star_load_replaces_no_tables_on_failure_and_all_on_retry(
    spark, tables, monkeypatch
):
    table_names = [getattr(tables, field.name) for field in fields(StarTables)]
    replace_table(make_cleaned_df(spark, make_policy()), tables.clean)
    load_star(spark, tables.clean, tables, RUN_TIME)
    files_before = list_table_files(spark, *table_names)

    replace_table(
        make_cleaned_df(spark, make_policy(ID=2), make_policy(ID=None)), tables.clean
    )
    with pytest.raises(InvalidRowsError):
        load_star(spark, tables.clean, tables, RUN_TIME, strict=True)
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="broken on purpose"
    ):
        error_expr = F.raise_error("broken on purpose").cast("int")
        patch.setattr(
            star,
            "rejected_facts",
            lambda clean_df: clean_df.withColumn("faults", error_expr),
        )
        load_star(spark, tables.clean, tables, RUN_TIME)
    assert list_table_files(spark, *table_names) == files_before

    load_star(spark, tables.clean, tables, RUN_TIME)
    assert list_table_files(spark, *table_names).isdisjoint(files_before)
    assert collect_sorted_rows(
        spark.table(tables.fact_policy_activity).select("customer_id")
    ) == [(2,)]


def test_fact_load_preserves_table_on_failure_and_rejects_unparseable_strings(
    spark, tables
):
    load_fact(make_cleaned_df(spark, make_policy()), tables, RUN_TIME)
    error_expr = F.raise_error("broken on purpose").cast("int")
    failing_df = (
        make_cleaned_df(spark, make_policy(ID=2))
        .repartition(2)
        .withColumn("Lapse", error_expr)
    )
    with pytest.raises(PySparkException, match="broken on purpose"):
        load_fact(failing_df, tables, RUN_TIME)
    unparseable_df = make_cleaned_df(spark, make_policy(ID=3)).withColumn(
        "Last_Modified", F.lit("yesterday-ish")
    )
    with pytest.raises(InvalidRowsError, match="unreadable"):
        load_fact(unparseable_df, tables, RUN_TIME, strict=True)
    assert collect_sorted_rows(
        spark.table(tables.fact_policy_activity).select("customer_id")
    ) == [(1,)]
    assert load_fact(unparseable_df, tables, RUN_TIME).counts == {
        "loaded_rows": 0,
        "rejected_rows": 1,
    }


def test_loaded_and_rejected_rows_reconcile_after_load_and_appends(spark, tables):
    load_fact(
        make_cleaned_df(spark, make_policy(), make_policy(ID=None)), tables, RUN_TIME
    )
    other_source_df = make_cleaned_df(
        spark, make_policy(ID=2), make_policy(ID=3, Max_policies="40000")
    ).withColumn("Notes", F.lit("x"))
    for batch_df in (
        other_source_df.drop("Max_products"),
        make_cleaned_df(spark, make_policy(ID=4)),
    ):
        fact_df = append_facts(
            batch_df, tables.fact_policy_activity, tables.rejected_facts, RUN_TIME
        )
    assert collect_sorted_rows(fact_df.select("customer_id")) == [(1,), (2,), (4,)]
    rejected_df = spark.table(tables.rejected_facts)
    assert collect_sorted_rows(rejected_df["ID", "Notes", "Max_products"]) == [
        (None, None, 1),
        (3, "x", None),
    ]


def test_feed_results_are_independent_of_batch_order(spark, workspace):
    earlier_batch = [
        message(1, Premium="1"),
        message(2, ID=2),
        message(3, ID=3, is_deleted=True),
        message(7, ID=None),
    ]
    later_batch = [
        message(4, 9, Premium="2"),
        message(5, 9, ID=2, is_deleted=True),
        message(6, 9, ID=3),
        message(8, ID=None),
    ]
    for batches in ([earlier_batch, later_batch], [later_batch, earlier_batch]):
        tables = rebuild.WarehouseTables.in_database(Workspace(spark).database)
        initial_df = make_cleaned_df(
            spark,
            make_policy(),
            make_policy(ID=2),
            make_policy(ID=9, Date_last_renewal="1/1/2019"),
        )
        initialize_clean_table(initial_df, tables.clean)
        load_fact(initial_df, tables, RUN_TIME)
        [unaffected_file] = (
            path
            for path in list_table_files(spark, tables.clean)
            if "2019-01" in path.parent.name
        )
        missing_key_table = f"{tables.clean}_keyless"
        for messages in batches:
            feed_df = make_df(spark, messages, FEED_SCHEMA)
            merged_df = upsert_feed(feed_df, tables.clean, missing_key_table, RUN_TIME)
            fact_df = refresh_facts(
                feed_df,
                tables.fact_policy_activity,
                missing_key_table,
                tables.rejected_facts,
                RUN_TIME,
            )
        assert (
            collect_sorted_rows(merged_df["ID", "message_id"])
            == [(1, 4), (3, 6), (9, None)]
            and unaffected_file.exists()
        )
        assert collect_sorted_rows(fact_df["customer_id", "Premium"]) == [
            (1, 2),
            (3, 400.5),
            (9, 400.5),
        ]
        assert collect_sorted_rows(
            spark.table(missing_key_table).select("message_id")
        ) == [(7,), (8,)]


def test_first_upsert_partitions_and_updates_clean_table_in_one_write(
    spark, workspace, tables, monkeypatch
):
    overwrite_calls = []
    monkeypatch.setattr(
        "policymill.sources.tables.overwrite_partitions",
        lambda df, name, _: overwrite_calls.append(name),
    )
    replace_table(
        make_cleaned_df(
            spark,
            make_policy(),
            make_policy(),
            make_policy(ID=2),
            make_policy(ID=None),
            make_policy(ID=None),
        ),
        tables.clean,
    )
    feed_df = make_df(
        spark,
        [message(1), message(2, ID=2, is_deleted=True), message(3, ID=3)],
        FEED_SCHEMA,
    )
    with pytest.raises(SchemaChangeError, match="Notes"):
        upsert_feed(
            feed_df.withColumn("Notes", F.lit("x")),
            tables.clean,
            workspace.table("keyless"),
            RUN_TIME,
        )
    merged_df = upsert_feed(feed_df, tables.clean, workspace.table("keyless"), RUN_TIME)
    assert overwrite_calls == [] and partition_columns(spark, tables.clean) == [
        "renewal_month"
    ]
    assert collect_sorted_rows(merged_df["ID", "message_id"]) == [
        (None, None),
        (None, None),
        (1, 1),
        (3, 3),
    ]


def test_warehouse_maintenance_is_idempotent(spark, workspace, tables):
    replace_table(
        make_cleaned_df(
            spark, make_policy(), make_policy(ID=2, LicensePlateNumber="B")
        ),
        tables.clean,
    )
    load_star(spark, tables.clean, tables, RUN_TIME)
    newer_batch = [
        message(1, 20, Area=1, Length="100"),
        message(2, 20, ID=2, LicensePlateNumber="B", is_deleted=True),
    ]
    older_batch = [message(3, 10), message(4, ID=None), message(5, ID=5, Premium="inf")]
    table_names = [
        workspace.table("keyless"),
        *(name for name in vars(tables).values() if name != tables.enriched),
    ]

    def run_maintenance(messages):
        counts = maintain_warehouse(
            make_df(spark, messages, FEED_SCHEMA),
            tables.clean,
            tables,
            table_names[0],
            RUN_TIME,
        ).counts
        return counts["stale_messages"], [
            collect_sorted_rows(spark.table(name)) for name in table_names
        ]

    run_maintenance(newer_batch)
    stale_count, snapshot = run_maintenance(older_batch)
    assert (
        stale_count == 1
        and run_maintenance(newer_batch) == (0, snapshot)
        and run_maintenance(older_batch) == (1, snapshot)
    )
    assert collect_sorted_rows(
        spark.table(tables.dim_customer)["customer_id", "Area"]
    ) == [(1, "1"), (5, "0")]
    assert [
        spark.table(name).count()
        for name in (tables.rejected_facts, tables.rejected_vehicles)
    ] == [1, 1]


def test_fact_history_is_preserved_by_format_conversion_and_reset_by_full_load(
    spark, workspace, tables
):
    def refresh_and_collect_premiums(*messages):
        table_names = (
            tables.fact_policy_activity,
            workspace.table("keyless"),
            tables.rejected_facts,
        )
        return collect_sorted_rows(
            refresh_facts(
                make_df(spark, list(messages), FEED_SCHEMA), *table_names, RUN_TIME
            ).select("Premium")
        )

    clean_df = make_cleaned_df(spark, make_policy())
    older_message = message(2, 10, Premium="100")
    load_fact(clean_df, tables, RUN_TIME)
    assert refresh_and_collect_premiums(message(1, 20, Premium="200")) == [(200,)]
    convert_table(spark, tables.fact_policy_activity, "orc")
    assert refresh_and_collect_premiums(older_message) == [(200,)]
    load_fact(clean_df, tables, RUN_TIME)
    assert refresh_and_collect_premiums(older_message) == [(100,)]


def test_recovery_does_not_revert_feed_changes(spark, workspace, tables):
    prior_year_rows = [
        make_policy(ID=customer_id, Date_last_renewal="15/03/2021")
        for customer_id in (1, 2, 3, 4)
    ]
    invalid_rows = [
        make_policy(ID=customer_id, Date_start_contract="?")
        for customer_id in (1, 2, 3, 4)
    ]
    replace_table(make_cleaned_df(spark, *prior_year_rows, *invalid_rows), tables.clean)
    load_star(spark, tables.clean, tables, RUN_TIME)
    messages = [
        message(1, is_deleted=True),
        message(2, ID=2, Premium="20"),
        message(3, ID=3, Premium="30", Date_start_contract="?"),
    ]
    maintain_warehouse(
        make_df(spark, messages, FEED_SCHEMA),
        tables.clean,
        tables,
        workspace.table("keyless"),
        RUN_TIME,
    )
    still_rejected = [(customer_id, "superseded") for customer_id in (1, 2, 3)]
    for expected in (
        [*still_rejected, (3, "recovered"), (4, "recovered")],
        still_rejected,
    ):
        assert collect_sorted_rows(
            recover_facts(spark, tables, RUN_TIME)["ID", "outcome"]
        ) == sorted(expected)
        fact_df = spark.table(tables.fact_policy_activity).where(
            "Date_last_renewal = '2022-03-15'"
        )
        assert collect_sorted_rows(fact_df["customer_id", "Premium"]) == [
            (2, 20),
            (3, 30),
            (4, 400.5),
        ]


def test_recovery_fills_missing_values_only_from_unambiguous_matches(spark, tables):
    valid_rows = [
        make_policy(),
        make_policy(),
        make_policy(ID=2, LicensePlateNumber="B"),
        make_policy(ID=2, LicensePlateNumber="C"),
    ]
    invalid_rows = [
        make_policy(ID=None),
        make_policy(ID=2, LicensePlateNumber=None),
        make_policy(ID=3, Date_start_contract="?"),
    ]
    load_fact(
        make_cleaned_df(
            spark, *valid_rows, *invalid_rows, make_policy(ID=None, Premium="inf")
        ),
        tables,
        RUN_TIME,
    )
    files_before = list_table_files(spark, tables.fact_policy_activity)
    still_rejected = [(None, 1, "overflow"), (2, 2, "ambiguous"), (3, 0, "no_match")]
    for expected in ([*still_rejected, (1, 1, "recovered")], still_rejected):
        assert set(
            collect_sorted_rows(
                recover_facts(spark, tables, RUN_TIME)["ID", "candidates", "outcome"]
            )
        ) == set(expected)
        assert (
            collect_sorted_rows(
                spark.table(tables.rejected_facts)["ID", "candidates", "outcome"]
            )
            == still_rejected
        )
        assert spark.table(tables.fact_policy_activity).count() == 5
    assert files_before < list_table_files(spark, tables.fact_policy_activity)


def test_erasure_purges_customer_from_all_files_but_keeps_shared_vehicle(
    spark, workspace, tables
):
    expired_fields = dict(
        ID=777_777, Last_Name="Gonecroft", Date_next_renewal="31/5/2020"
    )
    expired_rows = [
        make_policy(**expired_fields),
        make_policy(**expired_fields, Power="77"),
        make_policy(**expired_fields, Length="100", Premium="inf"),
    ]
    expired_rows.append(
        make_policy(
            **expired_fields,
            LicensePlateNumber="GONE-1",
            Date_start_contract="1/1/2010",
        )
    )
    retained_rows = [
        make_policy(Date_next_renewal="1/6/2020"),
        make_policy(ID=2, Date_next_renewal=None),
    ]
    retained_rows.append(make_policy(ID=None, Date_next_renewal="31/5/2020"))
    for _ in range(2):
        replace_table(
            make_cleaned_df(spark, *expired_rows, *retained_rows), tables.clean
        )
        load_star(spark, tables.clean, tables, RUN_TIME)
    assert erase_expired(spark, tables.clean, tables, date(2020, 6, 1)).counts == {
        "erased_customers": 1
    }

    files = list_data_files(workspace.root)
    values = {
        str(value)
        for path in files
        for row in pq.ParquetFile(path).read().to_pylist()
        for value in row.values()
    }
    assert not values & {"777777", "Gonecroft", "GONE-1", "77", "100.0"}
    assert collect_sorted_rows(spark.table(tables.clean).select("ID")) == [
        (None,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        spark.table(tables.dim_vehicle)["vehicle_id", "Power"]
    ) == [("AAA-0001", 110)]
    erase_expired(spark, tables.clean, tables, date(2020, 6, 1))
    assert list_data_files(workspace.root) == files


def test_load_uses_requested_format_and_conversion_changes_only_format(
    spark, workspace, tables
):
    replace_table(make_cleaned_df(spark, make_policy(), make_policy()), tables.clean)
    load_star(spark, tables.clean, tables, RUN_TIME, table_format="orc")
    fact_table = tables.fact_policy_activity
    details_before = get_table_details(spark, fact_table)
    rows_before = spark.table(fact_table).toArrow()
    convert_star(spark, tables, "parquet")
    details_after = get_table_details(spark, fact_table)
    assert (
        details_before.table_format,
        details_after.table_format,
        details_after.partition_by,
    ) == ("orc", "parquet", [CONTRACT_START])
    assert (
        details_before.required
        == details_after.required
        == ["customer_id", "vehicle_id", CONTRACT_START]
    )
    assert_same_table(spark.table(fact_table), rows_before)
    files = list_data_files(workspace.root)
    convert_star(spark, tables, "parquet")
    assert list_data_files(workspace.root) == files


def test_append_preserves_existing_files_and_date_range_prunes_partitions(
    spark, workspace, tables
):
    fact_table = tables.fact_policy_activity
    load_fact(make_cleaned_df(spark, make_policy()), tables, RUN_TIME)
    [old_file] = list_table_files(spark, fact_table)
    batch_df = make_cleaned_df(
        spark, make_policy(Date_start_contract="01/01/2022"), make_policy(ID=None)
    ).drop("Max_products")
    fact_df = append_facts(
        batch_df, fact_table, workspace.table("more_rejects"), RUN_TIME
    )
    assert collect_sorted_rows(fact_df.select("Max_products")) == [(None,), (1,)]
    assert (
        old_file in list_table_files(spark, fact_table)
        and spark.table(workspace.table("more_rejects")).count() == 1
    )

    old_file.write_text("corrupted for the test, so that reading it would fail")
    assert (
        len(
            summarize_contract_starts(
                spark.table(fact_table), date(2022, 1, 1), date(2022, 12, 31)
            ).collect()
        )
        == 1
    )


def test_refresh_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, workspace, tables
):
    fact_table = tables.fact_policy_activity
    missing_key_table = workspace.table("keyless")
    rejected_table = workspace.table("rejected")
    start_days = {1: 1, 2: 2, 3: 3, 4: 3, 5: 4}
    initial_rows = [
        make_policy(ID=key, Date_start_contract=f"2020-01-0{day}")
        for key, day in start_days.items()
    ]
    load_fact(make_cleaned_df(spark, *initial_rows), tables, RUN_TIME)
    unaffected_files = {
        path
        for path in list_table_files(spark, fact_table)
        if path.parent.name.endswith("2020-01-01")
    }
    messages = [
        message(1, ID=2, Date_start_contract="2020-01-09"),
        message(2, ID=3, is_deleted=True),
        message(3, ID=5, Max_policies="40000"),
        message(4, ID=None),
        message(5, ID=77, Date_start_contract="2020-01-01", is_deleted=True),
    ]
    for _ in range(2):
        refreshed_df = refresh_facts(
            make_df(spark, messages, FEED_SCHEMA),
            fact_table,
            missing_key_table,
            rejected_table,
            RUN_TIME,
        )
        assert [
            (key, start_date.day)
            for key, start_date in collect_sorted_rows(
                refreshed_df["customer_id", CONTRACT_START]
            )
        ] == [(1, 1), (2, 9), (4, 3)]
        assert (
            unaffected_files < list_table_files(spark, fact_table)
            and len(list_table_files(spark, fact_table)) == 3
        )
    assert spark.sql(f"SHOW PARTITIONS {fact_table}").count() == 3
    assert [
        spark.table(table).first().message_id
        for table in (missing_key_table, rejected_table)
    ] == [4, 3]


def test_feed_upserts_are_idempotent(spark, workspace, tables):
    clean_df = replace_table(
        make_cleaned_df(
            spark, make_policy(), make_policy(), make_policy(ID=2), make_policy(ID=None)
        ),
        tables.clean,
    )
    store_current_customers(clean_df, tables.dim_customer, datetime(2025, 3, 1))
    messages = [message(2, 1, Area=1), message(3, 0, is_deleted=True), message(4, ID=3)]
    messages.append(message(5, LicensePlateNumber=" "))
    feed_df = make_df(spark, messages, FEED_SCHEMA)
    missing_key_table = workspace.table("keyless")

    merged = upsert_feed(feed_df, tables.clean, missing_key_table, RUN_TIME).toArrow()
    assert collect_sorted_rows(merged.select(["ID", "message_id"])) == [
        (None, None),
        (1, 2),
        (2, None),
        (3, 4),
    ]
    assert_same_table(
        upsert_feed(feed_df, tables.clean, missing_key_table, RUN_TIME), merged
    )
    assert collect_sorted_rows(spark.table(missing_key_table).select("message_id")) == [
        (5,)
    ]

    customers = merge_customer_feed(feed_df, tables.dim_customer, RUN_TIME).toArrow()
    assert_same_table(
        merge_customer_feed(feed_df, tables.dim_customer, datetime(2025, 6, 2)),
        customers,
    )


@pytest.fixture
def inputs(spark, workspace, name_pool):
    replace_table(
        make_df(
            spark,
            [make_policy(), make_policy(ID=2), make_policy(ID=None)],
            RAW_POLICY_SCHEMA,
        ),
        workspace.table("raw"),
    )
    replace_table(name_pool, workspace.table("names"))
    return workspace.table("raw"), workspace.table("names")


def test_failed_rebuild_resumes_using_only_its_checkpoint(
    spark, workspace, tables, inputs, monkeypatch
):
    def fail_after_partial_write(clean_df, tables: StarTables, *args):
        replace_table(spark.range(9), tables.dim_vehicle)
        raise OSError("disk full")

    checkpoint_dir = workspace.folder("progress")
    with monkeypatch.context() as patch, pytest.raises(
        rebuild.StageError, match="dim_vehicle"
    ):
        patch.setattr(rebuild, "load_dim_vehicle", fail_after_partial_write)
        rebuild.rebuild_warehouse(
            spark, *inputs, tables, run_time=RUN_TIME, progress_folder=checkpoint_dir
        )
    completed_tables = [
        tables.enriched,
        tables.clean,
        tables.dim_customer,
        tables.fact_policy_activity,
    ]
    files_before = list_table_files(spark, *completed_tables)
    for table in [*inputs, *vars(tables).values()]:
        spark.sql(f"DROP TABLE IF EXISTS {table}")

    result = rebuild.rebuild_warehouse(
        spark, *inputs, tables, progress_folder=checkpoint_dir
    )
    assert result.counts == dict(
        enriched=3, clean=3, dim_customer=2, dim_vehicle=2, fact_policy_activity=2
    )
    assert (
        list_table_files(spark, *completed_tables) == files_before
        and result.table.count() == 2
    )
    assert (
        collect_sorted_rows(
            spark.table(tables.dim_vehicle).select("dw_created_timestamp")
        )
        == [(datetime(2025, 6, 1, 12),)] * 2
    )

    all_files = list_data_files(workspace.root)
    rebuild.rebuild_warehouse(spark, *inputs, tables, progress_folder=checkpoint_dir)
    assert list_data_files(workspace.root) == all_files


def test_rebuild_writes_nothing_when_key_column_is_missing(
    spark, workspace, tables, inputs
):
    replace_table(make_df(spark, [(1,)], "id int"), inputs[0])
    with pytest.raises(ValueError, match="'ID'"):
        rebuild.rebuild_warehouse(spark, *inputs, tables)
    assert not spark.catalog.tableExists(tables.enriched)


def test_cli_runs_job_on_registered_files(spark, workspace, data_dir, capsys):
    source = workspace.table("source")
    target = workspace.table("target")
    options = [
        "--register",
        f"{source}={data_dir}/policies_raw.parquet",
        "--run-time",
        "2030-01-02T03:04:05",
    ]
    cli.run(
        spark,
        cli.build_parser().parse_args(
            [*options, "clean", source, target, "--profile", "audited"]
        ),
    )
    assert spark.table(target).count() == spark.table(source).count()
    assert "2030-01-02 03:04:05" in capsys.readouterr().out


def test_cli_cleans_table_and_writes_change_log(spark, workspace, inputs):
    target = workspace.table("target")
    log_dir = workspace.folder("log")
    args = [
        "--format",
        "orc",
        "clean",
        inputs[0],
        target,
        "--profile",
        "audited",
        "--log",
        log_dir,
    ]
    for _ in range(2):
        cli.run(
            spark, cli.build_parser().parse_args(["--run-time", "2025-06-01", *args])
        )
    assert (
        spark.table(target).columns == RAW_POLICY_SCHEMA.names
        and get_table_details(spark, target).table_format == "orc"
    )
    assert collect_sorted_rows(read_log(spark, log_dir).groupBy("rule").count()) == [
        ("date_standardized", 3 * 5)
    ]


def test_fact_compaction_preserves_rows_and_writes_one_file_per_partition(
    spark, data_dir
):
    actual = compact_fact_table(spark, data_dir).toArrow()
    expected_sql = f"SELECT {CONTRACT_START}, count(*) AS policy_rows, {money_sum('Premium')} AS premium FROM ({FACTS}) GROUP BY ALL"
    assert_same_table(actual.select([0, 1, 2]), run_sql(expected_sql, data_dir))
    assert (
        set(actual["files_after"].to_pylist()) == {1}
        and max(actual["files_before"].to_pylist()) > 1
    )
