"""Tests for synthetic identity generation and the queries that use it."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from policymill.jobs.identities import enrich_table, extend_identity_map
from policymill.operators.identities import IdentityGenerator, apply_identity_map
from policymill.plans import (
    dataset_sql,
    deliveries,
    deliveries_sql,
    identities as queries,
    star,
    star_sql,
    streams,
)
from policymill.schema import PII_COLUMNS, RAW_POLICY_SCHEMA
from policymill.session import sql_settings
from policymill.sources.tables import (
    SchemaChangeError,
    replace_table,
    get_table_location,
)
from tests.support import (
    assert_same_table,
    list_data_files,
    make_df,
    make_policy,
    collect_sorted_rows,
    run_sql,
)

EXTREME_KEYS = [0, 1, -1, 2**32, 2**32 + 1, 2**63 - 1, -(2**63)]


@pytest.fixture(scope="module")
def keys(spark):
    return make_df(
        spark,
        [(key,) for key in [*EXTREME_KEYS, *range(2, 1000), None, 1]],
        "ID bigint",
    )


def test_generated_fields_are_well_formed_and_well_distributed(
    identities, name_pool, keys
):
    generated = identities.for_keys(keys).toArrow().to_pydict()
    assert len(generated["ID"]) == len(set(generated["LicensePlateNumber"])) == 1005
    for name, kind in [("First_Name", "first"), ("Last_Name", "last")]:
        pool_df = name_pool.where(
            (F.col("locale") == "en_US") & (F.col("kind") == kind)
        )
        assert set(generated[name]) <= {row.name_text for row in pool_df.collect()}
    for name, pattern in [
        ("ZipCode", r"\d{5}"),
        ("LicensePlateNumber", "[A-Z0-9-]{15}"),
        ("SSN", r"9\d\d-\d\d-\d{4}"),
    ]:
        assert all(re.fullmatch(pattern, value) for value in generated[name])
    assert all(max(Counter(generated[name]).values()) <= 20 for name in PII_COLUMNS)


def test_license_plates_are_unique(spark, identities):
    keys_df = spark.range(300_000).select(
        F.explode(F.array("id", F.shiftleft(F.col("id") + 1, 32))).alias("ID")
    )
    assert (
        identities.attach(keys_df).select("LicensePlateNumber").distinct().count()
        == 600_000
    )


def test_identities_are_deterministic_per_key(name_pool, identities, keys):
    subset_df = (
        keys.where("ID BETWEEN 5 AND 50")
        .repartition(7)
        .withColumn("ID", F.col("ID").cast("int"))
    )
    regenerated_df = IdentityGenerator(name_pool.orderBy(F.desc("name_text"))).attach(
        subset_df
    )
    assert set(collect_sorted_rows(regenerated_df)) < set(
        collect_sorted_rows(identities.for_keys(keys))
    )


def test_different_seeds_generate_different_identities(name_pool, identities, keys):
    generators = identities, IdentityGenerator(name_pool, seed=43)
    original_plates, reseeded_plates = (
        {row[4] for row in collect_sorted_rows(generator.for_keys(keys))}
        for generator in generators
    )
    assert not original_plates & reseeded_plates


def test_name_pool_above_inline_limit_generates_same_identities(
    name_pool, identities, keys
):
    assert_same_table(
        IdentityGenerator(name_pool, max_inline_names=100).attach(keys),
        identities.attach(keys),
    )


def test_generates_identities_for_string_keys(spark, identities):
    rows = collect_sorted_rows(
        identities.attach(
            make_df(spark, [(None,), ("a",), ("a",), ("b",)], "ID string")
        )
    )
    assert rows[0] == (None,) * 6 and rows[1] == rows[2] and rows[2][4] != rows[3][4]


def test_missing_key_column_or_names_fail_fast(name_pool, identities, keys):
    with pytest.raises(ValueError, match="'ID'"):
        identities.attach(keys.toDF("id"))
    with pytest.raises(ValueError, match="no first names"):
        IdentityGenerator(name_pool, locale="xx_XX")
    with pytest.raises(ValueError, match="no last names"):
        IdentityGenerator(name_pool.where("kind = 'first'"))


def test_enrichment_reports_counts_handles_empty_input_and_rejects_schema_change(
    spark, workspace, name_pool
):
    raw_table, names_table, target_table = map(
        workspace.table, ["raw", "names", "enriched"]
    )
    replace_table(name_pool, names_table)
    replace_table(
        make_df(
            spark,
            [make_policy(), make_policy(), make_policy(ID=None)],
            RAW_POLICY_SCHEMA,
        ),
        raw_table,
    )
    assert enrich_table(spark, raw_table, target_table, names_table).counts == {
        "rows": 3,
        "distinct_ids": 2,
    }

    replace_table(make_df(spark, [(1,)], "ID bigint"), raw_table)
    with pytest.raises(SchemaChangeError):
        enrich_table(spark, raw_table, target_table, names_table)
    assert spark.table(target_table).count() == 3

    replace_table(make_df(spark, [], RAW_POLICY_SCHEMA), raw_table)
    result = enrich_table(spark, raw_table, target_table, names_table)
    assert (
        result.counts == {"rows": 0, "distinct_ids": 0}
        and len(result.table.columns) == 35
    )


def test_identity_map_preserves_existing_entries_when_seed_changes(
    workspace, name_pool, identities, keys
):
    map_table = workspace.table("map")
    reseeded_generator = IdentityGenerator(name_pool, seed=1)
    initial_rows = collect_sorted_rows(
        extend_identity_map(keys.where("ID < 500"), map_table, identities)
    )
    initial_files = list_data_files(get_table_location(workspace.spark, map_table))
    assert (
        apply_identity_map(keys, workspace.spark.table(map_table))
        .where("SSN IS NULL")
        .count()
        == 504
    )

    extended_rows = collect_sorted_rows(
        extend_identity_map(keys, map_table, reseeded_generator)
    )
    assert [row for row in extended_rows if row[-1] == 1] == initial_rows and len(
        extended_rows
    ) == 1005
    assert initial_files < list_data_files(
        get_table_location(workspace.spark, map_table)
    )
    assert (
        collect_sorted_rows(extend_identity_map(keys, map_table, reseeded_generator))
        == extended_rows
    )


@pytest.mark.parametrize("common_key", [1, None])
def test_identity_map_join_spreads_skewed_key_across_partitions(
    spark, identities, common_key
):
    join_key = F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(common_key)
    skewed_df = spark.range(8000, numPartitions=40).select(join_key.alias("ID"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with sql_settings(spark, settings):
        joined = (
            apply_identity_map(skewed_df, identities.for_keys(skewed_df))
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert joined["task"].to_pandas().value_counts().max() < 2000
    assert_same_table(joined.drop_columns("task"), identities.attach(skewed_df))


def assert_identities_generated_by(
    spark, generator: IdentityGenerator, table: pa.Table
) -> None:
    expected_df = generator.attach(spark.createDataFrame(table.select(["ID"])))
    assert_same_table(table.select(["ID", *PII_COLUMNS]), expected_df)


_EXTENDED_KEYS_SQL = """
    SELECT ID, min(run) AS added_in_run
    FROM (SELECT ID, 1 AS run FROM policies_pii UNION ALL SELECT ID, 2 FROM policy_feed)
    WHERE ID IS NOT NULL GROUP BY ID"""
_CSV_RECORDS_SQL = (
    f"(SELECT * EXCLUDE (file_id) FROM ({deliveries_sql.READ_POLICY_CSV}))"
)


@pytest.mark.parametrize(
    ("query", "other_columns"),
    [
        (queries.enrich_policies, "FROM policies_raw"),
        (queries.attach_identities, "FROM policies_raw"),
        (
            queries.identity_map,
            "SELECT DISTINCT ID FROM policies_raw WHERE ID IS NOT NULL",
        ),
        (queries.extend_identity_map, _EXTENDED_KEYS_SQL),
        (deliveries.process_policy_csv, dataset_sql.audited_clean(_CSV_RECORDS_SQL)),
        (
            streams.stream_enrich_and_clean,
            dataset_sql.with_lineage(dataset_sql.CLEAN_RAW),
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_adds_identities_to_expected_rows(
    spark, data_dir, identities, query, other_columns
):
    actual = query(spark, data_dir).toArrow()
    assert_identities_generated_by(spark, identities, actual)
    assert_same_table(
        actual.drop_columns(list(PII_COLUMNS)), run_sql(other_columns, data_dir)
    )


def test_pseudonymized_copy_contains_only_synthetic_pii(spark, data_dir, name_pool):
    pseudonymized = queries.pseudonymize_policyholders(spark, data_dir).toArrow()
    original = run_sql("FROM policies_pii", data_dir)
    assert pseudonymized.column_names == original.column_names
    assert_identities_generated_by(
        spark, IdentityGenerator(name_pool, 7, "es_ES"), pseudonymized
    )
    assert_same_table(
        *(table.drop_columns(list(PII_COLUMNS)) for table in (pseudonymized, original))
    )


def test_rebuilt_facts_use_generated_license_plate_as_vehicle_id(
    spark, data_dir, identities
):
    facts_df = star.rebuild_warehouse(spark, data_dir)
    expected = run_sql(dataset_sql.select_facts(star_sql.ENRICHED_AND_CLEAN), data_dir)
    assert_same_table(facts_df.drop("vehicle_id"), expected.drop_columns("vehicle_id"))
    assert (
        identities.attach(facts_df, "customer_id")
        .where("NOT vehicle_id <=> LicensePlateNumber")
        .isEmpty()
    )
