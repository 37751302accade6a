"""Jobs that store synthetic identities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policymill.jobs.outcome import JobResult, finish_job
from policymill.operators.frames import distinct_keys, require_columns
from policymill.operators.identities import (
    DEFAULT_LOCALE,
    DEFAULT_SEED,
    IdentityGenerator,
)
from policymill.schema import KEY
from policymill.sources.tables import (
    append_rows,
    read_table,
    replace_table,
    require_same_schema,
    store_table,
)


def enrich_table(
    spark: SparkSession,
    source: str,
    target: str,
    name_pool: str,
    seed: int = DEFAULT_SEED,
    locale: str = DEFAULT_LOCALE,
    table_format: str | None = None,
    count_ids: bool = True,
) -> JobResult:
    """Write a copy of a table with one deterministic synthetic identity per customer.

    PII columns in the source are replaced without being read, so this also produces a shareable copy.
    The target is overwritten, but its schema must not change. Reports `rows` and, if `count_ids` is set,
    `distinct_ids`, which takes an extra scan of the written keys and counts null as one value.
    """
    raw = require_columns(read_table(spark, source), [KEY])
    enriched = IdentityGenerator(spark.table(name_pool), seed, locale).attach(raw)
    require_same_schema(enriched, target)
    counts = {"rows": store_table(enriched, target, table_format)}
    if count_ids:
        counts["distinct_ids"] = distinct_keys(
            spark.table(target), KEY, keep_null=True
        ).count()
    return finish_job(target, spark.table(target), **counts)


def extend_identity_map(
    df: DataFrame, identity_map: str, generator: IdentityGenerator
) -> DataFrame:
    """Append new keys from `df` to the identity map, creating the table if needed. Existing rows never change.

    `added_in_run` is a 1-based sequence number that counts only runs that added rows.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(identity_map):
        return replace_table(
            generator.for_keys(df).withColumn("added_in_run", F.lit(1)), identity_map
        )
    existing = spark.table(identity_map)
    run_number = (existing.agg(F.max("added_in_run")).first()[0] or 0) + 1
    new_keys = distinct_keys(df, KEY).join(existing, KEY, "left_anti")
    append_rows(
        generator.attach(new_keys).withColumn("added_in_run", F.lit(run_number)),
        identity_map,
    )
    return spark.table(identity_map)
