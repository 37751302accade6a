"""Jobs that turn delivered CSV files into cleaned, enriched CSV files and a change log.

The input is scanned twice: once for headers, and once to parse and stage its lines. Later steps read the staged copy.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from policymill.clock import to_utc
from policymill.functions.dates import parse_date
from policymill.functions.numbers import total
from policymill.functions.text import is_white_space, join_csv_line
from policymill.jobs.outcome import JobResult, finish_job
from policymill.operators.audit import build_change_log
from policymill.operators.cleaning import clean
from policymill.operators.frames import select_once
from policymill.operators.identities import IdentityGenerator
from policymill.operators.partitioning import rebalance_for_write
from policymill.profiles import AUDITED_PROFILE
from policymill.schema import KEY, PII_COLUMNS, POLICY_COLUMNS, CONTRACT_START
from policymill.session import run_concurrently
from policymill.sources.change_log import overwrite_log_partition
from policymill.sources.csv_files import read_csv, write_csv
from policymill.sources.deliveries import Deliveries, write_deliveries
from policymill.sources.files import qualify_path
from policymill.sources.scratch import materialize


def clean_and_enrich_records(
    records_df: DataFrame, identities: IdentityGenerator, run_time: datetime
) -> DataFrame:
    """Clean delivered records with the audited profile and attach synthetic identities."""
    return identities.attach(clean(records_df, AUDITED_PROFILE, run_time))


def quarantine_malformed_input(deliveries: Deliveries, reject_folder: str) -> None:
    """Overwrite the `malformed_lines` and `rejected_files` Parquet datasets under `reject_folder`."""
    rejected_files_df = deliveries.files().where(~F.col("accepted")).drop("accepted")
    run_concurrently(
        rejected_files_df.sparkSession,
        lambda: rebalance_for_write(deliveries.malformed_lines()).write.parquet(
            f"{reject_folder}/malformed_lines", "overwrite"
        ),
        lambda: rejected_files_df.write.parquet(
            f"{reject_folder}/rejected_files", "overwrite"
        ),
    )


def process_deliveries(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    log_folder: str,
    reject_folder: str,
    identities: IdentityGenerator,
    run_time: datetime | None = None,
) -> JobResult:
    """Clean and enrich the policy columns of all files in `input_folder` and write them as one CSV dataset.

    Returns the output read back from storage and reports `rows_loaded`. The output, the rejects and the run date's
    change log are overwritten, so the job is safe to rerun.
    """
    run_time, output_metrics = to_utc(run_time), Observation()
    deliveries = Deliveries.from_folder(spark, input_folder)
    records_df = deliveries.records().drop("file")
    output_df = clean_and_enrich_records(records_df, identities, run_time)
    run_concurrently(
        spark,
        lambda: write_csv(
            output_df.observe(output_metrics, F.count("*").alias("rows")), output_folder
        ),
        lambda: overwrite_log_partition(
            build_change_log(records_df, run_time), log_folder, run_time
        ),
        lambda: quarantine_malformed_input(deliveries, reject_folder),
    )
    stored_df = read_csv(spark, output_folder, output_df.schema)
    return finish_job(
        output_folder, stored_df, rows_loaded=output_metrics.get.get("rows", 0)
    )


def _is_date_column(name: Column) -> Column:
    return F.exists(
        F.lit(list(AUDITED_PROFILE.date_markers)), lambda marker: name.contains(marker)
    )


def _clean_extra_column(name: Column, value: Column) -> Column:
    date_string = parse_date(value, AUDITED_PROFILE.spellings).cast("string")
    return F.when(_is_date_column(name), date_string).when(
        ~is_white_space(value), value
    )


def _output_column_names() -> Column:
    pii_columns = F.lit(list(PII_COLUMNS))
    return F.concat(F.array_except("names", pii_columns), pii_columns)


def _build_output_lines(processed_df: DataFrame) -> DataFrame:
    """Return each record's `file`, `part` and CSV `line`, with its delivery's columns followed by the PII columns."""
    known_columns = [*POLICY_COLUMNS, *PII_COLUMNS]
    values_by_name = F.map_from_arrays(
        F.lit(known_columns),
        F.array(*[F.col(name).cast("string") for name in known_columns]),
    )

    def get_field_value(name: Column) -> Column:
        return F.when(name.isin(known_columns), F.col("texts")[name]).otherwise(
            _clean_extra_column(name, F.col("extras")[name])
        )

    fields_df = select_once(
        processed_df, "file", "part", "names", "extras", values_by_name.alias("texts")
    )
    return fields_df.select(
        "file",
        "part",
        join_csv_line(F.transform(_output_column_names(), get_field_value)).alias(
            "line"
        ),
    )


def _build_extra_columns_log(records_df: DataFrame, run_time: datetime) -> DataFrame:
    date_fields = F.explode(
        F.map_filter("extras", lambda name, _: _is_date_column(name))
    ).alias("name", "Date")
    dates_df = records_df.select(KEY, F.col(CONTRACT_START).alias("start"), date_fields)
    log_df = build_change_log(dates_df, run_time, context=[KEY, "start", "name"])
    return log_df.drop("column_name").withColumnsRenamed(
        {"start": CONTRACT_START, "name": "column_name"}
    )


def process_with_own_columns(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    log_folder: str,
    reject_folder: str,
    identities: IdentityGenerator,
    run_time: datetime | None = None,
) -> JobResult:
    """Like `process_deliveries`, but preserve each delivery's columns and their order, with the PII columns last.

    Unknown columns remain strings. Those with 'Date' in their name are standardized and logged like any other date.
    Each delivery is written to `<output_folder>/delivery=<path relative to input_folder>/`. File schemas are handled
    as data, so one job covers any number of them. Returns the files that were read and reports `rows_loaded`.
    """
    run_time = to_utc(run_time)
    deliveries = Deliveries.from_folder(spark, input_folder)
    records_df = deliveries.records(with_layout=True)
    input_depth = qualify_path(spark, input_folder).count("/") + 1
    relative_path = F.regexp_replace("file", f"^([^/]*/){{{input_depth}}}", "").alias(
        "delivery"
    )
    lines_df = _build_output_lines(
        clean_and_enrich_records(records_df, identities, run_time)
    ).select(relative_path, "part", "line")
    parts_df = (
        deliveries.files()
        .where("accepted")
        .join(records_df.groupBy("file", "part").count(), "file", "left")
    )
    header = join_csv_line(_output_column_names()).alias("line")
    headers_df = materialize(
        parts_df.select(
            relative_path, F.zeroifnull("part").alias("part"), header, "count"
        )
    )
    log_df = build_change_log(records_df, run_time).unionByName(
        _build_extra_columns_log(records_df, run_time)
    )
    run_concurrently(
        spark,
        lambda: write_deliveries(
            headers_df.drop("count"),
            lines_df,
            output_folder,
            ["delivery"],
            mode="overwrite",
        ),
        lambda: overwrite_log_partition(log_df, log_folder, run_time),
        lambda: quarantine_malformed_input(deliveries, reject_folder),
    )
    return finish_job(
        output_folder,
        deliveries.files(),
        rows_loaded=headers_df.agg(total("count")).first()[0],
    )
