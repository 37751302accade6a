"""Run the batch jobs from a shell or from spark-submit."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from policymill.jobs.cleaning import audit_table, clean_table
from policymill.jobs.compaction import compact_table
from policymill.jobs.deliveries import process_deliveries, process_with_own_columns
from policymill.jobs.erasure import erase_expired
from policymill.jobs.feed import maintain_warehouse, refresh_facts, upsert_feed
from policymill.jobs.identities import enrich_table
from policymill.jobs.rebuild import WarehouseTables, rebuild_warehouse
from policymill.jobs.star import StarTables, load_star, recover_facts
from policymill.operators.identities import (
    DEFAULT_LOCALE,
    DEFAULT_SEED,
    IdentityGenerator,
)
from policymill.profiles import AUDITED_PROFILE, WAREHOUSE_PROFILE
from policymill.session import build_session
from policymill.sources.scratch import create_database
from policymill.sources.tables import convert_table, register_files

_PROFILES = {"warehouse": WAREHOUSE_PROFILE, "audited": AUDITED_PROFILE}


def _run_enrich(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Enrich a table with a synthetic identity for each customer."""
    return enrich_table(
        spark,
        args.source,
        args.target,
        args.name_pool,
        args.seed,
        args.locale,
        args.format,
    ).table


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean a table and either add lineage columns or, with --log, write the daily change log."""
    table_args = (spark, args.source, args.target)
    profile = _PROFILES[args.profile]
    if args.log:
        return audit_table(
            *table_args, args.log, args.run_time, profile, args.format
        ).table
    return clean_table(
        *table_args, args.run_time, profile, table_format=args.format
    ).table


def _run_load_star(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the star schema of a database from a clean table."""
    return load_star(
        spark,
        args.source,
        StarTables.in_database(args.database),
        args.run_time,
        args.format,
        args.strict,
    )


def _run_rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Enrich and clean a raw table and load the star schema, or resume a previous run."""
    tables = WarehouseTables.in_database(args.database)
    settings = (
        args.seed,
        args.locale,
        args.run_time,
        args.progress,
        args.stop_after,
        args.format,
    )
    return rebuild_warehouse(
        spark, args.source, args.name_pool, tables, *settings
    ).table


def _run_process_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean and enrich a folder of CSV files, and log the repairs."""
    identities = IdentityGenerator(spark.table(args.name_pool), args.seed, args.locale)
    process = process_with_own_columns if args.own_columns else process_deliveries
    return process(
        spark,
        args.input,
        args.output,
        args.log,
        args.rejects,
        identities,
        args.run_time,
    ).table


def _run_maintain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a feed to a clean table and all star schema tables in a database."""
    tables = StarTables.in_database(args.database)
    return maintain_warehouse(
        spark.table(args.feed), args.clean, tables, args.keyless, args.run_time
    ).table


def _run_recover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill rejected fact rows from loaded rows of the same contract, then load them."""
    return recover_facts(spark, StarTables.in_database(args.database), args.run_time)


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Erase customers whose last policy year ended before the cutoff date from a clean table and its star schema."""
    tables = StarTables.in_database(args.database)
    return erase_expired(
        spark, args.clean, tables, date.fromisoformat(args.cutoff), args.also
    ).table


def _run_convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert a table to another storage format."""
    return convert_table(spark, args.target, args.new_format)


def _run_upsert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a feed into a clean table."""
    return upsert_feed(spark.table(args.feed), args.target, args.keyless, args.run_time)


def _run_refresh_facts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a feed to the fact table, rewriting only the affected partitions."""
    return refresh_facts(
        spark.table(args.feed), args.target, args.keyless, args.rejected, args.run_time
    )


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the small files of a partitioned table."""
    return compact_table(spark, args.target).table


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query, such as portfolio.loss_ratio_cube, on a folder of the standard tables."""
    module, _, name = args.name.partition(".")
    return getattr(import_module(f"policymill.plans.{module}"), name)(
        spark, args.data_dir
    )


def _parse_name_and_path(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with catalog setup options and one subcommand per job."""
    parser = argparse.ArgumentParser(prog="policymill", description=__doc__)
    name_path_kwargs = dict(
        action="append", default=[], type=_parse_name_and_path, metavar="NAME=PATH"
    )
    parser.add_argument(
        "--create-database",
        help="create a database at a location, unless it exists",
        **name_path_kwargs,
    )
    parser.add_argument(
        "--register", help="make existing files known as a table", **name_path_kwargs
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time, UTC if it has no zone; default now",
    )
    parser.add_argument(
        "--format",
        help="the format of the tables that the job creates, such as parquet or orc",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for positional in positionals:
            subparser.add_argument(positional)
        if "name_pool" in positionals:
            subparser.add_argument("--seed", type=int, default=DEFAULT_SEED)
            subparser.add_argument("--locale", default=DEFAULT_LOCALE)
        return subparser

    add_command("enrich", _run_enrich, "source", "name_pool", "target")
    clean_parser = add_command("clean", _clean, "source", "target")
    clean_parser.add_argument("--profile", choices=_PROFILES, default="warehouse")
    clean_parser.add_argument(
        "--log", metavar="FOLDER", help="where the change log is kept"
    )
    add_command("load-star", _run_load_star, "source", "database").add_argument(
        "--strict", action="store_true"
    )
    rebuild_parser = add_command(
        "rebuild", _run_rebuild, "source", "name_pool", "database"
    )
    rebuild_parser.add_argument(
        "--progress",
        metavar="FOLDER",
        help="record finished stages here, and skip those recorded",
    )
    rebuild_parser.add_argument("--stop-after", choices=["enriched", "clean"])
    csv_parser = add_command(
        "process-csv",
        _run_process_csv,
        "input",
        "name_pool",
        "output",
        "log",
        "rejects",
    )
    csv_parser.add_argument(
        "--own-columns",
        action="store_true",
        help="keep each file's columns, unknown ones too",
    )
    add_command("upsert", _run_upsert, "feed", "target", "keyless")
    add_command(
        "refresh-facts", _run_refresh_facts, "feed", "target", "keyless", "rejected"
    )
    add_command("maintain", _run_maintain, "feed", "clean", "database", "keyless")
    add_command("recover", _run_recover, "database")
    erase_parser = add_command("erase", _run_erase, "clean", "database", "cutoff")
    erase_parser.add_argument(
        "--also",
        action="append",
        default=[],
        metavar="TABLE",
        help="another table with an ID",
    )
    add_command("convert", _run_convert, "target", "new_format")
    add_command("compact", _run_compact, "target")
    add_command("query", _run_query, "name", "data_dir")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare the catalog, run the job and print the first rows of its result."""
    for name, location in args.create_database:
        create_database(spark, name, location)
    for name, path in args.register:
        register_files(spark, name, path)
    args.job(spark, args).show(args.show)


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for the `policymill` command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("policymill").setLevel(logging.INFO)
    run(build_session(), args)
