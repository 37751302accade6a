"""Queries for synthetic identities, PII masking and shared identifiers."""

from pyspark.sql import DataFrame, SparkSession

from policymill.jobs import identities as jobs
from policymill.jobs.cleaning import clean_table
from policymill.operators.identities import apply_identity_map
from policymill.operators.masking import MaskingConfig, mask_columns
from policymill.operators.ranking import assign_key_numbers
from policymill.plans.dataset import (
    RUN_TIME,
    clean_rows,
    default_identities,
    load,
    register,
)
from policymill.reports import privacy
from policymill.schema import KEY, PLATE
from policymill.sources.scratch import Workspace

# The default salt is public, so pass your own for real data.
DEFAULT_SALT = "generic_salt_for_other_uses_2025"


def enrich_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic synthetic identity to each customer in policies_raw and write the enriched table."""
    workspace = Workspace(spark)
    raw_table, name_pool_table = (
        register(workspace, data_dir, table) for table in ("policies_raw", "name_pool")
    )
    return jobs.enrich_table(
        spark, raw_table, workspace.table("enriched"), name_pool_table
    ).table


def pseudonymize_policyholders(
    spark: SparkSession, data_dir: str, seed: int = 7, locale: str = "es_ES"
) -> DataFrame:
    """Write a shareable copy of policies_pii with PII replaced by synthetic values."""
    workspace = Workspace(spark)
    pii_table, name_pool_table = (
        register(workspace, data_dir, table) for table in ("policies_pii", "name_pool")
    )
    return jobs.enrich_table(
        spark, pii_table, workspace.table("shareable"), name_pool_table, seed, locale
    ).table


def identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one synthetic identity per distinct customer in policies_raw."""
    return default_identities(spark, data_dir).for_keys(
        load(spark, data_dir, "policies_raw")
    )


def extend_identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the identity map for policies_pii, then add customers that appear only in the feed."""
    map_table = Workspace(spark).table("identity_map")
    identities = default_identities(spark, data_dir)
    jobs.extend_identity_map(
        load(spark, data_dir, "policies_pii"), map_table, identities
    )
    return jobs.extend_identity_map(
        load(spark, data_dir, "policy_feed"), map_table, identities
    )


def attach_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join policies_raw to a stored identity map so identities stay stable when the name pool changes."""
    raw_df = load(spark, data_dir, "policies_raw")
    map_df = jobs.extend_identity_map(
        raw_df,
        Workspace(spark).table("identity_map"),
        default_identities(spark, data_dir),
    )
    return apply_identity_map(raw_df, map_df)


def number_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the distinct customer keys in policies_raw in ascending order and count the rows per key."""
    return assign_key_numbers(load(spark, data_dir, "policies_raw"), KEY)


def salted_hash(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Return the identifiers in policies_pii as truncated salted hashes that remain usable as join keys."""
    id_columns = (KEY, PLATE, "SSN")
    hashed_df = mask_columns(
        load(spark, data_dir, "policies_pii").select(*id_columns),
        MaskingConfig(salt, hashed=id_columns),
    )
    return hashed_df.toDF("id_hash", "plate_hash", "ssn_hash")


def mask_pii(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Write a cleaned copy of policies_pii with names and license plates hashed and the SSN dropped."""
    workspace = Workspace(spark)
    masking_config = MaskingConfig(
        salt, hashed=("First_Name", "Last_Name", PLATE), dropped=("SSN",)
    )
    source_table = register(workspace, data_dir, "policies_pii")
    return clean_table(
        spark, source_table, workspace.table("masked"), RUN_TIME, masking=masking_config
    ).table


def identity_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license plates and SSNs shared by multiple customers."""
    return privacy.find_shared_identifiers(clean_rows(spark, data_dir, "policies_pii"))


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by k-anonymity group size, using postal area, birth year and area code as quasi-identifiers."""
    return privacy.compute_reidentification_risk(
        clean_rows(spark, data_dir, "policies_pii")
    )


def match_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers by exact match on birth date and postal code and fuzzy match on name."""
    return privacy.find_duplicate_customers(clean_rows(spark, data_dir, "policies_pii"))


def link_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into connected components linked by shared license plates or SSNs."""
    return privacy.group_linked_customers(load(spark, data_dir, "policies_pii"))
