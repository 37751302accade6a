"""Reports on shared identifiers, duplicate customers and re-identification risk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymill.functions.numbers import safe_divide
from policymill.operators.components import connected_components
from policymill.operators.frames import all_not_null, distinct_keys, select_once
from policymill.operators.joins import join_group_aggregates
from policymill.operators.ranking import with_running_totals
from policymill.operators.similarity import find_similar_pairs
from policymill.schema import KEY, PLATE
from policymill.sources.scratch import materialize

IDENTIFIERS = (PLATE, "SSN")


def _unpivot_identifiers(df: DataFrame, identifiers: Sequence[str]) -> DataFrame:
    unpivoted_df = df.where(all_not_null([KEY])).unpivot(
        KEY, list(identifiers), "field_name", "field_value"
    )
    return unpivoted_df.where(all_not_null(["field_value"]))


def find_shared_identifiers(
    cleaned_df: DataFrame, identifiers: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """Find identifier values shared by two or more customers, using exact matching."""
    return (
        _unpivot_identifiers(cleaned_df, identifiers)
        .groupBy("field_name", "field_value", KEY)
        .count()
        .groupBy("field_name", "field_value")
        .agg(
            F.count("*").alias("customers"),
            F.sum("count").alias("policy_rows"),
            F.min(KEY).alias("lowest_id"),
            F.max(KEY).alias("highest_id"),
        )
        .where(F.col("customers") > 1)
    )


def group_linked_customers(
    df: DataFrame, identifiers: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """Group customers into connected components by shared identifiers. `group_id` is the group's minimum ID.

    Identifiers are matched case-insensitively on their ASCII letters and digits. Empty values and all-zero
    placeholders are ignored. Each customer is linked only to the minimum ID sharing the identifier, so the edge
    count grows linearly rather than quadratically, even for values shared by millions of customers.
    """
    join_keys = ["field_name", "field_value"]
    identifiers_df = materialize(
        _unpivot_identifiers(df, identifiers)
        .where(F.col("field_value").rlike("[A-Za-z1-9]"))
        .withColumn(
            "field_value", F.upper(F.regexp_replace("field_value", "[^A-Za-z0-9]+", ""))
        )
        .distinct()
    )
    shared_df = (
        identifiers_df.groupBy(*join_keys)
        .agg(F.min(KEY).alias("least"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    edges_df = (
        join_group_aggregates(identifiers_df, shared_df, join_keys, "holders")
        .select(KEY, "least")
        .dropna()
        .toDF("node", "neighbour")
    )

    components_df = connected_components(edges_df)
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_df = join_group_aggregates(
        components_df, groups_df, ["component"], "group_size"
    ).withColumnRenamed("node", KEY)
    return (
        distinct_keys(df, KEY)
        .join(linked_df, KEY, "left")
        .withColumns(
            {
                "group_id": F.coalesce("group_id", KEY),
                "group_size": F.coalesce("group_size", F.lit(1)),
            }
        )
        .drop("component")
    )


def find_duplicate_customers(cleaned_df: DataFrame) -> DataFrame:
    """Find customer pairs with the same birth date and postal code whose full names are within edit distance 2."""
    first_name, last_name = (
        F.lower(F.trim(name)) for name in ("First_Name", "Last_Name")
    )
    customers_df = select_once(
        cleaned_df,
        KEY,
        "Date_birth",
        "ZipCode",
        F.concat(first_name, F.lit(" "), last_name).alias("name"),
    )
    pairs_df = find_similar_pairs(
        customers_df, KEY, "name", block=["Date_birth", "ZipCode"]
    )
    return pairs_df.toDF("customer_a", "customer_b", "name_distance")


def compute_reidentification_risk(cleaned_df: DataFrame) -> DataFrame:
    """Compute the k-anonymity distribution of customers over postal area, birth year and area code.

    A customer's `group_size` is the size of their smallest equivalence class; 1 means they are uniquely identifiable.
    """
    quasi_identifiers = {
        "postal_area": F.substring("ZipCode", 1, 3),
        "birth_year": F.year("Date_birth"),
        "area": F.col("Area"),
    }
    members_df = materialize(
        cleaned_df.where(all_not_null([KEY]))
        .withColumns(quasi_identifiers)
        .select(KEY, *quasi_identifiers)
        .distinct()
    )
    group_sizes_df = members_df.groupBy(*quasi_identifiers).agg(
        F.count("*").alias("group_size")
    )
    histogram_df = (
        join_group_aggregates(
            members_df, group_sizes_df, list(quasi_identifiers), "group_size"
        )
        .groupBy(KEY)
        .agg(F.min("group_size").alias("group_size"))
        .groupBy("group_size")
        .agg(F.count("*").alias("customers"))
    )
    cumulative_df = with_running_totals(
        histogram_df, F.col("customers"), ["group_size"]
    )
    return cumulative_df.select(
        "group_size",
        "customers",
        safe_divide("running_total", "group_total").alias("share_at_most"),
    )
