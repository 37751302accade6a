"""DuckDB SQL for the `upkeep` queries. Each warehouse state is recomputed from the input data."""

from policymill.plans import dataset_sql as sql
from policymill.plans.dataset_sql import (
    CLEAN_FEED,
    CLEAN_PII,
    POLICY_YEAR_KEY,
    money_sum,
    union_all,
)
from policymill.plans.history_sql import CUSTOMER_SELECT_LIST
from policymill.plans.star_sql import select_dim_vehicle

_INPUT_CTES = (
    f"WITH stored AS MATERIALIZED ({CLEAN_PII}), feed AS MATERIALIZED ({CLEAN_FEED})"
)
_HAS_KEY_CONDITION = "(ID IS NOT NULL AND LicensePlateNumber IS NOT NULL AND Date_last_renewal IS NOT NULL)"
_NO_OVERFLOW_CONDITION = " AND ".join(
    sql.is_safe_cast(*cast_spec) for cast_spec in sql.FACT_NUMERIC_CASTS.values()
)


def _get_star_table_specs(source_table: str) -> list[tuple[str, str, str]]:
    """Return (table name, key column, query) for each star schema table."""
    return [
        (
            "dim_customer",
            "customer_id",
            f"SELECT DISTINCT {CUSTOMER_SELECT_LIST} FROM {source_table} WHERE ID IS NOT NULL",
        ),
        ("dim_vehicle", "vehicle_id", select_dim_vehicle(f"FROM {source_table}")),
        (
            "fact_policy_activity",
            "customer_id",
            sql.select_facts(f"FROM {source_table}"),
        ),
    ]


def _select_metrics_after_run(run: int) -> str:
    customers_sql, vehicles_sql, facts_sql = (
        query for *_, query in _get_star_table_specs("merged")
    )
    return f"""
        WITH dated AS MATERIALIZED (
            SELECT *, 1 + (received_at >= '2025-04-01')::INT + (received_at >= '2025-05-01')::INT AS run
            FROM feed WHERE run <= {run}
        ), latest AS MATERIALIZED (
            FROM dated WHERE {_HAS_KEY_CONDITION}
            QUALIFY row_number() OVER (PARTITION BY {POLICY_YEAR_KEY} ORDER BY changed_at DESC, message_id DESC) = 1
        ), merged AS MATERIALIZED (
            FROM stored ANTI JOIN latest USING ({POLICY_YEAR_KEY}) UNION ALL BY NAME FROM latest WHERE NOT is_deleted
        )
        SELECT {run} AS run_no, (SELECT count(*) FROM dated WHERE run = {run}) AS messages,
               (SELECT count(DISTINCT own.message_id) FROM dated own JOIN dated earlier USING ({POLICY_YEAR_KEY})
                WHERE own.run = {run} AND earlier.run < {run}
                  AND (own.changed_at, own.message_id) < (earlier.changed_at, earlier.message_id)) AS stale_messages,
               (SELECT count(*) FROM dated WHERE NOT {_HAS_KEY_CONDITION}) AS rejected_messages,
               (SELECT count(*) FROM merged) AS clean_rows, (SELECT count(*) FROM ({customers_sql})) AS customer_rows,
               (SELECT count(*) FROM ({vehicles_sql})) AS vehicle_rows, count(*) AS fact_rows,
               {money_sum("Premium")} AS premium
        FROM ({facts_sql})"""


MAINTAIN_WAREHOUSE = _INPUT_CTES + union_all(map(_select_metrics_after_run, range(4)))

_NON_DELETED_FEED = "FROM feed WHERE NOT is_deleted"
_FEED_WITH_BLANK_PLATES = f"SELECT * REPLACE (coalesce(LicensePlateNumber, '') AS LicensePlateNumber) {_NON_DELETED_FEED}"
_BATCHES = [
    f"SELECT customer_id IS NULL AS has_null FROM (SELECT DISTINCT {CUSTOMER_SELECT_LIST} {_NON_DELETED_FEED})",
    f"SELECT vehicle_id = '' AS has_null FROM ({select_dim_vehicle(_FEED_WITH_BLANK_PLATES)})",
    f"SELECT NOT ({sql.VALID_FACT_CONDITION}) AS has_null {_NON_DELETED_FEED} AND {_NO_OVERFLOW_CONDITION}",
]

GUARD_STAR_INSERTS = _INPUT_CTES + union_all(
    f"""SELECT '{name}' AS table_name, unnest([1, 2]) AS attempt, unnest([good + bad, good]) AS offered_rows,
               unnest([bad, 0]) AS null_rows, unnest([bad = 0, true]) AS accepted,
               (SELECT count(*) FROM ({table_sql})) + if(bad = 0, good, 0) + unnest([0, good]) AS rows_after
        FROM (SELECT count(*) FILTER (has_null) AS bad, count(*) - bad AS good FROM ({batch_sql}))"""
    for (name, _, table_sql), batch_sql in zip(
        _get_star_table_specs("stored"), _BATCHES
    )
)

_CONTRACT_KEY_COLUMNS = ["customer_id", "vehicle_id", "Date_start_contract"]
_REJECT_MATCHES = union_all(
    f"""SELECT number, loaded.* FROM rejects JOIN loaded USING ({sql.comma_join(key for key in _CONTRACT_KEY_COLUMNS if key != missing_key)})
        WHERE rejects.{missing_key} IS NULL"""
    for missing_key in _CONTRACT_KEY_COLUMNS
)

RECOVER_REJECTED_FACTS = f"""
    WITH contracts AS MATERIALIZED (
        SELECT row_number() OVER () AS number, ID AS customer_id, LicensePlateNumber AS vehicle_id,
               Date_start_contract::DATE AS Date_start_contract, Date_last_renewal::DATE AS Date_last_renewal,
               {sql.VALID_FACT_CONDITION} AS is_loaded, {_NO_OVERFLOW_CONDITION} AS fits
        FROM ({CLEAN_PII})
    ), rejects AS (FROM contracts WHERE NOT is_loaded),
    loaded AS (SELECT DISTINCT {sql.comma_join(_CONTRACT_KEY_COLUMNS)} FROM contracts WHERE is_loaded),
    judged AS (
        SELECT any_value(rejects) AS own, any_value(matches) AS other, count(matches.number) AS candidates,
               CASE WHEN NOT bool_and(fits) THEN 'overflow' WHEN candidates = 0 THEN 'no_match'
                    WHEN candidates > 1 THEN 'ambiguous' ELSE 'recovered' END AS outcome
        FROM rejects LEFT JOIN ({_REJECT_MATCHES}) matches ON rejects.number = matches.number GROUP BY rejects.number
    )
    SELECT {sql.map_columns(_CONTRACT_KEY_COLUMNS, lambda name: f"if(outcome = 'recovered', other.{name}, own.{name})")},
           own.Date_last_renewal, candidates, outcome
    FROM judged"""

MIGRATE_STAR_FORMAT = _INPUT_CTES + union_all(
    f"""SELECT '{name}' AS table_name, unnest(['orc', 'parquet']) AS table_format, count(*) AS stored_rows,
               count(DISTINCT {key}) AS distinct_keys, coalesce(sum(nulls), 0)::BIGINT AS null_cells,
               count(DISTINCT {partition_expr}) AS partition_count, {money_sum(amount_expr)} AS amount
        FROM (SELECT *, len(cells) - list_count(cells) AS nulls
              FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM ({table_sql})))"""
    for (name, key, table_sql), partition_expr, amount_expr in zip(
        _get_star_table_specs("stored"),
        ["NULL", "NULL", "Date_start_contract"],
        ["0", "Value_vehicle", "Premium"],
    )
)


def _get_all_table_specs(source_table: str) -> list[tuple[str, str, str]]:
    rejects_sql = f"FROM {source_table} WHERE NOT ({sql.VALID_FACT_CONDITION})"
    return [
        ("clean", "ID", f"FROM {source_table}"),
        ("fact_rejects", "ID", rejects_sql),
        *_get_star_table_specs(source_table),
    ]


ERASE_EXPIRED_CUSTOMERS = f"""{_INPUT_CTES}, remaining AS MATERIALIZED (
    FROM stored QUALIFY ID IS NULL OR bool_or(coalesce(Date_next_renewal >= '2020-06-01', true)) OVER (PARTITION BY ID)
)""" + union_all(
    f"""SELECT '{name}' AS table_name, rows_before, rows_after, keys_before, keys_after
        FROM (SELECT count(*) AS rows_before, count(DISTINCT {key}) AS keys_before FROM ({before_sql})),
             (SELECT count(*) AS rows_after, count(DISTINCT {key}) AS keys_after FROM ({after_sql}))"""
    for (name, key, before_sql), (*_, after_sql) in zip(
        _get_all_table_specs("stored"), _get_all_table_specs("remaining")
    )
)
