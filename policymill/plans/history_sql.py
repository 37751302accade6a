"""DuckDB SQL equivalents of the `history` queries."""

from policymill.plans import dataset_sql as sql
from policymill.plans.dataset_sql import (
    CLEAN_FEED,
    CLEAN_PII,
    POLICY_YEAR_KEY,
    map_columns,
    comma_join,
)

CUSTOMER_ATTRIBUTES = [
    "First_Name",
    "Last_Name",
    "Date_birth",
    "Date_driving_licence",
    "ZipCode",
    "Area",
    "SSN",
]
VEHICLE_ATTRIBUTES = "Value_vehicle Type_fuel Year_matriculation Power Cylinder_capacity Weight Length N_doors".split()
CUSTOMER_SELECT_LIST = """
    ID AS customer_id, First_Name, Last_Name, Date_birth::DATE AS Date_birth,
    Date_driving_licence::DATE AS Date_driving_licence, ZipCode, Area::VARCHAR AS Area, SSN"""

LATEST_MESSAGES = f"""
    SELECT * FROM ({CLEAN_FEED})
    WHERE ID IS NOT NULL AND LicensePlateNumber IS NOT NULL AND Date_last_renewal IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {POLICY_YEAR_KEY} ORDER BY changed_at DESC, message_id DESC) = 1"""

UPSERT_POLICY_FEED = f"""
    WITH latest AS MATERIALIZED ({LATEST_MESSAGES})
    SELECT *, NULL::BIGINT AS message_id FROM ({CLEAN_PII}) ANTI JOIN latest USING ({POLICY_YEAR_KEY})
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at, received_at, is_deleted) FROM latest WHERE NOT is_deleted"""

_DIFFERING_COLUMN_EXPRS = comma_join(
    f"if(bool_or(stored.{name} IS DISTINCT FROM latest.{name}), '{name}', NULL)"
    for name in sorted(sql.POLICY_COLUMNS + sql.PII_COLUMNS)
)

DIFF_FEED_AGAINST_STORED = f"""
    WITH compared AS (
        SELECT {POLICY_YEAR_KEY}, message_id, is_deleted, count(stored.ID) AS stored_rows,
               concat_ws(',', {_DIFFERING_COLUMN_EXPRS}) AS differing
        FROM ({LATEST_MESSAGES}) latest LEFT JOIN ({CLEAN_PII}) stored USING ({POLICY_YEAR_KEY})
        GROUP BY ALL
    )
    SELECT ID, LicensePlateNumber, Date_last_renewal::DATE AS Date_last_renewal, message_id, stored_rows, CASE
               WHEN stored_rows = 0 THEN if(is_deleted, 'ignore', 'insert')
               WHEN is_deleted THEN 'delete'
               ELSE if(differing = '', 'unchanged', 'update')
           END AS action,
           if(action = 'update', differing, '') AS changed_columns
    FROM compared"""


def _latest_non_null(name: str) -> str:
    return f"first({name} ORDER BY Date_last_renewal DESC NULLS LAST, {name} DESC) FILTER ({name} IS NOT NULL)"


CURRENT_CUSTOMERS = f"""
    SELECT customer_id, {map_columns(CUSTOMER_ATTRIBUTES, _latest_non_null)}
    FROM (SELECT {CUSTOMER_SELECT_LIST}, Date_last_renewal FROM ({CLEAN_PII}) WHERE ID IS NOT NULL)
    GROUP BY customer_id"""

_ANY_CHANGE_CONDITION = " OR ".join(
    f"coalesce(new.{name}, old.{name}) IS DISTINCT FROM old.{name}"
    for name in CUSTOMER_ATTRIBUTES
)

MERGE_DIM_CUSTOMER = f"""
    WITH new AS (
        SELECT {CUSTOMER_SELECT_LIST} FROM ({CLEAN_FEED}) WHERE NOT is_deleted AND ID IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ID ORDER BY changed_at DESC, message_id DESC) = 1
    ),
    merged AS (
        SELECT customer_id, {map_columns(CUSTOMER_ATTRIBUTES, lambda name: f"coalesce(new.{name}, old.{name})")},
               old.customer_id IS NULL AS inserted, inserted OR {_ANY_CHANGE_CONDITION} AS changed
        FROM ({CURRENT_CUSTOMERS}) old FULL JOIN new USING (customer_id)
    )
    SELECT * EXCLUDE (inserted, changed),
           if(inserted, {sql.RUN_TIME}, TIMESTAMP '2025-03-01') AS dw_created_timestamp,
           if(changed, {sql.RUN_TIME}, TIMESTAMP '2025-03-01') AS dw_updated_timestamp,
           if(changed, {sql.DATA_VERSION}, '2025-03-01-v1-DQ-Spark-NoMask') AS dw_data_version
    FROM merged"""

_FINITE_VEHICLES = f"""
    SELECT * REPLACE (
        {map_columns(["Value_vehicle", "Power", "Weight", "Length"], sql.finite)}, Date_last_renewal::DATE AS Date_last_renewal
    )
    FROM ({CLEAN_PII})"""

DIM_VEHICLE_HISTORY = f"""
    WITH states AS (
        SELECT LicensePlateNumber AS vehicle_id, Date_last_renewal AS valid_from, {comma_join(VEHICLE_ATTRIBUTES)}
        FROM ({_FINITE_VEHICLES}) WHERE vehicle_id IS NOT NULL AND valid_from IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY vehicle_id, valid_from
            ORDER BY {comma_join(f"{name} DESC NULLS LAST" for name in VEHICLE_ATTRIBUTES)}
        )
    ),
    changes AS (
        SELECT * FROM states WINDOW timeline AS (PARTITION BY vehicle_id ORDER BY valid_from)
        QUALIFY row_number() OVER timeline = 1
             OR {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER timeline" for name in VEHICLE_ATTRIBUTES)}
    )
    SELECT vehicle_id, (row_number() OVER versions)::INTEGER AS version_no, valid_from,
           lead(valid_from) OVER versions AS valid_to, {comma_join(VEHICLE_ATTRIBUTES)}
    FROM changes WINDOW versions AS (PARTITION BY vehicle_id ORDER BY valid_from)"""

_MEASUREMENTS = ["Power", "Cylinder_capacity", "Weight", "Length"]


def _lookup_previous_value(name: str) -> str:
    return f"""(
        SELECT donor.{name} FROM vehicles donor
        WHERE donor.LicensePlateNumber = own.LicensePlateNumber AND donor.Year_matriculation = own.Year_matriculation
          AND donor.Date_last_renewal < own.Date_last_renewal AND donor.{name} IS NOT NULL
        ORDER BY donor.Date_last_renewal DESC, donor.{name} DESC LIMIT 1
    ) AS donated_{name}"""


FILL_VEHICLE_GAPS = f"""
    WITH vehicles AS MATERIALIZED ({_FINITE_VEHICLES})
    SELECT ID, LicensePlateNumber, Year_matriculation, Date_last_renewal,
           {map_columns(_MEASUREMENTS, lambda name: f"coalesce({name}, donated_{name})")},
           {" + ".join(f"({n} IS NULL AND donated_{n} IS NOT NULL)::INTEGER" for n in _MEASUREMENTS)} AS filled_cells
    FROM (SELECT *, {comma_join(map(_lookup_previous_value, _MEASUREMENTS))} FROM vehicles own)"""
