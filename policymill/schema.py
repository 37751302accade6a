"""Schemas for raw policy rows, the change feed and the three star schema tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

KEY = "ID"
PLATE = "LicensePlateNumber"
CONTRACT_START = "Date_start_contract"
LAST_RENEWAL = "Date_last_renewal"
NEXT_RENEWAL = "Date_next_renewal"

# Business keys of a policy year in the clean table and in the fact table. Neither is unique.
POLICY_YEAR_KEY = (KEY, PLATE, LAST_RENEWAL)
FACT_POLICY_YEAR_KEY = ("customer_id", "vehicle_id", LAST_RENEWAL)

# Sort columns that order feed messages from earliest to latest.
MESSAGE_ORDER = ("changed_at", "message_id")

_TEXT = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampType()
_SMALLINT = ShortType()
_INT = IntegerType()
_BIGINT = LongType()
_MONEY = DecimalType(10, 2)


def _build_schema(*required: str, **column_types: DataType) -> StructType:
    return StructType(
        [
            StructField(name, dtype, name not in required)
            for name, dtype in column_types.items()
        ]
    )


RAW_POLICY_SCHEMA = _build_schema(
    ID=_BIGINT,
    Date_start_contract=_TEXT,
    Date_last_renewal=_TEXT,
    Date_next_renewal=_TEXT,
    Date_birth=_TEXT,
    Date_driving_licence=_TEXT,
    Distribution_channel=_INT,
    Seniority=_TEXT,
    Policies_in_force=_TEXT,
    Max_policies=_TEXT,
    Max_products=_TEXT,
    Lapse=_INT,
    Date_lapse=_TEXT,
    Payment=_INT,
    Premium=_TEXT,
    Cost_claims_year=_TEXT,
    N_claims_year=_TEXT,
    N_claims_history=_TEXT,
    R_Claims_history=DoubleType(),
    Type_risk=_INT,
    Area=_INT,
    Second_driver=_INT,
    Year_matriculation=_TEXT,
    Power=_TEXT,
    Cylinder_capacity=_TEXT,
    Value_vehicle=_TEXT,
    N_doors=_INT,
    Type_fuel=_TEXT,
    Length=_TEXT,
    Weight=_TEXT,
)
POLICY_COLUMNS = tuple(RAW_POLICY_SCHEMA.names)
DATE_COLUMNS = tuple(name for name in POLICY_COLUMNS if name.startswith("Date_"))
PII_COLUMNS = ("First_Name", "Last_Name", "ZipCode", PLATE, "SSN")

# Feed timestamps are in UTC, stored without a time zone.
_ENVELOPE_SCHEMA = _build_schema(
    message_id=_BIGINT,
    changed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    is_deleted=BooleanType(),
)
ENVELOPE_COLUMNS = tuple(_ENVELOPE_SCHEMA.names)
FEED_SCHEMA = StructType(
    [
        *_ENVELOPE_SCHEMA,
        *RAW_POLICY_SCHEMA,
        *(StructField(name, _TEXT) for name in PII_COLUMNS),
    ]
)

_CUSTOMER_FIELDS = dict(
    First_Name=_TEXT,
    Last_Name=_TEXT,
    Date_birth=_DATE,
    Date_driving_licence=_DATE,
    ZipCode=_TEXT,
    Area=_TEXT,
    SSN=_TEXT,
)
_VEHICLE_FIELDS = dict(
    Value_vehicle=_MONEY,
    Type_fuel=_TEXT,
    Year_matriculation=_INT,
    Power=_SMALLINT,
    Cylinder_capacity=_INT,
    Weight=_INT,
    Length=DecimalType(4, 2),
    N_doors=_SMALLINT,
)
_AUDIT_FIELDS = dict(
    dw_created_timestamp=_TIMESTAMP,
    dw_updated_timestamp=_TIMESTAMP,
    dw_data_version=_TEXT,
)
CUSTOMER_ATTRIBUTES = tuple(_CUSTOMER_FIELDS)
VEHICLE_ATTRIBUTES = tuple(_VEHICLE_FIELDS)

DIM_CUSTOMER_SCHEMA = _build_schema(
    "customer_id", customer_id=_BIGINT, **_CUSTOMER_FIELDS, **_AUDIT_FIELDS
)
DIM_VEHICLE_SCHEMA = _build_schema(
    "vehicle_id", vehicle_id=_TEXT, **_VEHICLE_FIELDS, **_AUDIT_FIELDS
)
FACT_SCHEMA = _build_schema(
    "customer_id",
    "vehicle_id",
    CONTRACT_START,
    customer_id=_BIGINT,
    vehicle_id=_TEXT,
    Date_start_contract=_DATE,
    Date_last_renewal=_DATE,
    Date_next_renewal=_DATE,
    Distribution_channel=_SMALLINT,
    Seniority=_SMALLINT,
    Policies_in_force=_SMALLINT,
    Max_policies=_SMALLINT,
    Max_products=_SMALLINT,
    Lapse=_SMALLINT,
    Date_lapse=_DATE,
    Payment=_SMALLINT,
    Type_risk=_SMALLINT,
    Second_driver=_SMALLINT,
    Premium=_MONEY,
    Cost_claims_current_year=_MONEY,
    N_claims_current_year=_SMALLINT,
    N_claims_total_history=_SMALLINT,
    R_Claims_total_history=DecimalType(10, 2),
    source_data_version=_TEXT,
    source_processing_timestamp=_TIMESTAMP,
    source_last_modified=_DATE,
    dw_fact_load_timestamp=_TIMESTAMP,
)
