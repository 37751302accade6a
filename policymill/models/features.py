"""Feature expressions for cleaned policy rows with DateType dates and finite numbers.

Cleaning lets extreme outliers through, such as a renewal in the year 9999 or a weight of 10^20. These features have no
fixed bounds; `regression.fit_linear` derives outlier bounds from its training data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from policymill.profiles import DAYS_PER_YEAR
from policymill.schema import LAST_RENEWAL, CONTRACT_START

Features = dict[str, Column]

RISK_TYPES = {1: "motorbike", 2: "van", 3: "car", 4: "farm_vehicle"}
_MEASUREMENT_COLUMNS = ("Power", "Cylinder_capacity", "Weight", "Value_vehicle")


def _binary_flag(name: str) -> Column:
    """Return the column's value if it is 0 or 1, and null otherwise."""
    return F.when(F.col(name).isin(0, 1), F.col(name))


def years_at_renewal(date_column: str) -> Column:
    """Return the years from `date_column` to the start of the policy year."""
    return F.datediff(LAST_RENEWAL, date_column) / DAYS_PER_YEAR


def policyholder_features() -> Features:
    """Return age, experience, area and second-driver features, with nonlinear terms for young and new drivers."""
    age = years_at_renewal("Date_birth")
    experience = years_at_renewal("Date_driving_licence")
    return {
        "age": age,
        **{
            f"years_under_{limit}": F.when(age >= limit, 0).otherwise(limit - age)
            for limit in (25, 32, 40)
        },
        "experience": F.log1p(experience),
        "urban": _binary_flag("Area"),
        "second_driver": _binary_flag("Second_driver"),
    }


def vehicle_features() -> Features:
    """Return features for the vehicle's risk type, log-transformed measurements, doors, fuel and age."""
    return {
        **{
            risk_type: F.col("Type_risk").eqNullSafe(code)
            for code, risk_type in RISK_TYPES.items()
        },
        **{name: F.log(name) for name in _MEASUREMENT_COLUMNS},
        "doorless": F.col("N_doors") == 0,
        "diesel": F.col("Type_fuel").eqNullSafe("D"),
        "vehicle_age": F.year(LAST_RENEWAL) - F.col("Year_matriculation"),
    }


def weight_by_risk_type_features() -> Features:
    """Return interaction terms of log weight and risk type, since length scales with weight differently per type."""
    log_weight = F.log("Weight")
    return {
        f"{name}_weight": F.when(F.col("Type_risk") == code, log_weight)
        for code, name in RISK_TYPES.items()
    }


def contract_features() -> Features:
    """Return features for the sales channel, payment schedule, renewal year, tenure and prior claims."""
    return {
        "broker": _binary_flag("Distribution_channel"),
        "half_yearly": _binary_flag("Payment"),
        "renewal_year": F.year(LAST_RENEWAL),
        "contract_age": years_at_renewal(CONTRACT_START),
        "seniority": F.col("Seniority"),
        "earlier_claims": F.log1p("N_claims_history"),
        "earlier_claim_rate": F.log1p("R_Claims_history"),
    }


def risk_features() -> Features:
    """Return all features available before a risk is priced."""
    return policyholder_features() | vehicle_features() | contract_features()


def premium_features() -> Features:
    """Return the log-transformed premium for the policy year."""
    return {"premium": F.log("Premium")}


def current_year_claim_features() -> Features:
    """Return the claim indicator and claim count for the current policy year."""
    return {"has_claim": F.col("N_claims_year") > 0, "claims": F.col("N_claims_year")}
