"""DuckDB SQL equivalents of the `portfolio` queries, excluding those that use approximation."""

from policymill.plans.dataset_sql import CLEAN_RAW, FACTS, finite, money_sum
from policymill.plans.history_sql import CURRENT_CUSTOMERS, DIM_VEHICLE_HISTORY

_TOTAL_CLAIMS = "coalesce(sum(N_claims_current_year), 0)::BIGINT"
_TOTAL_PREMIUM = money_sum("Premium")
_TOTAL_CLAIM_COST = money_sum("Cost_claims_current_year")
_LOSS_METRICS = f"""
    {_TOTAL_PREMIUM} AS premium, {_TOTAL_CLAIM_COST} AS claim_cost, {_TOTAL_CLAIM_COST}::DOUBLE / nullif({_TOTAL_PREMIUM}, 0) AS loss_ratio"""

LOSS_RATIO_CUBE = f"""
    SELECT if(grouping(renewal_year) = 0, 'Y', '-') || if(grouping(Type_risk) = 0, 'R', '-')
               || if(grouping(Distribution_channel) = 0, 'C', '-') AS grouped_by,
           renewal_year, Type_risk, Distribution_channel, count(*) AS policy_rows, {_TOTAL_CLAIMS} AS claims, {_LOSS_METRICS}
    FROM (SELECT *, year(Date_last_renewal)::INTEGER AS renewal_year FROM ({FACTS}))
    GROUP BY CUBE (renewal_year, Type_risk, Distribution_channel) HAVING count(*) > 0"""

CLAIMS_BY_DRIVER_AGE = f"""
    SELECT (floor((Date_last_renewal - Date_birth) / 3652.5) * 10)::INTEGER AS age_band, Area,
           count(*) AS policy_rows, {_TOTAL_CLAIMS} AS claims, {_TOTAL_CLAIM_COST} AS claim_cost,
           claims / policy_rows AS claim_frequency, claim_cost::DOUBLE / nullif(claims, 0) AS cost_per_claim
    FROM ({FACTS}) JOIN ({CURRENT_CUSTOMERS}) USING (customer_id) GROUP BY age_band, Area"""

CLAIMS_BY_VEHICLE = f"""
    WITH fact AS MATERIALIZED ({FACTS}), version AS MATERIALIZED ({DIM_VEHICLE_HISTORY})
    SELECT if(Type_fuel IN ('P', 'D'), Type_fuel, 'other') AS fuel,
           (floor((year(Date_last_renewal) - Year_matriculation) / 5) * 5)::INTEGER AS age_band,
           count(*) AS policy_rows, {_LOSS_METRICS}
    FROM fact ASOF LEFT JOIN version ON fact.vehicle_id = version.vehicle_id AND Date_last_renewal >= valid_from
    GROUP BY fuel, age_band"""

TOP_CLAIM_CUSTOMERS = f"""
    WITH costs AS (
        SELECT year(Date_last_renewal)::INTEGER AS renewal_year, customer_id, {_TOTAL_CLAIM_COST} AS claim_cost
        FROM ({FACTS}) WHERE Date_last_renewal IS NOT NULL GROUP BY ALL
    )
    SELECT renewal_year,
           (row_number() OVER (PARTITION BY renewal_year ORDER BY claim_cost DESC, customer_id))::INTEGER AS place,
           customer_id, claim_cost, claim_cost::DOUBLE / sum(claim_cost) OVER (PARTITION BY renewal_year) AS cost_share
    FROM costs QUALIFY place <= 20 AND claim_cost > 0"""

LAPSE_BY_PREMIUM_CHANGE = f"""
    WITH years AS (
        SELECT Date_last_renewal, max(Premium) AS paid, coalesce(max(Lapse), 0) > 0 AS lapsed,
               lag(max(Premium)) OVER (PARTITION BY customer_id, vehicle_id ORDER BY Date_last_renewal) AS paid_before
        FROM ({FACTS}) WHERE Date_last_renewal IS NOT NULL AND Premium > 0
        GROUP BY customer_id, vehicle_id, Date_last_renewal
    )
    SELECT year(Date_last_renewal)::INTEGER AS renewal_year, CASE
               WHEN paid_before IS NULL THEN 'first'
               WHEN paid < paid_before THEN 'down'
               ELSE if(paid >= 1.1 * paid_before, 'up_10', 'steady')
           END AS change_band,
           count(*) AS policy_years, count(*) FILTER (lapsed) AS lapses, lapses / policy_years AS lapse_rate
    FROM years GROUP BY renewal_year, change_band"""

RETENTION_COHORTS = f"""
    WITH contracts AS (
        SELECT (customer_id, vehicle_id, Date_start_contract) AS contract,
               year(Date_start_contract)::INTEGER AS cohort_year,
               (year(Date_last_renewal) - cohort_year)::INTEGER AS years_since_start
        FROM ({FACTS})
    ),
    cohorts AS (SELECT cohort_year, count(DISTINCT contract) AS cohort_contracts FROM contracts GROUP BY ALL)
    SELECT cohort_year, years_since_start, count(DISTINCT contract) AS active_contracts, cohort_contracts,
           active_contracts / cohort_contracts AS retention
    FROM contracts JOIN cohorts USING (cohort_year) WHERE years_since_start >= 0
    GROUP BY cohort_year, years_since_start, cohort_contracts"""

RENEWALS_DUE = f"""
    WITH latest AS (
        SELECT * FROM ({FACTS})
        QUALIFY Date_last_renewal = max(Date_last_renewal) OVER (PARTITION BY customer_id, vehicle_id)
    )
    SELECT customer_id, vehicle_id, max(Date_next_renewal) AS due_date, max(Premium) AS Premium,
           First_Name, Last_Name, ZipCode
    FROM latest JOIN ({CURRENT_CUSTOMERS}) USING (customer_id)
    GROUP BY ALL HAVING due_date BETWEEN '2025-06-01' AND '2025-07-31' AND coalesce(max(Lapse), 0) <= 0"""

CUSTOMER_SUMMARY = f"""
    SELECT *, claim_cost / nullif(premium, 0) AS loss_ratio
    FROM (
        SELECT ID, count(*) AS policy_rows, min(Date_start_contract)::DATE AS first_start,
               max(Date_last_renewal)::DATE AS last_renewal, coalesce(sum({finite("Premium")}), 0) AS premium,
               coalesce(sum({finite("Cost_claims_year")}), 0) AS claim_cost,
               try_cast(coalesce(sum(N_claims_year), 0) AS BIGINT) AS claims, count(*) FILTER (Lapse > 0) AS lapses
        FROM ({CLEAN_RAW}) WHERE ID IS NOT NULL GROUP BY ID
    )"""

_COVERAGE_PERIODS = f"""
    SELECT ID, Type_risk, Premium, Date_last_renewal::DATE AS first_day, Date_next_renewal::DATE AS end_day
    FROM ({CLEAN_RAW}) WHERE end_day > first_day"""

EARNED_PREMIUM_BY_MONTH = f"""
    WITH days AS (
        SELECT *, first_day + unnest(range(least(end_day, DATE '2025-06-01') - first_day))::INTEGER AS day
        FROM ({_COVERAGE_PERIODS})
    )
    SELECT date_trunc('month', day)::DATE AS month_start, Type_risk,
           count(*) FILTER (day = first_day OR dayofmonth(day) = 1) AS policy_rows, count(*) AS exposure_days,
           coalesce(sum({finite("Premium")} / (end_day - first_day)), 0) AS earned_premium
    FROM days GROUP BY ALL"""

COVERAGE_SPELLS = f"""
    WITH cover AS MATERIALIZED ({_COVERAGE_PERIODS}),
    periods AS (SELECT DISTINCT ID, first_day, end_day FROM cover),
    starts AS (
        SELECT DISTINCT ID, first_day AS spell_start FROM periods own
        WHERE NOT EXISTS (
            FROM periods other
            WHERE other.ID = own.ID AND other.first_day < own.first_day AND other.end_day >= own.first_day
        )
    )
    SELECT cover.ID, spell_start, max(end_day) AS spell_end, count(*) AS policy_rows,
           (spell_start - lag(max(end_day)) OVER (PARTITION BY cover.ID ORDER BY spell_start))::INTEGER AS gap_days
    FROM cover ASOF JOIN starts ON cover.ID = starts.ID AND first_day >= spell_start
    GROUP BY cover.ID, spell_start"""
