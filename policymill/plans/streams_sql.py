"""DuckDB statements for the final output of the `streams` queries whose results contain no generated identities."""

from policymill.plans.dataset_sql import (
    CLEAN_FEED,
    CLEAN_PII,
    PII_COLUMNS,
    POLICY_COLUMNS,
    POLICY_YEAR_KEY,
    select_facts,
    comma_join,
    build_change_log,
)
from policymill.plans.deliveries_sql import READ_POLICY_CSV, VALIDATE_CSV_FILES
from policymill.plans.history_sql import LATEST_MESSAGES

STREAM_CSV_DELIVERIES = f"""
    WITH delivered AS MATERIALIZED ({READ_POLICY_CSV}), entries AS ({build_change_log("delivered", context="file_id")})
    SELECT file_id, accepted, (SELECT count(*) FROM delivered WHERE delivered.file_id = checked.file_id) AS records,
           if(accepted, malformed_lines, 0) AS quarantined_lines,
           (SELECT count(*) FROM entries WHERE entries.file_id = checked.file_id) AS log_entries
    FROM ({VALIDATE_CSV_FILES}) checked"""

STREAM_FACT_LOAD = select_facts(
    f"FROM ({CLEAN_FEED}) WHERE NOT is_deleted", carried="message_id,"
)

STREAM_LATEST_POLICY_STATE = f"""
    SELECT message_id, changed_at, {comma_join(POLICY_COLUMNS + PII_COLUMNS)} FROM ({LATEST_MESSAGES}) WHERE NOT is_deleted"""

STREAM_REPAIR_COUNTS = f"""
    SELECT changed_at::DATE AS change_day, column_name, rule, count(*) AS entries
    FROM ({build_change_log("(SELECT DISTINCT * FROM policy_feed)", context="changed_at")}) GROUP BY ALL"""

STREAM_PREMIUM_CORRECTIONS = f"""
    SELECT message_id, ID, LicensePlateNumber, Date_last_renewal::DATE AS Date_last_renewal,
           max(stored.Premium) AS stored_premium, message.Premium AS new_premium
    FROM ({CLEAN_FEED}) message JOIN ({CLEAN_PII}) stored USING ({POLICY_YEAR_KEY})
    WHERE NOT is_deleted AND isfinite(message.Premium) AND isfinite(stored.Premium)
    GROUP BY ALL HAVING stored_premium <> new_premium"""

STREAM_FEED_LATENESS = """
    SELECT date_trunc('hour', received_at) AS window_start, count(DISTINCT message_id) AS messages,
           count(*) - messages AS redeliveries, count(DISTINCT message_id) FILTER (delay > 3600) AS late_messages,
           max(delay) AS max_delay_seconds
    FROM (SELECT *, (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay FROM policy_feed)
    GROUP BY window_start"""
