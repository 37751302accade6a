"""DuckDB SQL equivalents of the `identities` queries, excluding those that generate random values."""

from policymill.plans.dataset_sql import CLEAN_PII, map_columns


def _hash_with_salt(name: str) -> str:
    return f"sha256({name}::VARCHAR || 'generic_salt_for_other_uses_2025')[:16]"


NUMBER_CUSTOMER_KEYS = """
    SELECT ID, row_number() OVER (ORDER BY ID NULLS LAST) AS key_number, count(*) AS policy_rows
    FROM policies_raw GROUP BY ID"""

SALTED_HASH = f"""
    SELECT {_hash_with_salt("ID")} AS id_hash, {_hash_with_salt("LicensePlateNumber")} AS plate_hash, {_hash_with_salt("SSN")} AS ssn_hash
    FROM policies_pii"""

MASK_PII = f"""
    SELECT * EXCLUDE (SSN) REPLACE (
        {map_columns(["First_Name", "Last_Name", "LicensePlateNumber"], _hash_with_salt)},
        '2025-06-01-v1-DQ-Spark-Masked' AS Data_Version
    )
    FROM ({CLEAN_PII})"""

IDENTITY_COLLISIONS = f"""
    SELECT field_name, field_value, count(DISTINCT ID) AS customers, count(*) AS policy_rows,
           min(ID) AS lowest_id, max(ID) AS highest_id
    FROM (
        SELECT ID, unnest(['LicensePlateNumber', 'SSN']) AS field_name, unnest([LicensePlateNumber, SSN]) AS field_value
        FROM ({CLEAN_PII})
    )
    WHERE ID IS NOT NULL AND field_value IS NOT NULL
    GROUP BY ALL HAVING customers > 1"""

REIDENTIFICATION_RISK = f"""
    WITH sized AS (
        SELECT ID, count(DISTINCT ID) OVER (PARTITION BY ZipCode[:3], Date_birth[:4], Area) AS group_size
        FROM ({CLEAN_PII}) WHERE ID IS NOT NULL
    )
    SELECT group_size, count(*) AS customers,
           sum(count(*)) OVER (ORDER BY group_size) / sum(count(*)) OVER () AS share_at_most
    FROM (SELECT min(group_size) AS group_size FROM sized GROUP BY ID)
    GROUP BY group_size"""

# DuckDB's levenshtein() operates on bytes, so map the characters in each pair of names to ASCII first.
MATCH_DUPLICATE_CUSTOMERS = f"""
    WITH people AS (
        SELECT DISTINCT ID, Date_birth, ZipCode,
               string_split(lower(trim(First_Name, ' ')) || ' ' || lower(trim(Last_Name, ' ')), '') AS letters
        FROM ({CLEAN_PII})
    ),
    pairs AS (
        SELECT a.ID AS customer_a, b.ID AS customer_b, a.letters AS one, b.letters AS other,
               list_distinct(a.letters || b.letters) AS alphabet
        FROM people a JOIN people b ON a.Date_birth = b.Date_birth AND a.ZipCode = b.ZipCode AND a.ID < b.ID
        WHERE a.letters IS NOT NULL AND b.letters IS NOT NULL
    )
    SELECT customer_a, customer_b, min(levenshtein(
        array_to_string(list_transform(one, lambda letter: chr(list_position(alphabet, letter))), ''),
        array_to_string(list_transform(other, lambda letter: chr(list_position(alphabet, letter))), '')
    ))::INTEGER AS name_distance
    FROM pairs GROUP BY ALL HAVING name_distance <= 2"""

LINK_CUSTOMERS = """
    WITH RECURSIVE holders AS (
        SELECT DISTINCT ID, kind, upper(regexp_replace(text, '[^A-Za-z0-9]', '', 'g')) AS token
        FROM (SELECT ID, unnest(['plate', 'ssn']) AS kind, unnest([LicensePlateNumber, SSN]) AS text FROM policies_pii)
        WHERE ID IS NOT NULL AND NOT regexp_full_match(token, '0*')
    ),
    links AS (SELECT DISTINCT a.ID AS one, b.ID AS other FROM holders a JOIN holders b USING (kind, token)),
    reach AS (
        SELECT DISTINCT ID, ID AS reached FROM policies_pii WHERE ID IS NOT NULL
        UNION
        SELECT ID, other FROM reach JOIN links ON reached = one
    )
    SELECT ID, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ID"""
