"""Reference DuckDB SQL for the audits and repairs. Tests compare each job with the query of the same name."""

from wardlight.schema import STAR_TABLES

AUDIT_NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_count, {column in (table.key, "region")} AS required,
           NOT required OR null_count = 0 AS passed
    FROM {table.name}
    """ for table in STAR_TABLES for column in table.columns)

AUDIT_PRIMARY_KEYS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{table.key}' AS key_column, {table.key} AS key_value, count(*) AS occurrences
    FROM {table.name} GROUP BY {table.key} HAVING count(*) > 1
    """ for table in STAR_TABLES)

AUDIT_FOREIGN_KEYS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS child_table, '{column}' AS child_column, '{parent.name}' AS parent_table,
           count(*) AS child_rows, count(*) - count(child.{column}) AS null_rows,
           count(child.{column}) - count(parent.{parent.key}) AS orphan_rows,
           count(DISTINCT child.{column}) - count(DISTINCT parent.{parent.key}) AS orphan_keys
    FROM {table.name} child LEFT JOIN {parent.name} parent ON child.{column} = parent.{parent.key}
    """ for table in STAR_TABLES for column, parent in table.foreign_keys.items())

ENCOUNTER_RULE_AUDIT = """
SELECT encounter_id, 'stay_mismatch' AS rule FROM fact_encounters
WHERE length_of_stay_days != discharge_date - admit_date
UNION SELECT encounter_id, 'negative_stay' FROM fact_encounters WHERE length_of_stay_days < 0
UNION
SELECT encounter_id, 'outpatient_stay' FROM fact_encounters
WHERE encounter_type = 'Outpatient' AND length_of_stay_days != 0
UNION SELECT encounter_id, 'death_and_readmit' FROM fact_encounters WHERE mortality_flag + readmitted_30d = 2
UNION
SELECT encounter_id, 'complication_type' FROM fact_encounters
WHERE complication_flag = 1 AND complication_type IS NULL OR complication_flag = 0 AND complication_type IS NOT NULL
UNION SELECT encounter_id, 'paid_over_charges' FROM fact_encounters WHERE total_paid > total_charges
UNION SELECT encounter_id, 'age_range' FROM fact_encounters WHERE patient_age < 0 OR patient_age > 99
UNION
SELECT encounter_id, 'encounter_type' FROM fact_encounters
WHERE encounter_type NOT IN ('Inpatient', 'Outpatient', 'Emergency')
UNION
SELECT encounter_id, 'payer_type' FROM fact_encounters
WHERE payer_type NOT IN ('Commercial', 'Medicare', 'Medicaid', 'Self-Pay')
"""

_RULE_COUNTS_SQL = (
    "count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS broken_rows"
)
_PATIENT_JOIN = "fact_encounters e JOIN dim_patient p USING (patient_id)"
_PCP_JOIN = "dim_patient JOIN dim_provider ON assigned_pcp_id = provider_id"

STAR_CONSISTENCY_AUDIT = f"""
SELECT 'seen_at_home' AS rule, {_RULE_COUNTS_SQL} FROM (SELECT facility_id = home_facility_id AS holds FROM {_PATIENT_JOIN})
UNION ALL SELECT 'sex_agrees', {_RULE_COUNTS_SQL} FROM (SELECT e.patient_sex = p.patient_sex AS holds FROM {_PATIENT_JOIN})
UNION ALL
SELECT 'attending_on_site', {_RULE_COUNTS_SQL}
FROM (SELECT facility_id = primary_facility_id AS holds FROM fact_encounters JOIN dim_provider USING (provider_id))
UNION ALL
SELECT 'pcp_at_home', {_RULE_COUNTS_SQL} FROM (SELECT home_facility_id = primary_facility_id AS holds FROM {_PCP_JOIN})
UNION ALL SELECT 'pcp_flagged', {_RULE_COUNTS_SQL} FROM (SELECT is_pcp AS holds FROM {_PCP_JOIN})
UNION ALL
SELECT 'facility_has_pcp', {_RULE_COUNTS_SQL}
FROM (
    SELECT bool_or(is_pcp IS TRUE) AS holds FROM dim_provider
    WHERE primary_facility_id IS NOT NULL GROUP BY primary_facility_id
)
"""

PROMOTE_ONE_PCP_PER_FACILITY = """
SELECT provider_id, primary_facility_id, IF(promoted, true, is_pcp) AS is_pcp, promoted
FROM (
    SELECT *, primary_facility_id IS NOT NULL
              AND NOT bool_or(is_pcp IS TRUE) OVER (PARTITION BY primary_facility_id)
              AND row_number() OVER (PARTITION BY primary_facility_id ORDER BY length(provider_id), provider_id) = 1
              AS promoted
    FROM dim_provider
)
"""
