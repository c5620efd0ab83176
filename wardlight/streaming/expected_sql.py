"""Expected final output of each streaming job, as DuckDB batch SQL. Tests compare each with the same-named job."""

from wardlight.continuity.expected_sql import GOVERNED, MEASURES, NEWEST_CHANGES
from wardlight.facilities.expected_sql import FACILITY_COLUMNS, CSV_RECORDS, cleaned

ENCOUNTER_UPSERT_STREAM = (
    f"SELECT * EXCLUDE (changed_at, received_at) FROM ({NEWEST_CHANGES})"
)

CONTINUITY_STREAM = f"""
SELECT region, date_trunc('month', admit_date)::DATE AS month, {MEASURES}
FROM ({NEWEST_CHANGES}) {GOVERNED} GROUP BY 1, 2
"""

FACILITY_LANDING_STREAM = f"""
SELECT {FACILITY_COLUMNS}, file_name AS source_file, count(*) OVER (PARTITION BY facility_id) AS records_seen
FROM ({cleaned(CSV_RECORDS)}) QUALIFY line_id = max(line_id) OVER (PARTITION BY facility_id)
"""

FEED_ARRIVAL_STREAM = """
SELECT changed_at::DATE AS change_date, facility_id, count(DISTINCT change_id) AS changes,
       count(*) - count(DISTINCT change_id) AS redeliveries,
       count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_changes,
       floor(max(epoch_us(received_at) - epoch_us(changed_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM encounter_feed GROUP BY 1, 2
"""


def _unknown_key_sql(column: str, parent_keys_sql: str) -> str:
    return f"IF({column} IS NOT NULL AND {column} NOT IN (SELECT {parent_keys_sql}), '{column}', NULL)"


FEED_VALIDATION_STREAM = f"""
SELECT DISTINCT change_id, encounter_id, failed_columns = '' AS accepted, failed_columns
FROM (
    SELECT change_id, encounter_id, concat_ws(
        ',',
        IF(regexp_matches(encounter_id, '[^ ]'), NULL, 'encounter_id'),
        {_unknown_key_sql("patient_id", "patient_id FROM dim_patient")},
        {_unknown_key_sql("provider_id", "provider_id FROM dim_provider")},
        {_unknown_key_sql("facility_id", "facility_id FROM dim_facility")},
        {_unknown_key_sql("primary_icd10_code", "icd10_code FROM dim_diagnosis")},
        {_unknown_key_sql("primary_procedure_code", "procedure_code FROM dim_procedure")},
        {_unknown_key_sql("visit_type_id", "visit_type_id FROM dim_visit_type")}
    ) AS failed_columns
    FROM encounter_feed
)
"""
