"""Expected default output of each warehouse job, as DuckDB SQL. Tests compare each with the same-named job."""

from wardlight.continuity.expected_sql import (
    GOVERNED,
    MATCHED,
    MEASURES,
    NEWEST_CHANGES,
    PATIENT,
    STANDARD,
)
from wardlight.facilities.expected_sql import CONFORMED_EXTRACT
from wardlight.reports.expected_sql import rounded
from wardlight.schema import STAR_TABLES, Table


def _table_summary_sql(table: Table) -> str:
    orphan_conditions = [
        f"{column} IS NOT NULL AND {column} NOT IN (SELECT {parent.key} FROM {parent.name})"
        for column, parent in table.foreign_keys.items()
    ]
    return f"""
    SELECT '{table.name}' AS table_name, '{table.key}' AS primary_key, count(*) AS row_count,
           {len(table.columns)} AS column_count, {len(table.columns)} AS commented_columns,
           {len(orphan_conditions)} AS foreign_keys,
           (SELECT count(*) FROM (SELECT 1 FROM {table.name} GROUP BY {table.key} HAVING count(*) > 1))
               AS repeated_keys,
           count(*) FILTER ({" OR ".join(orphan_conditions) or "false"}) AS orphan_rows
    FROM {table.name}
    """


STAR_SCHEMA_PUBLISH = " UNION ALL ".join(map(_table_summary_sql, STAR_TABLES))

WAREHOUSE_SETUP = f"""
SELECT (SELECT count(*) FROM fact_encounters) AS encounters, (SELECT count(*) FROM dim_provider) AS providers,
       (SELECT {rounded(f"100 * {MATCHED}", "count(*)")} FROM fact_encounters {GOVERNED}) AS pcp_continuity_pct,
       {rounded("sum(length_of_stay_days)", "count(length_of_stay_days)", 2)} AS headline_surgery_los
FROM fact_encounters WHERE primary_procedure_code = '27447'
"""

ENCOUNTER_MERGE_LOAD = f"""
WITH newest AS (SELECT * EXCLUDE (change_id, changed_at, received_at) FROM ({NEWEST_CHANGES}))
SELECT *, 'kept' AS merge_action FROM fact_encounters ANTI JOIN newest USING (encounter_id)
UNION ALL SELECT *, 'updated' FROM newest SEMI JOIN fact_encounters USING (encounter_id)
UNION ALL SELECT *, 'inserted' FROM newest ANTI JOIN fact_encounters USING (encounter_id)
"""

ENCOUNTER_APPEND_LOAD = """
WITH sent AS (
    SELECT received_at::DATE AS load_date, regexp_matches(encounter_id, '[^ ]') IS TRUE AS has_key,
           encounter_id IN (SELECT encounter_id FROM fact_encounters)
               OR received_at::DATE > min(received_at::DATE) OVER (PARTITION BY encounter_id) AS existed
    FROM encounter_feed
), days AS (
    SELECT load_date, count(*) FILTER (has_key) AS appended_rows, count(*) FILTER (NOT has_key) AS rejected_rows,
           count(*) FILTER (has_key AND existed) AS existing_id_rows
    FROM sent GROUP BY 1
)
SELECT *, CAST((SELECT count(*) FROM fact_encounters) + sum(appended_rows) OVER (ORDER BY load_date) AS BIGINT)
              AS table_rows
FROM days
"""


def _stage_metrics_sql(stage: str, feed_filter: str) -> str:
    return f"""(
    WITH newest AS (
        SELECT * EXCLUDE (change_id, changed_at, received_at) FROM encounter_feed
        WHERE regexp_matches(encounter_id, '[^ ]') AND {feed_filter}
        QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY change_id DESC) = 1
    ), merged AS (
        SELECT * FROM fact_encounters ANTI JOIN newest USING (encounter_id) UNION ALL SELECT * FROM newest
    )
    SELECT '{stage}' AS stage, (SELECT count(*) FROM merged) AS encounters, count(*) AS base_encounters,
           100 * avg(readmitted_30d) AS readmit_rate_pct, (SELECT count(*) FROM merged {GOVERNED}) AS standard_visits,
           (SELECT {MATCHED} / nullif(count(*), 0) FROM merged {STANDARD} {PATIENT}
            WHERE admit_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31') AS continuity_ratio
    FROM merged JOIN dim_provider USING (provider_id) JOIN dim_facility USING (facility_id)
    JOIN dim_diagnosis ON icd10_code = primary_icd10_code
    )"""


WAREHOUSE_FEED_LOAD = f"""
{_stage_metrics_sql("published", "false")}
UNION ALL {_stage_metrics_sql("first_load", "received_at < TIMESTAMP '2026-01-15 12:00:00'")}
UNION ALL {_stage_metrics_sql("second_load", "true")}
"""

MIXED_STAR_ASSETS_DEPLOY = f"""
SELECT 'shared' AS star, region, {MEASURES} FROM fact_encounters {GOVERNED} GROUP BY region
UNION ALL
SELECT 'own', region, {MEASURES}
FROM fact_encounters {STANDARD} {PATIENT} JOIN dim_provider USING (provider_id)
JOIN ({CONFORMED_EXTRACT}) USING (facility_id) GROUP BY region
"""
