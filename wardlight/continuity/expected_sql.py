"""DuckDB reference queries for default continuity job output. Tests compare each with the job of the same name."""

from wardlight.reports.expected_sql import rounded

MATCHED = "count(*) FILTER (provider_id = assigned_pcp_id)"
MEASURES = f"""
    count(*) AS standard_visits, {MATCHED} AS matched_visits, {MATCHED} / nullif(count(*), 0) AS continuity_ratio
"""
STANDARD = "SEMI JOIN (FROM dim_visit_type WHERE is_standard) USING (visit_type_id)"
PATIENT = "JOIN dim_patient USING (patient_id)"
GOVERNED = f"{STANDARD} {PATIENT} JOIN dim_facility USING (facility_id) JOIN dim_provider USING (provider_id)"
NEWEST_CHANGES = """
    SELECT * FROM encounter_feed WHERE regexp_matches(encounter_id, '[^ ]')
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY change_id DESC) = 1
"""
_PERCENT = rounded(f"100 * {MATCHED}", "count(*)")
_ATTENDED = f"""
    fact_encounters {STANDARD} {PATIENT} JOIN dim_provider USING (provider_id)
    WHERE admit_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
"""
_CALLS = """
    SELECT '2025-01-01' AS p_start, '2025-12-31' AS p_end, facility_id AS p_facility FROM dim_facility
    UNION ALL
    VALUES ('2023-01-01', '2025-12-31', NULL), ('2025-01-01', '2025-12-31', NULL), ('2025-12-31', '2025-01-01', NULL)
"""
_ANSWERS = "admit_date BETWEEN p_start::DATE AND p_end::DATE AND (p_facility IS NULL OR p_facility = facility_id)"

ENCOUNTERS_ENRICHED = f"""
SELECT encounter_id, admit_date, facility_id, facility_name, region, visit_type_id, visit_type_name, is_standard,
       patient_id, home_facility_id, assigned_pcp_id, provider_id AS attending_provider_id,
       provider_name AS attending_provider_name, provider_id = assigned_pcp_id AS is_pcp_match
FROM fact_encounters {PATIENT} JOIN dim_visit_type USING (visit_type_id)
JOIN dim_facility USING (facility_id) JOIN dim_provider USING (provider_id)
"""

CONTINUITY_BY_FACILITY = f"""
SELECT *, rank() OVER (ORDER BY continuity_pct DESC) AS place
FROM (SELECT facility_name, {_PERCENT} AS continuity_pct, count(*) AS visits FROM fact_encounters {GOVERNED} GROUP BY 1)
"""

CONTINUITY_BY_REGION = f"""
SELECT region, count(*) AS standard_visits, {_PERCENT} AS pcp_continuity_pct
FROM fact_encounters {STANDARD} {PATIENT} JOIN dim_facility USING (facility_id) GROUP BY 1 ORDER BY 2 DESC
"""

CONTINUITY_METRICS_ALL_GRAINS = f"""
SELECT CASE grouping(facility_name, facility_id, region, encounter_month)
           WHEN 15 THEN 'total' WHEN 7 THEN 'facility' WHEN 11 THEN 'facility_code'
           WHEN 13 THEN 'region' WHEN 14 THEN 'month' WHEN 6 THEN 'facility_month'
       END AS grain,
       facility_name, facility_id, region, encounter_month, {MEASURES}
FROM (SELECT *, date_trunc('month', admit_date)::DATE AS encounter_month FROM fact_encounters {GOVERNED})
GROUP BY GROUPING SETS ((), facility_name, facility_id, region, encounter_month, (facility_name, encounter_month))
"""

CONTINUITY_DEFINITION_GAP = f"""
SELECT count(*) FILTER (is_standard) AS standard_visits, count(*) AS all_visits,
       100 * avg((is_pcp_match IS TRUE)::INT) FILTER (is_standard) AS governed_pct,
       100 * avg((is_pcp_match IS TRUE)::INT) AS all_visits_pct, governed_pct - all_visits_pct AS gap_pts
FROM ({ENCOUNTERS_ENRICHED})
"""

CONTINUITY_BY_PROVIDER = f"""
SELECT provider_id AS attending_provider_id, provider_name, primary_facility_id, {MEASURES}
FROM {_ATTENDED} GROUP BY 1, 2, 3
"""

CONTINUITY_BY_PROVIDER_NAME = (
    f"SELECT provider_name, {MEASURES} FROM {_ATTENDED} GROUP BY 1"
)

RANK_PROVIDERS_BY_CONTINUITY = f"""
SELECT attending_provider_id, provider_name, standard_visits,
       {rounded("100 * matched_visits", "standard_visits")} AS continuity_pct,
       rank() OVER (ORDER BY continuity_ratio DESC) AS place_from_top,
       rank() OVER (ORDER BY continuity_ratio) AS place_from_bottom
FROM ({CONTINUITY_BY_PROVIDER}) WHERE standard_visits >= 200
"""

CONTINUITY_BY_PATIENT = f"""
SELECT patient_id, assigned_pcp_id, count(encounter_id) AS standard_visits, {MATCHED} AS matched_visits,
       count(DISTINCT provider_id) AS providers_seen, matched_visits / nullif(standard_visits, 0) AS continuity_ratio,
       max(admit_date) FILTER (provider_id = assigned_pcp_id) AS last_pcp_visit
FROM dim_patient LEFT JOIN (FROM fact_encounters {STANDARD}) USING (patient_id) GROUP BY 1, 2
"""

CONTINUITY_BY_PCP_PANEL = f"""
SELECT provider_id AS pcp_id, provider_name, count(*) AS panel_size, sum(standard_visits)::BIGINT AS standard_visits,
       sum(matched_visits)::BIGINT AS matched_visits,
       sum(matched_visits) / nullif(sum(standard_visits), 0) AS continuity_ratio
FROM ({CONTINUITY_BY_PATIENT}) JOIN dim_provider ON provider_id = assigned_pcp_id GROUP BY 1, 2
"""

CONTINUITY_RATIO_CALLS = f"""
SELECT p_start, p_end, p_facility, {MATCHED} / nullif(count(encounter_id), 0) AS continuity_ratio
FROM ({_CALLS}) LEFT JOIN (FROM fact_encounters {STANDARD} {PATIENT}) ON {_ANSWERS} GROUP BY 1, 2, 3
"""

STANDARD_VISIT_COUNT_CALLS = f"""
SELECT p_start, p_end, p_facility, count(encounter_id) AS standard_visits
FROM ({_CALLS}) LEFT JOIN (FROM fact_encounters {STANDARD}) ON {_ANSWERS} GROUP BY 1, 2, 3
"""

CONTINUITY_ASSETS_DEPLOY = f"""
WITH governed AS (SELECT {MEASURES} FROM fact_encounters {GOVERNED}),
     dated AS (FROM fact_encounters {STANDARD} WHERE year(admit_date) BETWEEN 2023 AND 2025)
SELECT 'encounters_enriched' AS asset, standard_visits, continuity_ratio FROM governed
UNION ALL SELECT 'pcp_continuity_metrics', standard_visits, continuity_ratio FROM governed
UNION ALL SELECT 'pcp_continuity_ratio', NULL, continuity_ratio FROM (SELECT {MEASURES} FROM dated {PATIENT})
UNION ALL SELECT 'standard_visit_count', count(*), NULL FROM dated
UNION ALL
SELECT 'pcp_continuity_by_provider', standard_visits, continuity_ratio FROM (SELECT {MEASURES} FROM {_ATTENDED})
"""

CONTINUITY_INCREMENTAL_REFRESH = f"""
WITH newest AS (SELECT * EXCLUDE (change_id, changed_at, received_at) FROM ({NEWEST_CHANGES})),
     merged AS (FROM newest UNION ALL FROM fact_encounters ANTI JOIN newest USING (encounter_id)),
     previous AS (
         SELECT facility_id, date_trunc('month', admit_date)::DATE AS month, count(*) AS visits
         FROM fact_encounters {GOVERNED} GROUP BY 1, 2
     ),
     rebuilt AS (
         SELECT facility_id, date_trunc('month', admit_date)::DATE AS month, {MEASURES}
         FROM merged {GOVERNED} GROUP BY 1, 2
     )
SELECT rebuilt.*, coalesce(previous.visits, 0) AS previous_visits
FROM rebuilt
LEFT JOIN previous ON rebuilt.facility_id = previous.facility_id AND rebuilt.month IS NOT DISTINCT FROM previous.month
"""

_DECISIONS = """
    SELECT * FROM pcp_reassignments SEMI JOIN dim_patient USING (patient_id) WHERE effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, effective_date ORDER BY reassignment_id DESC) = 1
"""

PATIENT_PCP_HISTORY = f"""
WITH steps AS (
    SELECT patient_id, assigned_pcp_id AS pcp_id, NULL::DATE AS valid_from FROM dim_patient
    UNION ALL SELECT patient_id, new_pcp_id, effective_date FROM ({_DECISIONS})
), changes AS (
    SELECT * FROM steps
    QUALIFY valid_from IS NULL
        OR pcp_id IS DISTINCT FROM lag(pcp_id) OVER (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
)
SELECT *, lead(valid_from) OVER (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM changes
"""

CONTINUITY_AFTER_REASSIGNMENT = f"""
WITH judged AS (
    SELECT visit.*, IF(effective_date <= admit_date, new_pcp_id, assigned_pcp_id) AS pcp_id
    FROM (
        SELECT patient_id, provider_id, facility_id, admit_date, assigned_pcp_id FROM fact_encounters {GOVERNED}
    ) visit
    ASOF LEFT JOIN ({_DECISIONS}) decision ON visit.patient_id = decision.patient_id AND admit_date >= effective_date
)
SELECT facility_id, date_trunc('month', admit_date)::DATE AS month, count(*) AS standard_visits,
       count(*) FILTER (provider_id = pcp_id) AS matched_visits, matched_visits / count(*) AS continuity_ratio,
       {MATCHED} AS previous_matched
FROM judged GROUP BY 1, 2
"""
