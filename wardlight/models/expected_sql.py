"""DuckDB reference queries for models with exact results. Tests compare each query to the model of the same name."""

from wardlight.continuity.expected_sql import PATIENT, STANDARD

CARE_TEAM_GROUPS = f"""
WITH RECURSIVE covers AS (
    SELECT provider_id AS one, assigned_pcp_id AS other FROM fact_encounters {STANDARD} {PATIENT}
    WHERE one != other
      AND one IN (SELECT provider_id FROM dim_provider) AND other IN (SELECT provider_id FROM dim_provider)
), linked AS (
    SELECT one, other FROM (FROM covers UNION ALL SELECT other, one FROM covers) GROUP BY ALL HAVING count(*) >= 10
), reached (provider_id, colleague) AS (
    SELECT provider_id, provider_id FROM dim_provider
    UNION
    SELECT other, colleague FROM reached JOIN linked ON one = provider_id WHERE colleague < other
), teams AS (
    SELECT provider_id, min(colleague) AS team_id FROM reached GROUP BY 1
)
SELECT *, count(*) OVER (PARTITION BY team_id) AS team_size,
       (SELECT count(*) FROM linked WHERE one = provider_id) AS links
FROM teams
"""

_ITERATIONS = ", ".join(f"""
    rates_{step} AS (
        SELECT diagnosis, sum(flag) / sum(factor) AS rate FROM used JOIN factors_{step - 1} USING (provider_id)
        GROUP BY 1
    ), factors_{step} AS (
        SELECT provider_id, count(*) AS encounters, sum(flag)::BIGINT AS observed, sum(rate) AS expected,
               (sum(flag) + 10) / (sum(rate) + 10) AS factor
        FROM used JOIN rates_{step} USING (diagnosis) GROUP BY 1
    )
    """ for step in range(1, 11))

CASE_MIX_ADJUSTED_READMITS = f"""
WITH used AS MATERIALIZED (
    SELECT provider_id, icd10_code AS diagnosis, readmitted_30d AS flag
    FROM fact_encounters JOIN dim_provider USING (provider_id) JOIN dim_diagnosis ON primary_icd10_code = icd10_code
    WHERE readmitted_30d IS NOT NULL
), factors_0 AS (SELECT provider_id, 1::DOUBLE AS factor FROM dim_provider), {_ITERATIONS}
SELECT * FROM factors_10
"""
