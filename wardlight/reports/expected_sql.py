"""DuckDB reference queries for default report output. Tests compare each job with the query of the same name."""


def rounded(numerator: str, denominator: str, digits: int = 1) -> str:
    """Build DuckDB SQL for an exactly rounded ratio of two integers."""
    num = f"CAST({numerator} AS HUGEINT)"
    denom = f"nullif({denominator}, 0)"
    scale = 10**digits
    return f"CAST(sign({num}) * (({2 * scale} * abs({num}) + {denom}) // (2 * {denom})) AS DOUBLE) / {scale}"


def rate(flag_col: str) -> str:
    """Build DuckDB SQL for the percentage of non-null flags that are set, rounded to one decimal."""
    return rounded(f"100 * sum({flag_col})", f"count({flag_col})")


def _whole_dollars(column: str) -> str:
    return f"CAST({rounded(f'sum(CAST(round(100 * {column}) AS BIGINT))', f'100 * count({column})', 0)} AS BIGINT)"


_FACILITY = "JOIN dim_facility USING (facility_id)"
_PROVIDER = "JOIN dim_provider USING (provider_id)"
_DIAGNOSIS = "JOIN dim_diagnosis ON primary_icd10_code = icd10_code"
_BASE = f"fact_encounters {_PROVIDER} {_FACILITY} {_DIAGNOSIS}"
_COUNTERS = """
    count(*) AS encounters, 100 * avg(readmitted_30d) AS readmit_pct, 100 * avg(complication_flag) AS complication_pct
"""

ENCOUNTERS_BASE = f"""
SELECT encounter_id, admit_date, encounter_type, payer_type, length_of_stay_days, total_charges, total_paid,
       readmitted_30d, mortality_flag, complication_flag,
       100 * readmitted_30d::DOUBLE AS readmit_pct, 100 * mortality_flag::DOUBLE AS mortality_pct,
       100 * complication_flag::DOUBLE AS complication_pct,
       provider_name, specialty, facility_name, region, facility_type, clinical_category
FROM {_BASE}
"""

ENCOUNTERS_ALL_ROLES = """
SELECT encounter_id, attending.provider_name, site.facility_name, icd10_description, procedure_description,
       visit_type_name, practice.facility_name AS provider_facility_name, pcp.provider_name AS pcp_name,
       home.facility_name AS home_facility_name
FROM fact_encounters e
JOIN dim_provider attending ON e.provider_id = attending.provider_id
JOIN dim_facility site ON e.facility_id = site.facility_id
JOIN dim_diagnosis ON primary_icd10_code = icd10_code
JOIN dim_procedure ON primary_procedure_code = procedure_code
JOIN dim_visit_type USING (visit_type_id)
JOIN dim_patient USING (patient_id)
JOIN dim_facility practice ON attending.primary_facility_id = practice.facility_id
JOIN dim_provider pcp ON assigned_pcp_id = pcp.provider_id
JOIN dim_facility home ON home_facility_id = home.facility_id
"""

PROVIDER_SCORECARD = f"""
SELECT provider_name, specialty, facility_name, {_COUNTERS}, avg(length_of_stay_days) AS avg_los
FROM {_BASE} GROUP BY ALL
"""

WIDGET_AGGREGATE = f"""
SELECT specialty, year(admit_date)::INT AS admit_year, count(*) AS encounters, fsum(total_charges) AS sum_charges,
       avg(total_paid) AS avg_paid, max(length_of_stay_days) AS max_los, 100 * avg(mortality_flag) AS mortality_pct
FROM {_BASE} GROUP BY ALL HAVING count(*) >= 200
"""

DASHBOARD_FILTERED_KPIS = f"""
SELECT 'all' AS selection, {_COUNTERS} FROM {_BASE}
UNION ALL
SELECT 'public_acute', {_COUNTERS} FROM {_BASE}
WHERE encounter_type IN ('Inpatient', 'Emergency') AND payer_type IN ('Medicare', 'Medicaid')
UNION ALL
SELECT 'regional_chest', {_COUNTERS} FROM {_BASE}
WHERE region IN ('Amber Coast', 'Dunmere Hills', 'Glass Lakes')
  AND clinical_category IN ('Airways', 'Heart and vessels')
UNION ALL
SELECT 'self_pay_winter', {_COUNTERS} FROM {_BASE}
WHERE payer_type = 'Self-Pay' AND admit_date BETWEEN DATE '2024-11-01' AND DATE '2025-02-28'
"""

DASHBOARD_FILTER_VALUES = f"""
SELECT 'region' AS field, region AS value FROM {_BASE}
UNION SELECT 'clinical_category', clinical_category FROM {_BASE}
UNION SELECT 'encounter_type', encounter_type FROM {_BASE}
UNION SELECT 'payer_type', payer_type FROM {_BASE}
"""

DASHBOARD_CROSS_FILTER = f"""
WITH sized AS (
    SELECT region, specialty, length_of_stay_days, count(*) OVER (PARTITION BY region, clinical_category) AS cell_size
    FROM {_BASE}
), picked AS (
    SELECT * FROM sized QUALIFY cell_size = max(cell_size) OVER (PARTITION BY region)
)
SELECT specialty, count(*) AS encounters, avg(length_of_stay_days) AS avg_los FROM picked GROUP BY ALL
"""

OVERVIEW_DASHBOARD_REFRESH = f"""
SELECT 'total_encounters' AS widget, NULL::VARCHAR AS label, NULL::DATE AS month, count(*)::DOUBLE AS value FROM {_BASE}
UNION ALL SELECT 'readmission_rate', NULL, NULL, 100 * avg(readmitted_30d) FROM {_BASE}
UNION ALL SELECT 'complication_rate', NULL, NULL, 100 * avg(complication_flag) FROM {_BASE}
UNION ALL SELECT 'readmit_by_facility', facility_name, NULL, 100 * avg(readmitted_30d) FROM {_BASE} GROUP BY 2
UNION ALL SELECT 'encounters_by_category', clinical_category, NULL, count(*) FROM {_BASE} GROUP BY 2
UNION ALL
SELECT 'complication_by_category', clinical_category, NULL, 100 * avg(complication_flag) FROM {_BASE} GROUP BY 2
UNION ALL SELECT 'los_by_specialty', specialty, NULL, avg(length_of_stay_days) FROM {_BASE} GROUP BY 2
UNION ALL
SELECT 'monthly_volume_by_region', region, date_trunc('month', admit_date)::DATE, count(*) FROM {_BASE} GROUP BY 2, 3
"""

DRILL_DOWN_LEVELS = f"""
SELECT (3 - grouping(region) - grouping(facility_name) - grouping(provider_name))::INT AS depth,
       region, facility_name, provider_name, {_COUNTERS}, avg(length_of_stay_days) AS avg_los
FROM {_BASE} GROUP BY ROLLUP (region, facility_name, provider_name)
"""

DRILL_THROUGH_ENCOUNTERS = f"""
WITH sized AS (
    SELECT region, facility_name, provider_name, encounter_id, admit_date, encounter_type, length_of_stay_days,
           total_charges, readmitted_30d,
           count(*) OVER (PARTITION BY region) AS in_region,
           count(*) OVER (PARTITION BY region, facility_name) AS in_facility,
           count(*) OVER (PARTITION BY region, facility_name, provider_name) AS in_provider
    FROM {_BASE}
)
SELECT * EXCLUDE (in_region, in_facility, in_provider) FROM sized
QUALIFY rank() OVER (
    ORDER BY in_region DESC, region NULLS LAST, in_facility DESC, facility_name NULLS LAST,
             in_provider DESC, provider_name NULLS LAST
) = 1
"""

OUTCOME_METRICS = f"""
SELECT count(*) AS encounters, {rate("readmitted_30d")} AS readmission_rate,
       {rate("complication_flag")} AS complication_rate, {rate("mortality_flag")} AS mortality_rate,
       avg(length_of_stay_days) AS avg_los
FROM fact_encounters
"""

OUTCOME_METRICS_INPATIENT = f"""
SELECT facility_name, count(*) AS encounters, {rate("readmitted_30d")} AS readmission_rate,
       {rate("complication_flag")} AS complication_rate, {rate("mortality_flag")} AS mortality_rate,
       avg(length_of_stay_days) AS avg_los
FROM fact_encounters {_FACILITY} WHERE encounter_type = 'Inpatient' GROUP BY 1
"""

OUTCOMES_BY_REGION = f"""
SELECT region, count(*) AS encounters, {rounded("100 * sum(readmitted_30d)", "count(*)")} AS readmit_pct,
       {rounded("100 * sum(mortality_flag)", "count(*)", 2)} AS mortality_pct,
       {rounded("100 * sum(complication_flag)", "count(*)")} AS complication_pct
FROM fact_encounters {_FACILITY} GROUP BY 1 ORDER BY encounters DESC
"""

OUTCOMES_BY_STATE = f"""
SELECT state, count(*) AS enc, {rate("readmitted_30d")} AS readmit_rate_pct FROM fact_encounters {_FACILITY} GROUP BY 1
"""

MORTALITY_BY_CATEGORY = f"""
SELECT clinical_category, count(*) AS encounters, {rate("mortality_flag")} AS mortality_rate_pct
FROM fact_encounters {_DIAGNOSIS} GROUP BY 1
"""

CATEGORY_REGION_HEATMAP = f"""
SELECT clinical_category, region, {rate("complication_flag")} AS comp_rate_pct, count(*) AS enc
FROM fact_encounters {_FACILITY} {_DIAGNOSIS} GROUP BY 1, 2
"""

OUTCOME_TREND = f"""
WITH months AS (
    SELECT date_trunc('month', admit_date)::DATE AS month, count(*) AS encounters,
           {rate("readmitted_30d")} AS readmit_rate_pct
    FROM fact_encounters WHERE admit_date IS NOT NULL GROUP BY 1
)
SELECT month, encounters, encounters - lag(encounters) OVER (ORDER BY month) AS mom_change,
       {rounded("sum(encounters) OVER recent", "count(*) OVER recent", 0)} AS rolling_3mo, readmit_rate_pct
FROM months WINDOW recent AS (ORDER BY month ROWS 2 PRECEDING)
"""

FACILITY_VS_REGION = f"""
WITH facilities AS (
    SELECT region, facility_name, {rate("readmitted_30d")} AS rate_pct,
           100 * sum(readmitted_30d) * {10**24} // nullif(count(readmitted_30d), 0) AS fine_rate
    FROM fact_encounters {_FACILITY} GROUP BY 1, 2
), gaps AS (
    SELECT *, fine_rate - sum(fine_rate) OVER peers // count(fine_rate) OVER peers AS gap
    FROM facilities WINDOW peers AS (PARTITION BY region)
)
SELECT region, facility_name, rate_pct, {rounded("gap + 10 * sign(gap)", str(10**24))} AS vs_region_avg_pts FROM gaps
"""

YEARLY_VOLUME_BY_REGION = f"""
SELECT region, count(*) AS encounters FROM fact_encounters {_FACILITY} WHERE year(admit_date) = 2024 GROUP BY 1
"""

RECENT_MONTHLY_VOLUME = """
SELECT date_trunc('month', admit_date)::DATE AS month, count(*) AS encounters
FROM fact_encounters
WHERE date_diff('month', admit_date, (SELECT max(admit_date) FROM fact_encounters)) < 24
GROUP BY 1
"""

PAYER_MIX_BY_REGION = f"SELECT region, payer_type, count(*) AS enc FROM fact_encounters {_FACILITY} GROUP BY ALL"

CATEGORY_TYPE_PIVOT = f"""
SELECT clinical_category,
       nullif(count(*) FILTER (encounter_type = 'Inpatient'), 0) AS inpatient,
       nullif(count(*) FILTER (encounter_type = 'Outpatient'), 0) AS outpatient,
       nullif(count(*) FILTER (encounter_type = 'Emergency'), 0) AS emergency,
       nullif(count(*) - count(*) FILTER (encounter_type IN ('Inpatient', 'Outpatient', 'Emergency')), 0) AS other_types
FROM fact_encounters {_DIAGNOSIS} GROUP BY 1
"""

COST_BY_AGE_BAND = """
WITH bands (profile, age_band, youngest, oldest) AS (
    VALUES ('adult', '<40', -2147483648, 39), ('adult', '40-64', 40, 64), ('adult', '65+', 65, 2147483647),
           ('pediatric', '<1 (infant)', 0, 0), ('pediatric', '1-4', 1, 4), ('pediatric', '5-12', 5, 12),
           ('pediatric', '13-18', 13, 18)
)
SELECT profile, age_band, count(*) AS encounters, avg(total_charges) AS avg_charges, avg(total_paid) AS avg_paid,
       avg(total_charges - total_paid) AS avg_unpaid_gap
FROM fact_encounters JOIN bands ON coalesce(patient_age, 65) BETWEEN youngest AND oldest GROUP BY ALL
"""

COST_VS_OUTCOME = f"""
SELECT facility_name, avg(total_paid) AS avg_paid, 100 * sum(readmitted_30d) / count(*) AS readmit_rate
FROM fact_encounters {_FACILITY} GROUP BY 1
"""

PAID_BY_PAYER = f"""
SELECT payer_type, count(*) AS encounters, {_whole_dollars("total_paid")} AS avg_paid FROM fact_encounters GROUP BY 1
"""

CHARGE_PERCENTILES = f"""
SELECT clinical_category, count(*) AS encounters, quantile_cont(total_charges, 0.25) AS p25,
       quantile_cont(total_charges, 0.5) AS p50, quantile_cont(total_charges, 0.75) AS p75,
       quantile_cont(total_charges, 0.9) AS p90, quantile_cont(total_charges, 0.99) AS p99
FROM fact_encounters {_DIAGNOSIS} WHERE total_charges IS NOT NULL GROUP BY 1
"""

PROCEDURE_DEEP_DIVE = f"""
SELECT date_trunc('month', admit_date)::DATE AS month, facility_name, count(*) AS encounters,
       avg(length_of_stay_days) AS avg_los, 100 * avg(readmitted_30d) AS readmit_pct
FROM fact_encounters {_FACILITY} WHERE primary_procedure_code = '27447' AND admit_date IS NOT NULL GROUP BY 1, 2
"""

PROCEDURE_AVG_LOS = f"""
SELECT 'code' AS chosen_by, count(*) AS encounters,
       {rounded("sum(length_of_stay_days)", "count(length_of_stay_days)", 2)} AS avg_los
FROM fact_encounters WHERE primary_procedure_code = '27447'
UNION ALL
SELECT 'description', count(*), {rounded("sum(length_of_stay_days)", "count(length_of_stay_days)", 2)}
FROM fact_encounters JOIN dim_procedure ON primary_procedure_code = procedure_code
WHERE procedure_description ILIKE '%knee replacement%'
"""

RANK_FACILITIES_BY_READMIT = f"""
SELECT *, rank() OVER (ORDER BY readmit_rate_pct DESC NULLS LAST) AS place
FROM (
    SELECT facility_name, {rate("readmitted_30d")} AS readmit_rate_pct, count(*) AS encounters
    FROM fact_encounters {_FACILITY} GROUP BY 1 HAVING count(*) >= 200
)
"""

RANK_FACILITIES_BY_COMPLICATION = f"""
SELECT *, rank() OVER (ORDER BY complication_rate_pct DESC NULLS LAST) AS place
FROM (
    SELECT facility_name, {rate("complication_flag")} AS complication_rate_pct, count(*) AS encounters
    FROM fact_encounters {_FACILITY} GROUP BY 1 HAVING count(*) >= 200
)
"""

RANK_FACILITIES_BY_COST = f"""
SELECT *, rank() OVER (ORDER BY avg_charges DESC NULLS LAST) AS place
FROM (
    SELECT facility_name, {_whole_dollars("total_charges")} AS avg_charges, count(*) AS encounters
    FROM fact_encounters {_FACILITY} GROUP BY 1
)
"""

RANK_PROVIDERS_BY_COMPLICATION = f"""
SELECT *, rank() OVER (ORDER BY comp_rate DESC NULLS LAST) AS place
FROM (
    SELECT provider_name, count(*) AS enc, {rounded("100 * sum(complication_flag)", "count(*)")} AS comp_rate
    FROM fact_encounters {_PROVIDER} GROUP BY 1 HAVING count(*) > 200
)
"""

PROVIDER_PERFORMANCE = f"""
WITH providers AS (
    SELECT provider_name, specialty, count(*) AS enc, {rate("readmitted_30d")} AS readmit_rate_pct,
           {rate("complication_flag")} AS comp_rate_pct,
           {rounded("sum(length_of_stay_days)", "count(length_of_stay_days)")} AS avg_los_days,
           sum(readmitted_30d) / nullif(count(readmitted_30d), 0) AS rate
    FROM fact_encounters {_PROVIDER} GROUP BY 1, 2 HAVING count(*) >= 200
)
SELECT * EXCLUDE (rate),
       coalesce({rounded("rank() OVER (ORDER BY rate NULLS FIRST) - 1", "count(*) OVER () - 1", 2)}, 0)
           AS readmit_pctile,
       CAST(ntile(4) OVER (ORDER BY rate NULLS FIRST, provider_name NULLS FIRST, specialty NULLS FIRST) AS INT)
           AS readmit_quartile
FROM providers
"""

TOP_PROVIDERS_BY_READMIT = f"""
SELECT row_number() OVER (
           ORDER BY sum(readmitted_30d) / nullif(count(readmitted_30d), 0) DESC NULLS LAST, provider_id
       ) AS place,
       provider_name, count(*) AS encounters, {rate("readmitted_30d")} AS readmit_rate_pct
FROM fact_encounters {_PROVIDER} GROUP BY provider_id, provider_name HAVING count(*) >= 200 QUALIFY place <= 10
"""

TOP_PROVIDER_PER_FACILITY = f"""
SELECT facility_id, provider_id, facility_name, provider_name, count(*) AS encounters,
       {rate("readmitted_30d")} AS readmit_rate_pct
FROM fact_encounters {_PROVIDER} {_FACILITY}
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 200 AND count(readmitted_30d) > 0
QUALIFY rank() OVER (PARTITION BY facility_id ORDER BY sum(readmitted_30d) / count(readmitted_30d) DESC) = 1
"""

ANALYSIS_REPORT_REFRESH = f"""
SELECT 'provider_performance' AS dataset, count(*) AS row_count FROM ({PROVIDER_PERFORMANCE})
UNION ALL SELECT 'outcome_trend', count(*) FROM ({OUTCOME_TREND})
UNION ALL SELECT 'cost_by_age_band', count(*) FROM ({COST_BY_AGE_BAND})
UNION ALL SELECT 'facility_vs_region', count(*) FROM ({FACILITY_VS_REGION})
UNION ALL SELECT 'category_region_heatmap', count(*) FROM ({CATEGORY_REGION_HEATMAP})
UNION ALL SELECT 'outcomes_by_state', count(*) FROM ({OUTCOMES_BY_STATE})
UNION ALL SELECT 'category_type_pivot', count(*) FROM ({CATEGORY_TYPE_PIVOT})
UNION ALL
SELECT 'volume_forecast', count(*) + greatest(date_diff('month', max(month), DATE '2026-06-01'), 0)
FROM ({OUTCOME_TREND})
"""
