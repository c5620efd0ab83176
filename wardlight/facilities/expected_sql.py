"""DuckDB reference queries for the facility jobs' default output. Tests compare each with the job of the same name."""

from wardlight.functions.states import STATE_CODES
from wardlight.reports.expected_sql import rate

FACILITY_COLUMNS = "facility_id, facility_name, facility_type, city, state, region"
_SPACE = r"[\t-\r\x{85}\pZ]"
_STATES = f"(VALUES {', '.join(map(str, STATE_CODES.items()))}) AS states (state_name, state_code)"


def _strip_sql(column: str) -> str:
    return f"regexp_replace(coalesce({column}, ''), '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _collapse_whitespace_sql(column: str) -> str:
    return f"regexp_replace({_strip_sql(column)}, '{_SPACE}+', ' ', 'g')"


def cleaned(source_query: str) -> str:
    """Build DuckDB SQL that cleans the rows returned by ``source_query``."""
    return rf"""
    SELECT * EXCLUDE (state_name, state_code) REPLACE (
        {_strip_sql("facility_id")} AS facility_id,
        {_collapse_whitespace_sql("facility_name")} AS facility_name,
        coalesce(array_to_string([
            upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all({_collapse_whitespace_sql("facility_type")}, '\pL+|\PL+')
        ], ''), '') AS facility_type,
        {_collapse_whitespace_sql("city")} AS city,
        coalesce(state_code, upper({_strip_sql("state")})) AS state,
        nullif({_collapse_whitespace_sql("region")}, '') AS region
    )
    FROM ({source_query}) LEFT JOIN {_STATES} ON lower(state_name) = lower({_strip_sql("state")})
    WHERE {_strip_sql("facility_id")} != ''
    """


def _conform_sql(source_query: str, order_by: str, partition_by: str = "city") -> str:
    return f"""
    SELECT * REPLACE (
        coalesce(region, arg_min(region, {order_by}) FILTER (region IS NOT NULL) OVER (PARTITION BY {partition_by})) AS region
    )
    FROM ({cleaned(source_query)}) QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY {order_by} DESC) = 1
    """


CSV_RECORDS = """
    SELECT line_id, file_name, line_no, cells[1] AS facility_id, cells[2] AS facility_name, cells[3] AS facility_type,
           cells[4] AS city, cells[5] AS state, cells[6] AS region, len(cells) = 6 AS has_six_cells
    FROM (
        SELECT *, [
            nullif(IF(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS cells
        FROM facility_csv_lines WHERE line_no > 1 AND regexp_matches(line_text, '[^ ]')
    )
"""
CONFORMED_EXTRACT = f"SELECT {FACILITY_COLUMNS} FROM ({_conform_sql('FROM facilities_raw', 'record_no')})"

FACILITY_BRONZE_READ = f"SELECT * EXCLUDE (line_id) FROM ({CSV_RECORDS})"

FACILITY_SILVER_RECORDS = cleaned("FROM facilities_raw")

FACILITY_MEDALLION_BUILD = (
    f"SELECT {FACILITY_COLUMNS} FROM ({_conform_sql(CSV_RECORDS, 'line_id')})"
)

FACILITY_MEDALLION_MAX_REGION = f"""
SELECT * EXCLUDE (record_no) REPLACE (coalesce(region, max(region) OVER (PARTITION BY city)) AS region)
FROM (FROM ({FACILITY_SILVER_RECORDS}) QUALIFY record_no = max(record_no) OVER (PARTITION BY facility_id))
"""

FACILITY_NIGHTLY_MERGE = f"""
WITH updates AS (SELECT {FACILITY_COLUMNS}, file_name FROM ({_conform_sql(CSV_RECORDS, "line_id", "file_name, city")}))
SELECT {FACILITY_COLUMNS}, file_name AS source_file FROM updates
UNION ALL
SELECT *, NULL FROM dim_facility ANTI JOIN updates USING (facility_id)
"""

FACILITY_RECONCILE = f"""
WITH gold AS ({CONFORMED_EXTRACT})
SELECT 'extra' AS finding, * FROM (FROM gold EXCEPT FROM dim_facility)
UNION ALL
SELECT 'missing', * FROM (FROM dim_facility EXCEPT FROM gold)
"""

GOLD_FACILITY_READMIT_REPORT = f"""
SELECT region, facility_name, count(*) AS encounters, {rate("readmitted_30d")} AS readmit_rate_pct
FROM fact_encounters JOIN ({CONFORMED_EXTRACT}) USING (facility_id) GROUP BY 1, 2 HAVING count(*) >= 200
"""

FACILITY_EXTRACT_DEFECTS = rf"""
WITH tidy AS (
    SELECT *, {_strip_sql("facility_id")} AS id, {_collapse_whitespace_sql("city")} AS town, {_strip_sql("region")} = '' AS no_region
    FROM facilities_raw
), keyed AS (FROM tidy WHERE id != '')
SELECT 'blank_id' AS defect, count(*) AS records FROM tidy WHERE id = ''
UNION ALL SELECT 'superseded', count(*) - count(DISTINCT id) FROM keyed
UNION ALL SELECT 'untidy_name', count(*) FROM keyed WHERE facility_name != {_collapse_whitespace_sql("facility_name")}
UNION ALL SELECT 'state_not_code', count(*) FROM keyed ANTI JOIN {_STATES} ON state = state_code
UNION ALL
SELECT 'type_case', count(DISTINCT record_no)
FROM (SELECT record_no, unnest(regexp_extract_all(facility_type, '\pL+')) AS run FROM keyed)
WHERE NOT regexp_full_match(run, '\p{{Lu}}\p{{Ll}}*')
UNION ALL SELECT 'blank_region', count(*) FROM keyed WHERE no_region
UNION ALL SELECT 'unfillable_region', count(*) FROM keyed WHERE town NOT IN (SELECT town FROM keyed WHERE NOT no_region)
"""

FACILITY_EXTRACT_STAGING = f"""
WITH numbered AS (
    SELECT coalesce(COLUMNS(*), ''), row_number() OVER (ORDER BY length(facility_id), facility_id) - 1 AS i
    FROM dim_facility
), emptied AS (
    SELECT i FROM numbered QUALIFY i > min(i) OVER (PARTITION BY city) ORDER BY i LIMIT 2
), sent AS (
    SELECT *, i AS style FROM numbered
    UNION ALL
    SELECT * REPLACE (city || ' ' AS city), 3 FROM numbered WHERE i = 2
)
SELECT row_number() OVER (ORDER BY i, style) AS record_no, nullif(facility_id, '') AS facility_id,
       nullif(IF(style % 4 = 0, '  ' || facility_name || ' ', facility_name), '') AS facility_name,
       nullif([lower(facility_type), upper(facility_type), facility_type][style % 3 + 1], '') AS facility_type,
       nullif(city, '') AS city,
       nullif([coalesce(state_name, state), state || ' ', lower(state), state][style % 4 + 1], '') AS state,
       IF(i IN (FROM emptied), NULL, nullif(region, '')) AS region
FROM sent LEFT JOIN {_STATES} ON state = state_code
"""

FACILITY_EXTRACT_ROUND_TRIP = f"""
SELECT facility_id, result.region AS conformed_region,
       coalesce(
           result.facility_name = coalesce(original.facility_name, '')
           AND result.facility_type = coalesce(original.facility_type, '')
           AND result.city = coalesce(original.city, '') AND result.state = coalesce(original.state, '')
           AND result.region = original.region,
           false
       ) AS restored
FROM dim_facility original LEFT JOIN ({_conform_sql(FACILITY_EXTRACT_STAGING, "record_no")}) result USING (facility_id)
"""
