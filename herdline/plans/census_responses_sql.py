"""DuckDB reference SQL for the queries in ``census_responses``."""

from herdline.plans.inputs_sql import (
    IS_OUTLYING,
    RESPONSES_CTE,
    geometry_summary_columns,
)

_LOCATION_COLUMNS = "response_id, state_name, state_ansi, county_ansi"

_JOINED_CTE = f"""{RESPONSES_CTE},
joined AS (
    SELECT geoid, statefp, geometry, state_name, state_ansi, county_ansi, value
    FROM county_boundaries JOIN county_totals USING (geoid)
    WHERE value IS NOT NULL
),
contiguous AS (SELECT * FROM joined WHERE (statefp {IS_OUTLYING}) IS NOT TRUE)"""

COUNTY_INVENTORY_JOB_SQL = f"""
WITH {_JOINED_CTE}
SELECT * EXCLUDE (geometry), coalesce(len(flatten(flatten(geometry))), 0)::INTEGER AS num_vertices FROM contiguous
"""

CENSUS_INVENTORY_LOAD_SQL = f"""
WITH {RESPONSES_CTE} SELECT {_LOCATION_COLUMNS}, value, geoid FROM county_totals WHERE value IS NOT NULL
"""

CENSUS_RESPONSE_AUDIT_SQL = f"""
WITH {RESPONSES_CTE}
SELECT response_id, status,
       (SELECT count(*) FROM records WHERE response_id = responses.response_id) AS num_records,
       (SELECT count(*) FROM county_totals WHERE response_id = responses.response_id) AS num_in_slice,
       (SELECT count(value) FROM county_totals WHERE response_id = responses.response_id) AS num_numeric
FROM responses
"""

JSON_ENVELOPE_SCAN_SQL = (
    f"WITH {RESPONSES_CTE} SELECT * EXCLUDE (fetched_at) FROM records"
)

CENSUS_SLICE_SQL = f"WITH {RESPONSES_CTE} SELECT {_LOCATION_COLUMNS}, printed AS value FROM county_totals"

COERCE_NUMERIC_SQL = (
    f"WITH {RESPONSES_CTE} SELECT {_LOCATION_COLUMNS}, value FROM county_totals"
)

DROP_NON_NUMERIC_SQL = f"{COERCE_NUMERIC_SQL} WHERE value IS NOT NULL"

PADDED_GEO_KEY_SQL = f"WITH {RESPONSES_CTE} SELECT {_LOCATION_COLUMNS}, printed AS value, geoid FROM county_totals"

BOUNDARY_ATTRIBUTE_JOIN_SQL = f"WITH {_JOINED_CTE} SELECT * EXCLUDE (geometry), {geometry_summary_columns()} FROM joined"

COUNTY_INVENTORY_PROFILE_SQL = f"WITH {_JOINED_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{col_name}' AS column_name, count(*) - count({col_name}) AS null_count, count(*) AS num_rows, 7 AS num_columns
    FROM contiguous"""
    for col_name in (
        "geoid",
        "statefp",
        "geometry",
        "state_name",
        "state_ansi",
        "county_ansi",
        "value",
    )
)
