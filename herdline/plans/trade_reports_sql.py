"""DuckDB reference SQL for the queries in ``trade_reports``."""

from herdline.plans.inputs_sql import (
    DECIMAL_PATTERN,
    REPORTED_TRADE_CTE,
    REPORTS_CTE,
    parse_iso_date,
    parse_bigint,
)

TRADE_SERIES_JOB_SQL = f"WITH {REPORTED_TRADE_CTE} SELECT * FROM series"

TRADE_REPORTS_LOAD_SQL = f"""
WITH {REPORTS_CTE}
SELECT report_id, period, state, commodity, value, quantity, animal_type, flow_type FROM report_rows
"""

UNION_SOURCES_SQL = TRADE_REPORTS_LOAD_SQL

TAG_SOURCE_SQL = f"WITH {REPORTS_CTE} SELECT * FROM report_rows"

REPORT_FILE_AUDIT_SQL = f"""
WITH {REPORTS_CTE},
counts AS (
    SELECT report_id, count(*) AS data_lines, count(*) FILTER (len(fields) <> len(names)) AS ragged_lines,
           count(*) FILTER ({parse_iso_date("fields[list_position(names, 'Period')]")} IS NULL) AS bad_periods
    FROM report_lines
    GROUP BY report_id
)
SELECT report_id,
       CASE WHEN names IS NULL THEN 'no_header'
            WHEN NOT list_has_all(names, ['Period', 'Commodity', 'State', 'Value ($)', 'Quantity'])
                THEN 'missing_columns'
            WHEN counts.data_lines IS NULL THEN 'no_rows'
            ELSE 'ok' END AS status,
       coalesce(data_lines, 0) AS data_lines, coalesce(ragged_lines, 0) AS ragged_lines,
       coalesce(bad_periods, 0) AS bad_periods,
       (SELECT min(earlier.report_id) FROM trade_reports AS earlier
        WHERE earlier.report_id < report.report_id AND earlier.content = report.content
          AND earlier.animal_type = report.animal_type AND earlier.flow_type = report.flow_type) AS duplicate_of
FROM trade_reports AS report LEFT JOIN report_headers USING (report_id) LEFT JOIN counts USING (report_id)
"""

REPORT_SCHEMA_INFERENCE_SQL = f"""
WITH {REPORTS_CTE},
named AS (
    SELECT report_id, generate_subscripts(names, 1)::INTEGER AS position, unnest(names) AS column_name
    FROM report_headers
),
cells AS (
    SELECT report_id, generate_subscripts(fields, 1) AS position, nullif(unnest(fields), '') AS cell
    FROM report_lines
)
SELECT report_id, named.position, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count({parse_bigint("cell")}) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(cell, {DECIMAL_PATTERN})) THEN 'double'
           WHEN count({parse_iso_date("cell")}) THEN 'date'
           ELSE 'string' END AS inferred_type,
       count(cell) AS num_values
FROM named LEFT JOIN cells USING (report_id, position)
GROUP BY ALL
"""

REPORT_REVISION_UPSERT_SQL = f"""
WITH {REPORTS_CTE}
SELECT animal_type, flow_type, period, state, commodity, report_id,
       coalesce(sum(value), 0)::BIGINT AS total_value, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       count(*) OVER figure AS num_reports
FROM report_rows
WHERE period IS NOT NULL AND state IS NOT NULL AND commodity IS NOT NULL
GROUP BY animal_type, flow_type, period, state, commodity, report_id, received_at
WINDOW figure AS (PARTITION BY animal_type, flow_type, period, state, commodity)
QUALIFY row_number() OVER (figure ORDER BY received_at DESC, report_id DESC) = 1
"""
