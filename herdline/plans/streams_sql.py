"""DuckDB reference SQL for the queries in ``streams``, each written as a batch query over the full table."""

from herdline.plans.inputs_sql import (
    IN_WINDOW,
    IS_OUTLYING,
    REPORTED_TRADE_CTE,
    RESPONSES_CTE,
    STATE_CODE,
)

STREAM_REPORT_SERIES_SQL = (
    f"WITH {REPORTED_TRADE_CTE} SELECT * EXCLUDE (year_month, series_id) FROM series"
)

STREAM_TRADE_DEDUP_SQL = """
SELECT coalesce(strftime(period, '%Y-%m'), 'unknown') AS year_month, count(*) AS num_records,
       coalesce(sum(value), 0)::BIGINT AS total_value, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM (SELECT DISTINCT ON (record_id) * FROM trade_records)
GROUP BY 1
"""

STREAM_DAILY_QUALITY_SQL = f"""
SELECT received_at::DATE AS received_day, count(*) AS num_rows,
       count(*) FILTER (period IS NULL OR state IS NULL OR value IS NULL OR animal_type IS NULL OR flow_type IS NULL)
           AS missing_required,
       count(*) FILTER (NOT {IN_WINDOW}) AS outside_window,
       count(*) FILTER (value < 0 OR quantity < 0) AS negative_rows,
       count(*) FILTER (received_at::DATE - period > 90) AS late_rows
FROM trade_records
GROUP BY 1
"""

STREAM_UNMAPPED_ALERTS_SQL = """
SELECT commodity, first(record_id ORDER BY received_at, record_id) AS first_record_id,
       min(received_at)::DATE AS first_seen, max(received_at)::DATE AS last_seen, count(*) AS num_rows,
       coalesce(sum(value), 0)::BIGINT AS total_value
FROM trade_records ANTI JOIN commodity_lookup USING (commodity)
WHERE commodity IS NOT NULL
GROUP BY commodity
"""

STREAM_STATE_INVENTORY_SQL = f"""
WITH {RESPONSES_CTE}
SELECT state_code, count(*) AS num_counties, sum(value) AS total_head
FROM (
    SELECT {STATE_CODE} AS state_code, value
    FROM county_totals
    WHERE state_ansi <> '' AND county_ansi <> '' AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY geoid ORDER BY fetched_at DESC, response_id DESC, value DESC) = 1
)
WHERE state_code NOT {IS_OUTLYING}
GROUP BY state_code
"""
