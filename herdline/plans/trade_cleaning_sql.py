"""DuckDB reference SQL for the queries in ``trade_cleaning``."""

from herdline.plans.inputs_sql import IN_WINDOW, TRADE_CTE

HEAD_ROWS_SQL = (
    "SELECT * EXCLUDE (received_at) FROM trade_records ORDER BY record_id LIMIT 5"
)

DATE_WINDOW_FILTER_SQL = (
    f"SELECT * EXCLUDE (received_at) FROM trade_records WHERE {IN_WINDOW}"
)

DATE_WINDOW_REJECTS_SQL = (
    f"SELECT * EXCLUDE (received_at) FROM trade_records WHERE NOT {IN_WINDOW}"
)

DROP_MISSING_REQUIRED_SQL = f"""
{DATE_WINDOW_FILTER_SQL}
  AND state IS NOT NULL AND value IS NOT NULL AND animal_type IS NOT NULL AND flow_type IS NOT NULL
"""

FILL_DEFAULTS_SQL = f"SELECT * REPLACE (coalesce(quantity, 0) AS quantity) FROM ({DROP_MISSING_REQUIRED_SQL})"

FILTER_NON_NEGATIVE_SQL = f"WITH {TRADE_CTE} SELECT * EXCLUDE (received_at) FROM clean"

TIME_FEATURES_SQL = f"""
WITH {TRADE_CTE}
SELECT * EXCLUDE (received_at), year(period)::INTEGER AS year, month(period)::INTEGER AS month,
       strftime(period, '%Y-%m') AS year_month
FROM clean
"""

LOOKUP_LABELS_SQL = "SELECT * EXCLUDE (received_at) FROM trade_records LEFT JOIN commodity_lookup USING (commodity)"

CLEAN_TRADE_ROWS_SQL = (
    f"SELECT * FROM ({TIME_FEATURES_SQL}) LEFT JOIN commodity_lookup USING (commodity)"
)

DROP_UNLABELLED_SQL = f"{CLEAN_TRADE_ROWS_SQL} WHERE commodity_label IS NOT NULL"

TRADE_ROW_FATES_SQL = f"""
SELECT year(received_at)::INTEGER AS received_year,
       CASE WHEN period IS NULL THEN 'null_period'
            WHEN NOT {IN_WINDOW} THEN 'outside_window'
            WHEN state IS NULL OR value IS NULL OR animal_type IS NULL OR flow_type IS NULL THEN 'missing_required'
            WHEN value < 0 OR quantity < 0 THEN 'negative'
            WHEN lookup.commodity IS NULL THEN 'unmapped'
            WHEN commodity_label IS NULL THEN 'excluded'
            ELSE 'kept' END AS fate,
       count(*) AS num_rows, coalesce(sum(value), 0)::BIGINT AS total_value
FROM trade_records AS trade LEFT JOIN commodity_lookup AS lookup ON trade.commodity = lookup.commodity
GROUP BY ALL
"""
