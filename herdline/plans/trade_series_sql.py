"""DuckDB SQL equivalents of the queries in ``trade_series``."""

from herdline.plans.inputs_sql import TRADE_CTE

MONTHLY_SERIES_SQL = f"WITH {TRADE_CTE} SELECT * FROM series"

SERIES_ROLLUP_SQL = f"WITH {TRADE_CTE} SELECT * EXCLUDE (year_month, avg_unit_price, series_id) FROM series"

UNIT_PRICE_SQL = (
    f"WITH {TRADE_CTE} SELECT * EXCLUDE (year_month, series_id) FROM series"
)

SERIES_KEY_SQL = f"WITH {TRADE_CTE} SELECT DISTINCT state, animal_type, flow_type, commodity_label, series_id FROM kept"

EARLIEST_ROWS_SQL = f"{MONTHLY_SERIES_SQL} ORDER BY period, series_id LIMIT 10"

DISTINCT_LABELS_SQL = (
    f"WITH {TRADE_CTE} SELECT DISTINCT commodity_label FROM series ORDER BY 1"
)

SERIES_CARDINALITY_SQL = f"""
WITH {TRADE_CTE} SELECT count(*) AS num_series_rows, count(DISTINCT series_id) AS num_series FROM series
"""

SERIES_TOTALS_SQL = f"""
WITH {TRADE_CTE} SELECT series_id, sum(total_value)::BIGINT AS total_trade_value FROM series GROUP BY series_id
"""

TOP_SERIES_SQL = (
    f"{SERIES_TOTALS_SQL} ORDER BY total_trade_value DESC, series_id LIMIT 10"
)

SERIES_COVERAGE_SQL = f"""
WITH {TRADE_CTE}
SELECT series_id, count(DISTINCT period) AS num_months, num_months = 60 AS is_complete FROM kept GROUP BY series_id
"""

COVERAGE_SUMMARY_SQL = f"""
SELECT avg(num_months) AS avg_months, count(*) AS total_series,
       count(*) FILTER (is_complete) AS complete_series, count(*) FILTER (NOT is_complete) AS partial_series
FROM ({SERIES_COVERAGE_SQL})
"""

SERIES_PUBLISH_SQL = f"""
WITH {TRADE_CTE}
SELECT animal_type, flow_type, year(period)::INTEGER AS year, count(*) AS num_series_rows,
       sum(num_transactions)::BIGINT AS num_transactions, sum(total_value)::BIGINT AS total_value,
       sum(total_quantity)::BIGINT AS total_quantity
FROM series
GROUP BY ALL
"""

SERIES_INCREMENTAL_MERGE_SQL = f"""
WITH {TRADE_CTE}
SELECT period, state, animal_type, flow_type, commodity_label,
       sum(value)::BIGINT AS total_value, sum(quantity)::BIGINT AS total_quantity, count(*) AS num_transactions,
       CASE WHEN sum(quantity) > 0 THEN sum(value) / sum(quantity) ELSE 0 END AS avg_unit_price,
       min(year(received_at))::INTEGER AS first_batch, max(year(received_at))::INTEGER AS last_batch
FROM kept
GROUP BY ALL
"""
