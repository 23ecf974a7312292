"""DuckDB reference SQL for the queries in ``trade_audits``."""

from herdline.plans.inputs_sql import IN_WINDOW, TRADE_CTE

TABLE_SHAPE_SQL = """
SELECT count(*) AS num_rows, (SELECT count(*) FROM (DESCRIBE trade_records))::INTEGER AS num_columns
FROM trade_records
"""

DATE_WINDOW_AUDIT_SQL = f"""
SELECT count(*) AS total_records, count(*) - count(period) AS null_dates,
       count(*) FILTER ({IN_WINDOW}) AS kept_records, total_records - kept_records AS removed_records,
       min(period) FILTER ({IN_WINDOW}) AS min_date, max(period) FILTER ({IN_WINDOW}) AS max_date
FROM trade_records
"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS null_count
    FROM trade_records WHERE {IN_WINDOW} AND {name} IS NULL HAVING count(*) > 0"""
    for name in ("period", "state", "value", "quantity", "animal_type", "flow_type")
)

COUNT_BY_YEAR_SQL = f"""
WITH {TRADE_CTE} SELECT year(period)::INTEGER AS year, count(*) AS num_records FROM clean GROUP BY 1 ORDER BY 1
"""

COUNT_BY_LABEL_SQL = f"WITH {TRADE_CTE} SELECT commodity_label, count(*) AS num_records FROM kept GROUP BY 1 ORDER BY 1"

MAPPING_AUDIT_SQL = f"""
WITH {TRADE_CTE}
SELECT *, records_before - records_retained AS records_dropped
FROM (SELECT count(*) AS records_before, (SELECT count(*) FROM kept) AS records_retained FROM clean)
"""

EXCLUDED_VALUES_SQL = f"""
WITH {TRADE_CTE}
SELECT commodity FROM commodity_lookup SEMI JOIN clean USING (commodity) WHERE commodity_label IS NULL ORDER BY 1
"""

UNMAPPED_VALUES_SQL = f"""
WITH {TRADE_CTE} SELECT DISTINCT commodity FROM clean ANTI JOIN commodity_lookup USING (commodity) ORDER BY 1 NULLS FIRST
"""

REPEATED_TRADE_ROWS_SQL = """
SELECT min(record_id) AS first_record_id, period, state, commodity, count(*) AS num_rows,
       count(DISTINCT record_id) AS num_ids, value * (count(*) - 1) AS surplus_value
FROM trade_records
GROUP BY period, state, commodity, value, quantity, animal_type, flow_type
HAVING count(*) > 1
"""

CODE_FLOW_MISMATCHES_SQL = r"""
SELECT split_part(commodity, ' - ', 1) AS code, flow_type,
       CASE len(string_split(code, '.')) WHEN 3 THEN 'Export' WHEN 4 THEN 'Import' END AS expected_flow,
       count(*) AS num_rows, coalesce(sum(value), 0)::BIGINT AS total_value
FROM trade_records
WHERE contains(commodity, ' - ') AND regexp_full_match(code, '\d+(\.\d+)*') AND flow_type <> expected_flow
GROUP BY code, flow_type
"""

FREQUENT_TRADE_LANES_SQL = """
SELECT state, commodity, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM trade_records
WHERE state IS NOT NULL AND commodity IS NOT NULL
GROUP BY state, commodity
QUALIFY approx_rows * 500 > total_rows
"""

PARTNER_NAME_VARIANTS_SQL = r"""
SELECT state,
       first(state) OVER (
           PARTITION BY lower(strip_accents(trim(regexp_replace(state, '[\s\pZ]+', ' ', 'g'))))
           ORDER BY count(*) DESC, state
       ) AS usual_spelling,
       count(*) AS num_rows, coalesce(sum(value), 0)::BIGINT AS total_value
FROM trade_records
GROUP BY state
QUALIFY state <> usual_spelling
"""

TRADE_ARRIVAL_DELAYS_SQL = """
SELECT month, len(delays) AS num_rows, delays[(num_rows * 50 + 99) // 100] AS days_to_50,
       delays[(num_rows * 90 + 99) // 100] AS days_to_90, delays[(num_rows * 99 + 99) // 100] AS days_to_99,
       delays[-1] AS days_to_last
FROM (
    SELECT month, list_sort(list((received_at::DATE - month)::INTEGER)) AS delays
    FROM (SELECT date_trunc('month', period)::DATE AS month, received_at FROM trade_records WHERE period IS NOT NULL)
    GROUP BY month
)
"""
