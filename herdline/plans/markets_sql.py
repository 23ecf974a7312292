"""DuckDB reference SQL for the exact (non-approximate) queries in ``markets``."""

from herdline.plans.inputs_sql import HERDS_CTE, TRADE_CTE, haversine_km

TRADE_BALANCE_SQL = f"""
WITH {TRADE_CTE}
SELECT state, animal_type, month,
       sum(if(flow_type = 'Export', value, 0))::BIGINT AS export_value,
       sum(if(flow_type = 'Import', value, 0))::BIGINT AS import_value,
       export_value - import_value AS net_value,
       sum(if(flow_type = 'Export', quantity, 0))::BIGINT AS export_quantity,
       sum(if(flow_type = 'Import', quantity, 0))::BIGINT AS import_quantity,
       export_quantity - import_quantity AS net_quantity
FROM kept
WHERE flow_type IN ('Export', 'Import')
GROUP BY state, animal_type, month
"""

PARTNER_SHARES_SQL = f"""
WITH {TRADE_CTE},
shares AS (
    SELECT trade_year, animal_type, flow_type, state, sum(value)::BIGINT AS total_value,
           sum(value) / nullif(sum(sum(value)) OVER (PARTITION BY trade_year, animal_type, flow_type), 0) AS share
    FROM kept
    GROUP BY trade_year, animal_type, flow_type, state
)
SELECT *, (rank() OVER (market ORDER BY total_value DESC))::INTEGER AS partner_rank,
       sum(share * share) OVER market AS concentration
FROM shares
WINDOW market AS (PARTITION BY trade_year, animal_type, flow_type)
"""

COMMODITY_CODE_ROLLUP_SQL = rf"""
WITH {TRADE_CTE},
coded AS (
    SELECT *, CASE WHEN regexp_matches(commodity, '^\d+\.\d+\.\d+(\.\d+)? - ')
                   THEN string_split(split_part(commodity, ' - ', 1), '.') END AS parts
    FROM clean
)
SELECT flow_type, level, coalesce(code, 'unknown') AS code, sum(value)::BIGINT AS total_value,
       sum(quantity)::BIGINT AS total_quantity, count(*) AS num_rows
FROM (
    SELECT *, unnest(['all', 'heading', 'subheading', 'full']) AS level,
           unnest(['all', parts[1], parts[1] || '.' || parts[2], array_to_string(parts, '.')]) AS code
    FROM coded
)
GROUP BY ALL
"""

SERIES_REVISIONS_SQL = f"""
WITH {TRADE_CTE}
SELECT month, animal_type, flow_type,
       sum(if(received_at < month + INTERVAL 3 MONTH, value, 0))::BIGINT AS first_value,
       sum(value)::BIGINT AS final_value, count(*) FILTER (received_at >= month + INTERVAL 3 MONTH) AS late_rows,
       final_value / nullif(first_value, 0) AS revision_ratio
FROM kept
GROUP BY month, animal_type, flow_type
"""

UNIT_PRICE_OUTLIERS_SQL = f"""
WITH {TRADE_CTE}
SELECT DISTINCT record_id, commodity_label, trade_year, value / quantity AS unit_price,
       median(value / quantity) OVER (PARTITION BY commodity_label, trade_year) AS median_price
FROM kept
WHERE value > 0 AND quantity > 0
QUALIFY unit_price > 4 * median_price OR unit_price < median_price / 4
"""

TRADE_PRICE_INDEX_SQL = f"""
WITH {TRADE_CTE},
items AS (
    SELECT animal_type, flow_type, state, commodity_label, month, sum(quantity) AS head,
           sum(value) / sum(quantity) AS price
    FROM kept
    GROUP BY ALL
    HAVING sum(value) > 0 AND sum(quantity) > 0
),
links AS (
    SELECT animal_type, flow_type, this.month, count(*) AS matched_items,
           sqrt(sum(this.price * past.head) / sum(past.price * past.head)
                * sum(this.price * this.head) / sum(past.price * this.head)) AS link
    FROM items AS this JOIN items AS past USING (animal_type, flow_type, state, commodity_label)
    WHERE this.month = past.month + INTERVAL 1 MONTH
    GROUP BY ALL
),
months AS (
    SELECT *, unnest(generate_series(DATE '2019-10-01', DATE '2024-09-01', INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT DISTINCT animal_type, flow_type FROM kept)
)
SELECT animal_type, flow_type, month, coalesce(matched_items, 0) AS matched_items, coalesce(link, 1) AS link,
       100 * product(coalesce(link, 1)) OVER (PARTITION BY animal_type, flow_type ORDER BY month) AS price_index
FROM months LEFT JOIN links USING (animal_type, flow_type, month)
"""

TRADE_GROWTH_SOURCES_SQL = f"""
WITH {TRADE_CTE},
years AS (
    SELECT trade_year, animal_type, flow_type, series_id, sum(value) AS worth, sum(quantity) AS head,
           sum(value) / nullif(sum(quantity), 0) AS price
    FROM kept
    GROUP BY ALL
)
SELECT trade_year, animal_type, flow_type,
       (coalesce(sum(this.worth), 0) - coalesce(sum(past.worth), 0))::BIGINT AS value_change,
       coalesce(sum(this.worth) FILTER (past.worth IS NULL), 0)::BIGINT AS from_entries,
       coalesce(-sum(past.worth) FILTER (this.worth IS NULL), 0)::BIGINT AS from_exits,
       coalesce(sum((this.head - past.head) * (this.price + past.price) / 2), 0) AS from_volume,
       coalesce(sum((this.price - past.price) * (this.head + past.head) / 2), 0) AS from_price,
       coalesce(sum(this.worth - past.worth) FILTER (this.head = 0 OR past.head = 0), 0)::BIGINT AS unexplained
FROM years AS this
FULL JOIN (SELECT * REPLACE (trade_year + 1 AS trade_year) FROM years) AS past
    USING (trade_year, animal_type, flow_type, series_id)
WHERE trade_year BETWEEN 2021 AND 2024
GROUP BY ALL
"""

TRADE_DISTANCE_PANEL_SQL = f"""
WITH {TRADE_CTE}, {HERDS_CTE}
SELECT state_name, flow_type, month, sum(value)::BIGINT AS total_value, sum(quantity)::BIGINT AS total_quantity,
       total_head, {haversine_km("weighted_lat", "weighted_lon")} AS distance_km,
       total_quantity * distance_km AS head_km
FROM kept JOIN state_centres ON upper(state) = state_name
WHERE animal_type = 'Bovine'
GROUP BY state_name, flow_type, month, total_head, weighted_lat, weighted_lon
"""

# Fit in two stages (Frisch-Waugh-Lovell): partial out herd size, then regress trade on the distance residuals.
GRAVITY_MODEL_SQL = f"""
WITH logs AS (
    SELECT flow_type, state_name, ln(total_quantity) AS trade, ln(total_head) AS herd, ln(distance_km) AS far
    FROM ({TRADE_DISTANCE_PANEL_SQL})
    WHERE total_quantity > 0 AND distance_km > 0
),
slopes AS (
    SELECT flow_type,
           CASE WHEN var_pop(far_rest) > 1e-10 * var_pop(far) AND count(DISTINCT herd) > 1
                THEN regr_slope(trade, far_rest) END AS by_far,
           regr_slope(trade, herd) - by_far * regr_slope(far, herd) AS by_herd
    FROM (SELECT *, far - herd * regr_slope(far, herd) OVER (PARTITION BY flow_type) AS far_rest FROM logs)
    GROUP BY flow_type
)
SELECT flow_type, count(*) AS num_observations, count(DISTINCT state_name) AS num_states,
       avg(trade - by_herd * herd - by_far * far) AS intercept, by_herd AS herd_elasticity,
       by_far AS distance_elasticity,
       1 - var_pop(trade - by_herd * herd - by_far * far) / nullif(var_pop(trade), 0) AS r_squared
FROM logs JOIN slopes USING (flow_type)
GROUP BY flow_type, by_herd, by_far
"""

COUNTY_TRADE_ALLOCATION_SQL = f"""
WITH {TRADE_CTE}, {HERDS_CTE}
SELECT geoid, flow_type, (year(period) + if(month(period) >= 10, 1, 0))::INTEGER AS trade_year, state_name,
       sum(value) * share AS allocated_value, sum(quantity) * share AS allocated_quantity,
       allocated_quantity * {haversine_km("centroid_lat", "centroid_lon")} AS head_km
FROM kept JOIN (SELECT *, head / sum(head) OVER (PARTITION BY state_name) AS share FROM herds)
     ON upper(state) = state_name
WHERE animal_type = 'Bovine'
GROUP BY 1, 2, 3, 4, share, centroid_lat, centroid_lon
"""
