"""DuckDB reference SQL for the queries in ``time_series``."""

from herdline.plans.inputs_sql import TRADE_CTE

_PANEL_CTE = f"""{TRADE_CTE},
monthly AS (
    SELECT series_id, month, sum(value)::BIGINT AS total_value, sum(quantity)::BIGINT AS total_quantity
    FROM kept
    GROUP BY ALL
),
panel AS (
    SELECT series_id, t, month, coalesce(total_value, 0) AS total_value,
           coalesce(total_quantity, 0) AS total_quantity, monthly.total_value IS NOT NULL AS observed,
           count(monthly.total_value) OVER (PARTITION BY series_id) AS active_months
    FROM (
        SELECT *, (DATE '2019-10-01' + to_months(t))::DATE AS month
        FROM (SELECT series_id, unnest(range(60)) AS t FROM (SELECT DISTINCT series_id FROM monthly))
    )
    LEFT JOIN monthly USING (series_id, month)
)"""

SERIES_DENSE_PANEL_SQL = f"""
WITH {_PANEL_CTE}
SELECT series_id, month, total_value, total_quantity, observed,
       last_value(total_value / nullif(total_quantity, 0) IGNORE NULLS)
           OVER (PARTITION BY series_id ORDER BY month) AS last_unit_price
FROM panel
"""

SERIES_GAPS_SQL = f"""
WITH {_PANEL_CTE}
SELECT series_id, min(month) AS gap_start, max(month) AS gap_end, count(*)::INTEGER AS gap_months,
       CASE WHEN min(t) = 0 THEN 'leading' WHEN max(t) = 59 THEN 'trailing' ELSE 'inner' END AS kind
FROM (SELECT *, t - row_number() OVER (PARTITION BY series_id ORDER BY t) AS run FROM panel WHERE NOT observed)
GROUP BY series_id, run
"""

SERIES_GROWTH_SQL = f"""
WITH {_PANEL_CTE}
SELECT series_id, month, total_value,
       total_value / nullif(lag(total_value, 1) OVER months, 0) AS month_ratio,
       total_value / nullif(lag(total_value, 12) OVER months, 0) AS year_ratio,
       CASE WHEN t >= 11 THEN sum(total_value) OVER (months ROWS 11 PRECEDING) END::BIGINT AS value_12m
FROM panel
WINDOW months AS (PARTITION BY series_id ORDER BY t)
QUALIFY observed
"""

SERIES_SEASONAL_ADJUSTMENT_SQL = f"""
WITH {_PANEL_CTE},
trends AS (
    SELECT *, month(month) AS season,
           (sum(total_quantity) OVER (months ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
            + (lag(total_quantity, 6) OVER months + lead(total_quantity, 6) OVER months) / 2) / 12 AS trend
    FROM panel
    WHERE active_months >= 12
    WINDOW months AS (PARTITION BY series_id ORDER BY t)
),
indices AS (
    SELECT series_id, season, ratio / nullif(avg(ratio) OVER (PARTITION BY series_id), 0) AS seasonal_index
    FROM (SELECT series_id, season, avg(total_quantity / trend) AS ratio FROM trends WHERE trend > 0 GROUP BY ALL)
)
SELECT series_id, month, total_quantity, trend, seasonal_index,
       total_quantity / nullif(seasonal_index, 0) AS adjusted_quantity
FROM trends LEFT JOIN indices USING (series_id, season)
"""

SERIES_SMOOTHING_SQL = f"""
WITH RECURSIVE {_PANEL_CTE},
fits(series_id, alpha, t, squared_error, final_level) AS (
    SELECT series_id, unnest(range(1, 10)) / 10, t, 0e0, total_quantity::DOUBLE FROM panel WHERE t = 0
    UNION ALL
    SELECT fits.series_id, alpha, panel.t, squared_error + (total_quantity - final_level) ** 2,
           final_level + alpha * (total_quantity - final_level)
    FROM fits JOIN panel ON panel.series_id = fits.series_id AND panel.t = fits.t + 1
)
SELECT DISTINCT ON (series_id) series_id, alpha, squared_error, final_level
FROM fits
WHERE t = 59
QUALIFY squared_error <= min(squared_error) OVER (PARTITION BY series_id) * (1 + 1e-9)
ORDER BY series_id, alpha
"""

SERIES_TRENDS_SQL = f"""
WITH {_PANEL_CTE},
fits AS (
    SELECT series_id, active_months, regr_slope(total_quantity, t) AS slope,
           regr_intercept(total_quantity, t) AS intercept,
           CASE WHEN min(total_quantity) < max(total_quantity) THEN regr_r2(total_quantity, t) END AS r_squared
    FROM panel
    GROUP BY series_id, active_months
)
SELECT series_id, active_months::INTEGER AS active_months,
       if(abs(slope) <= 1e-9, 0, slope) AS slope, if(abs(intercept) <= 1e-9, 0, intercept) AS intercept,
       if(abs(r_squared) <= 1e-9, 0, r_squared) AS r_squared
FROM fits
"""

SERIES_LEVEL_SHIFTS_SQL = f"""
WITH {_PANEL_CTE},
splits AS (
    SELECT series_id, min(month) FILTER (t >= cut) AS shift_month,
           avg(total_quantity) FILTER (t < cut) AS mean_before, avg(total_quantity) FILTER (t >= cut) AS mean_after,
           cut * var_pop(total_quantity) FILTER (t < cut)
               + (60 - cut) * var_pop(total_quantity) FILTER (t >= cut) AS deviation
    FROM (SELECT *, unnest(range(6, 55)) AS cut FROM panel WHERE active_months >= 12)
    GROUP BY series_id, cut
)
SELECT DISTINCT ON (series_id) series_id, shift_month, mean_before, mean_after
FROM splits
QUALIFY deviation <= min(deviation) OVER (PARTITION BY series_id) * (1 + 1e-9)
ORDER BY series_id, shift_month
"""

SERIES_TRAINING_TABLE_SQL = f"""
WITH {TRADE_CTE},
seen AS (
    SELECT series_id, animal_type, flow_type, commodity_label, today::DATE AS start,
           date_diff('month', month, today::DATE) AS age, sum(quantity) AS final,
           sum(quantity) FILTER (period < today AND received_at < today) AS head,
           sum(value) FILTER (period < today AND received_at < today) AS dollars
    FROM kept JOIN generate_series(DATE '2020-10-01', DATE '2024-09-01', INTERVAL 1 MONTH) AS months(today)
         ON month <= today
    GROUP BY ALL
)
SELECT series_id, start AS month, coalesce(sum(head) FILTER (age = 2), 0)::BIGINT AS quantity_lag2,
       coalesce(sum(head) FILTER (age = 3), 0)::BIGINT AS quantity_lag3,
       coalesce(sum(head) FILTER (age = 12), 0)::BIGINT AS quantity_lag12,
       coalesce(sum(head) FILTER (age <= 12), 0)::BIGINT AS quantity_12m,
       (sum(quantity_12m) OVER (PARTITION BY animal_type, flow_type, commodity_label, start))::BIGINT
           AS market_quantity_12m,
       first(dollars / head ORDER BY age) FILTER (head > 0) AS last_unit_price,
       coalesce(sum(final) FILTER (age = 0), 0)::BIGINT AS target_quantity
FROM seen
GROUP BY series_id, animal_type, flow_type, commodity_label, start
HAVING count(head) > 0
"""
