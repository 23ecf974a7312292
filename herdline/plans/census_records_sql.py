"""DuckDB reference SQL for the queries in ``census_records``."""

from herdline.plans.inputs_sql import (
    COUNTY_CENTROIDS_CTE,
    COUNTY_KEY,
    IS_CATTLE_COUNT,
    IS_COUNTY_TOTAL,
    IS_OUTLYING,
    STATE_CODE,
    number,
)

_FIGURE_KEY = "source_desc, agg_level_desc, year, commodity_desc, short_desc, domain_desc, domaincat_desc, area_code"

CENSUS_CURRENT_UPSERT_SQL = f"""
SELECT {_FIGURE_KEY}, row_id, {STATE_CODE} || district_code AS district, {number("value")} AS figure,
       coalesce(trim(value, ' ') = '(D)', false) AS withheld, count(*) OVER versions AS num_versions
FROM (
    SELECT DISTINCT *, CASE agg_level_desc
        WHEN 'COUNTY' THEN {COUNTY_KEY} WHEN 'DISTRICT' THEN {STATE_CODE} || district_code END AS area_code
    FROM census_records
)
WHERE list_count([{_FIGURE_KEY}]) = 8
WINDOW versions AS (PARTITION BY {_FIGURE_KEY})
QUALIFY row_number() OVER (versions ORDER BY load_time DESC, row_id DESC) = 1
"""

COUNTY_JOIN_AUDIT_SQL = f"""
WITH figures AS (
    SELECT {COUNTY_KEY} AS geoid, count(*) AS found, count({number("value")}) AS numbers
    FROM census_records
    WHERE {IS_COUNTY_TOTAL} AND geoid IS NOT NULL
    GROUP BY geoid
)
SELECT geoid, coalesce(found, 0) AS num_figures, coalesce(numbers, 0) AS num_numeric,
       CASE WHEN county_boundaries.geoid IS NULL THEN 'no_boundary'
            WHEN statefp {IS_OUTLYING} THEN 'outlying'
            WHEN found IS NULL THEN 'no_figure'
            WHEN numbers = 0 THEN 'not_numeric'
            WHEN numbers > 1 THEN 'multiplied'
            ELSE 'matched' END AS status
FROM figures FULL JOIN county_boundaries USING (geoid)
"""

INVENTORY_CHANGE_SQL = f"""
SELECT geoid, max(head) FILTER (year = '2017') AS head_2017, max(head) FILTER (year = '2022') AS head_2022,
       head_2022 - head_2017 AS head_change, CASE WHEN head_2017 > 0 THEN head_2022 / head_2017 END AS head_ratio
FROM (
    SELECT {COUNTY_KEY} AS geoid, year, {number("value")} AS head
    FROM census_records
    WHERE {IS_CATTLE_COUNT} AND agg_level_desc = 'COUNTY' AND domain_desc = 'TOTAL'
      AND year IN ('2017', '2022') AND state_ansi <> '' AND county_ansi <> ''
    QUALIFY row_number() OVER (PARTITION BY geoid, year ORDER BY load_time DESC, row_id DESC) = 1
)
GROUP BY geoid
"""

_CATTLE_CTE = f"""
cattle AS (SELECT * FROM ({CENSUS_CURRENT_UPSERT_SQL}) WHERE {IS_CATTLE_COUNT} AND year = '2022'),
county AS (SELECT * FROM cattle WHERE agg_level_desc = 'COUNTY'),
district_rests AS (
    SELECT district, domain_desc, domaincat_desc, greatest(whole.figure - coalesce(sum(county.figure), 0), 0) AS rest
    FROM cattle AS whole LEFT JOIN county USING (district, domain_desc, domaincat_desc)
    WHERE whole.agg_level_desc = 'DISTRICT' AND whole.figure IS NOT NULL
    GROUP BY district, domain_desc, domaincat_desc, whole.figure
)"""

DISTRICT_RECONCILIATION_SQL = f"""
WITH {_CATTLE_CTE}
SELECT district, domain_desc, domaincat_desc, whole.figure AS district_head,
       coalesce(sum(county.figure), 0) AS county_head, count(*) FILTER (county.withheld) AS num_withheld,
       district_head - county_head AS remainder,
       CASE WHEN remainder < -0.5 THEN 'excess' WHEN remainder <= 0.5 THEN 'balanced'
            WHEN num_withheld > 0 THEN 'withheld' ELSE 'shortfall' END AS status
FROM cattle AS whole LEFT JOIN county USING (district, domain_desc, domaincat_desc)
WHERE whole.agg_level_desc = 'DISTRICT' AND whole.figure IS NOT NULL
GROUP BY district, domain_desc, domaincat_desc, whole.figure
"""

WITHHELD_INVENTORY_ESTIMATES_SQL = f"""
WITH {_CATTLE_CTE}, {COUNTY_CENTROIDS_CTE}
SELECT area_code AS geoid, district, rest * area / sum(area) OVER (PARTITION BY district) AS estimated_head
FROM county
JOIN county_centroids ON id = area_code
LEFT JOIN district_rests USING (district, domain_desc, domaincat_desc)
WHERE withheld AND domain_desc = 'TOTAL' AND domaincat_desc = 'ALL'
"""

WITHHELD_CLASS_FITTING_SQL = f"""
WITH RECURSIVE {_CATTLE_CTE},
classes AS (SELECT * FROM county WHERE domain_desc = 'HERD SIZE'),
county_rests AS (
    SELECT area_code, greatest(county.figure - coalesce(sum(classes.figure), 0), 0) AS rest
    FROM county LEFT JOIN classes USING (area_code)
    WHERE county.domain_desc = 'TOTAL' AND county.domaincat_desc = 'ALL' AND county.figure IS NOT NULL
    GROUP BY area_code, county.figure
),
fitted(sweep, geoid, size_class, district, class_rest, county_rest, head) AS (
    SELECT 0, area_code, domaincat_desc, district, district_rests.rest, county_rests.rest, 1e0
    FROM classes
    LEFT JOIN district_rests USING (district, domain_desc, domaincat_desc)
    LEFT JOIN county_rests USING (area_code)
    WHERE withheld
    UNION ALL
    SELECT * REPLACE (
        sweep + 1 AS sweep,
        coalesce(head * county_rest / nullif(sum(head) OVER (PARTITION BY geoid), 0), head) AS head
    )
    FROM (
        SELECT * REPLACE (
            coalesce(head * class_rest / nullif(sum(head) OVER (PARTITION BY district, size_class), 0), head) AS head
        )
        FROM fitted
        WHERE sweep < 20
    )
)
SELECT geoid, size_class, head AS estimated_head FROM fitted WHERE sweep = 20
"""
