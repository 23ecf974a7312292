"""DuckDB reference SQL for the exact queries in ``herds``. Some compare all pairs, so only suit small tables."""

from herdline.plans.boundaries_sql import COUNTY_NEIGHBOURS_SQL
from herdline.plans.census_records_sql import INVENTORY_CHANGE_SQL
from herdline.plans.inputs_sql import (
    COUNTY_CENTROIDS_CTE,
    HERDS_CTE,
    IS_OUTLYING,
    REGION_POINTS_CTE,
    centroids_cte,
    haversine_km,
)

_PORT_DISTANCE_KM = haversine_km("centroid_lat", "centroid_lon")

COUNTY_HERD_POINTS_SQL = f"WITH {HERDS_CTE} SELECT * FROM herds"

COUNTY_CATTLE_DENSITY_SQL = f"""
WITH {HERDS_CTE},
mapped AS (SELECT * REPLACE (6371 * radians(x) AS x, 6371 * sin(radians(y)) AS y) FROM county_vertices),
{centroids_cte("surfaces", "mapped")}
SELECT geoid, head, area AS area_km2, head / area AS head_per_km2 FROM herds JOIN surfaces ON id = geoid
"""

STATE_WEIGHTED_CENTROIDS_SQL = f"WITH {HERDS_CTE} SELECT * FROM state_centres"

STATE_PORT_DISTANCES_SQL = f"""
WITH {HERDS_CTE}
SELECT state_name, {haversine_km("weighted_lat", "weighted_lon")} AS centre_km,
       sum(head * {_PORT_DISTANCE_KM}) / sum(head) AS mean_km, min({_PORT_DISTANCE_KM}) AS nearest_km
FROM herds JOIN state_centres USING (state_name)
GROUP BY ALL
"""

PORT_DISTANCE_BANDS_SQL = f"""
WITH {HERDS_CTE}
SELECT *, sum(total_head) OVER (ORDER BY band_start_km) AS cumulative_head
FROM (
    SELECT (floor({_PORT_DISTANCE_KM} / 100) * 100)::INTEGER AS band_start_km, count(*) AS num_counties,
           sum(head) AS total_head
    FROM herds
    GROUP BY 1
)
"""

REGION_STATE_ROUTES_SQL = f"""
WITH {REGION_POINTS_CTE}, {HERDS_CTE}
SELECT id AS caruid, state_name, {haversine_km("lat", "lon")} AS region_port_km,
       {haversine_km("weighted_lat", "weighted_lon")} AS port_state_km, region_port_km + port_state_km AS route_km,
       {haversine_km("lat", "lon", "weighted_lat", "weighted_lon")} AS direct_km
FROM region_points, state_centres
"""

NEAREST_HERD_COUNTIES_SQL = f"""
WITH {HERDS_CTE}
SELECT geoid, (row_number() OVER (PARTITION BY geoid ORDER BY distance_km, neighbour_geoid))::INTEGER
           AS neighbour_rank,
       neighbour_geoid, distance_km
FROM (
    SELECT a.geoid, b.geoid AS neighbour_geoid,
           {haversine_km("a.centroid_lat", "a.centroid_lon", "b.centroid_lat", "b.centroid_lon")} AS distance_km
    FROM herds AS a JOIN herds AS b ON a.geoid <> b.geoid
)
QUALIFY neighbour_rank <= 5
"""

CATTLE_BELTS_SQL = f"""
WITH RECURSIVE {HERDS_CTE},
rich AS (SELECT geoid, head FROM herds WHERE head >= 30000),
sides AS (
    SELECT id, least([x, y], [x2, y2]) || greatest([x, y], [x2, y2]) AS edge
    FROM county_centroids_edges JOIN rich ON id = geoid
    WHERE x <> x2 OR y <> y2
),
links AS (SELECT DISTINCT a.id AS here, b.id AS there FROM sides AS a JOIN sides AS b USING (edge)),
reached(geoid, member) AS (
    SELECT geoid, geoid FROM rich
    UNION
    SELECT geoid, there FROM reached JOIN links ON here = member
)
SELECT reached.geoid, min(member) AS belt_id, count(*) AS belt_counties, sum(head) AS belt_head
FROM reached JOIN rich ON rich.geoid = member
GROUP BY reached.geoid
"""

STATE_CENTRE_SHIFTS_SQL = f"""
WITH {COUNTY_CENTROIDS_CTE},
centres AS (
    SELECT geoid[:2] AS state_code, count(*) AS num_counties,
           weighted_avg(y, head_2017) AS lat1, weighted_avg(x, head_2017) AS lon1,
           weighted_avg(y, head_2022) AS lat2, weighted_avg(x, head_2022) AS lon2
    FROM ({INVENTORY_CHANGE_SQL}) JOIN county_boundaries USING (geoid) JOIN county_centroids ON id = geoid
    WHERE head_2017 > 0 AND head_2022 > 0 AND (statefp {IS_OUTLYING}) IS NOT TRUE
    GROUP BY state_code
)
SELECT state_code, num_counties, {haversine_km("lat1", "lon1", "lat2", "lon2")} AS shift_km,
       CASE WHEN shift_km >= 0.001 THEN (360 + degrees(atan2(
           sin(radians(lon2 - lon1)),
           cos(radians(lat1)) * tan(radians(lat2)) - sin(radians(lat1)) * cos(radians(lon2 - lon1))
       ))) % 360 END AS bearing
FROM centres
"""

CATTLE_HOT_SPOTS_SQL = f"""
WITH densities AS MATERIALIZED ({COUNTY_CATTLE_DENSITY_SQL}),
borders AS MATERIALIZED ({COUNTY_NEIGHBOURS_SQL}),
neighbourhoods AS (
    SELECT centre, count(*) AS size, avg(head_per_km2) AS local_mean
    FROM (
        SELECT geoid AS centre, geoid FROM densities
        UNION ALL SELECT geoid_a, geoid_b FROM borders
        UNION ALL SELECT geoid_b, geoid_a FROM borders
    )
    JOIN densities USING (geoid)
    GROUP BY centre
)
SELECT geoid, head_per_km2, size - 1 AS num_neighbours,
       (local_mean - mean) / nullif(sqrt(variance / size * (shapes - size) / nullif(shapes - 1, 0)), 0) AS z_score,
       CASE WHEN z_score >= 1.96 THEN 'hot' WHEN z_score <= -1.96 THEN 'cold' END AS kind
FROM densities JOIN neighbourhoods ON centre = geoid,
     (SELECT count(*) AS shapes, avg(head_per_km2) AS mean, var_pop(head_per_km2) AS variance FROM densities)
"""
