"""DuckDB reference SQL for the queries in ``boundaries``."""

from herdline.plans.inputs_sql import (
    COUNTY_CENTROIDS_CTE,
    ELLIPSOID_CTE,
    IS_OUTLYING,
    PROVINCE_CTE,
    REGION_POINTS_CTE,
    USABLE_FEATURES_CTE,
    centroids_cte,
    point_in_polygon_cte,
    haversine_km,
    national_to_degrees_cte,
    geometry_summary_columns,
    vertices_cte,
)

REGION_CENTROIDS_JOB_SQL = f"""
WITH {REGION_POINTS_CTE}
SELECT caruid, carename, lat AS centroid_lat, lon AS centroid_lon FROM province LEFT JOIN region_points ON id = caruid
"""

FILTER_REGION_SQL = "SELECT caruid, carename FROM region_boundaries WHERE pruid = '48'"

REPROJECT_BOUNDARIES_SQL = (
    f"WITH {PROVINCE_CTE} SELECT id AS caruid, * EXCLUDE (id) FROM province_vertices"
)

POINTS_TO_LATLON_SQL = f"""
WITH {PROVINCE_CTE} SELECT id AS caruid, polygon_no, ring_no, vertex_no, lon, lat FROM province_degrees
"""

POLYGON_CENTROIDS_SQL = f"""
WITH {ELLIPSOID_CTE},
{vertices_cte("region_vertices", "region_boundaries", "caruid")},
{centroids_cte("planar", "region_vertices")},
{national_to_degrees_cte("located", "planar")}
SELECT caruid, pruid, coalesce(area, 0) AS area_m2, x AS centroid_x, y AS centroid_y,
       lat AS centroid_lat, lon AS centroid_lon
FROM region_boundaries LEFT JOIN located ON id = caruid
"""

CSV_SINK_SQL = "SELECT caruid, pruid, carename FROM region_boundaries"

BOUNDARY_QUALITY_AUDIT_SQL = f"""
WITH shapes AS (
    SELECT 'region' AS layer, caruid AS code, geometry, layer || code AS id FROM region_boundaries
    UNION ALL
    SELECT 'county' AS layer, geoid AS code, geometry, layer || code AS id FROM county_boundaries
),
{vertices_cte("shape_vertices", "shapes", "id")},
{centroids_cte("centres", "shape_vertices")},
pairs AS (SELECT * FROM centres_edges JOIN (SELECT id AS point, x AS px, y AS py FROM centres) ON point = id),
{point_in_polygon_cte("contained", "pairs")}
SELECT layer, code,
       CASE WHEN geometry IS NULL THEN 'null'
            WHEN id NOT IN (SELECT id FROM shape_vertices) THEN 'empty'
            WHEN id NOT IN (SELECT id FROM centres) THEN 'zero_area'
            WHEN id NOT IN (SELECT id FROM contained) THEN 'centroid_outside'
            ELSE 'ok' END AS status,
       coalesce(len(geometry), 0)::INTEGER AS num_polygons,
       coalesce(list_sum([len(polygon[2:]) FOR polygon IN geometry]), 0)::INTEGER AS num_holes,
       coalesce(len(flatten(flatten(geometry))), 0)::INTEGER AS num_vertices,
       (SELECT count(*) FROM centres_edges WHERE id = shapes.id AND x = x2 AND y = y2)::INTEGER AS repeated_vertices
FROM shapes
"""

PROJECT_COLUMNS_SQL = (
    f"SELECT geoid, statefp, {geometry_summary_columns()} FROM county_boundaries"
)

EXCLUDE_CODES_SQL = f"""
SELECT geoid, statefp, county_name FROM county_boundaries WHERE (statefp {IS_OUTLYING}) IS NOT TRUE
"""

COUNTY_NEIGHBOURS_SQL = f"""
WITH {COUNTY_CENTROIDS_CTE},
sides AS (
    SELECT id, x, y, x2, y2 FROM county_centroids_edges WHERE (x, y) < (x2, y2)
    UNION
    SELECT id, x2, y2, x, y FROM county_centroids_edges WHERE (x, y) > (x2, y2)
)
SELECT a.id AS geoid_a, b.id AS geoid_b, count(*) AS shared_edges,
       sum({haversine_km("y", "x", "y2", "x2")}) AS border_km
FROM sides AS a JOIN sides AS b USING (x, y, x2, y2)
WHERE a.id < b.id
GROUP BY ALL
"""

_FEATURE_CENTROIDS_CTE = f"""{USABLE_FEATURES_CTE},
{vertices_cte("feature_vertices", "features", "feature_id")},
{centroids_cte("feature_centroids", "feature_vertices")}"""

FEATURE_LOCATION_CHECK_SQL = f"""
WITH {_FEATURE_CENTROIDS_CTE}, {COUNTY_CENTROIDS_CTE},
pairs AS (
    SELECT *
    FROM county_centroids_edges
    JOIN (SELECT id AS point, x AS px, y AS py FROM feature_centroids) ON py BETWEEN least(y, y2) AND greatest(y, y2)
),
{point_in_polygon_cte("contained", "pairs")}
SELECT feature_id, geoid AS claimed_geoid, min(contained.id) AS found_geoid,
       coalesce(found_geoid = claimed_geoid, false) AS agrees
FROM features LEFT JOIN contained ON point = feature_id
WHERE feature_id IN (SELECT id FROM feature_centroids)
GROUP BY feature_id, geoid
"""

BOUNDARY_REVISION_MERGE_SQL = f"""
WITH {USABLE_FEATURES_CTE},
winners AS (
    SELECT * FROM features
    QUALIFY row_number() OVER (PARTITION BY geoid ORDER BY issued_at DESC, feature_id DESC) = 1
),
merged AS (
    SELECT geoid, coalesce(winners.statefp, stored.statefp) AS statefp,
           CASE WHEN feature_id IS NULL THEN 'unchanged' WHEN stored.geoid IS NULL THEN 'inserted'
                ELSE 'updated' END AS action,
           feature_id, coalesce(winners.geometry, stored.geometry) AS geometry
    FROM county_boundaries AS stored FULL JOIN winners USING (geoid)
),
{vertices_cte("merged_vertices", "merged", "geoid")},
{centroids_cte("centres", "merged_vertices")}
SELECT geoid, statefp, action, feature_id, coalesce(len(flatten(flatten(geometry))), 0)::INTEGER AS num_vertices,
       y AS centroid_lat, x AS centroid_lon
FROM merged LEFT JOIN centres ON id = geoid
"""

BOUNDARY_EXPORT_JOB_SQL = f"""
WITH {ELLIPSOID_CTE},
shapes AS (
    SELECT 'region' AS layer, caruid AS code, carename AS name, geometry, layer || code AS id FROM region_boundaries
    UNION ALL SELECT 'county', geoid, county_name, geometry, 'county' || geoid FROM county_boundaries
),
{vertices_cte("stored_points", "shapes", "id")},
{centroids_cte("with_area", "stored_points")},
{national_to_degrees_cte("converted", "stored_points")},
written AS (
    SELECT id, polygon_no, ring_no, vertex_no, if(id LIKE 'region%', lon, x) AS x, if(id LIKE 'region%', lat, y) AS y
    FROM converted SEMI JOIN with_area USING (id)
),
{centroids_cte("measured", "written")}
SELECT layer, code, name, count(written.x)::INTEGER AS num_vertices, min(written.x) AS min_lon,
       min(written.y) AS min_lat, max(written.x) AS max_lon, max(written.y) AS max_lat,
       coalesce(any_value(area), 0) AS signed_area
FROM shapes LEFT JOIN written USING (id) LEFT JOIN measured USING (id)
GROUP BY layer, code, name
"""
