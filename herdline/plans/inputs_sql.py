"""DuckDB SQL fragments for the derived tables shared across queries.

Constants ending in ``_CTE`` are common table expressions for use in a ``WITH`` clause. The study parameters are
deliberately hard-coded to keep the reference SQL independent of the code it validates.
"""

IN_WINDOW = "period BETWEEN DATE '2019-10-01' AND DATE '2024-09-30'"
IS_OUTLYING = "IN ('02', '15', '60', '66', '69', '72', '78')"
IS_CATTLE_COUNT = "source_desc = 'CENSUS' AND commodity_desc = 'CATTLE' AND short_desc = 'CATTLE, INCL CALVES - INVENTORY'"
IS_COUNTY_TOTAL = f"{IS_CATTLE_COUNT} AND year = '2022' AND agg_level_desc = 'COUNTY' AND domain_desc = 'TOTAL'"
STATE_CODE = "repeat('0', 2 - length(state_ansi)) || state_ansi"
COUNTY_KEY = f"{STATE_CODE} || repeat('0', 3 - length(county_ansi)) || county_ansi"
DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def number(expr: str) -> str:
    """Return SQL that parses a formatted number as a double, or null if it is invalid."""
    cleaned = f"trim(replace({expr}, ',', ''), ' ')"
    parsed = f"TRY_CAST({cleaned} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({cleaned}, {DECIMAL_PATTERN}) AND isfinite({parsed}) THEN {parsed} END"


def parse_bigint(expr: str) -> str:
    """Return SQL that parses an optionally signed integer as a bigint, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def parse_iso_date(expr: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd`` string as a date, or null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') THEN TRY_CAST({expr} AS DATE) END"


def haversine_km(
    lat1: str, lon1: str, lat2: str = "49.001291", lon2: str = "-111.960102"
) -> str:
    """Return SQL for the haversine distance in km between two points; the second defaults to the port of entry."""
    return f"""2 * 6371 * asin(sqrt(
        pow(sin(radians(({lat2}) - ({lat1})) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2)
    ))"""


def geometry_summary_columns() -> str:
    """Return select expressions for the polygon, ring and vertex counts and bounding box of ``geometry``."""
    xs, ys = (f"[v.{axis} FOR v IN flatten(flatten(geometry))]" for axis in "xy")
    return f"""
    coalesce(len(geometry), 0)::INTEGER AS num_polygons,
    coalesce(len(flatten(geometry)), 0)::INTEGER AS num_rings,
    coalesce(len(flatten(flatten(geometry))), 0)::INTEGER AS num_vertices,
    list_min({xs}) AS min_lon, list_min({ys}) AS min_lat, list_max({xs}) AS max_lon, list_max({ys}) AS max_lat"""


def vertices_cte(name: str, table: str, key_col: str) -> str:
    """Build CTE ``name`` with one row per vertex, keyed by ``id`` and the polygon, ring and vertex indexes."""
    return f"""
{name} AS (
    SELECT id, polygon_no, ring_no, (generate_subscripts(ring, 1) - 1)::INTEGER AS vertex_no,
           unnest(ring, recursive := true)
    FROM (
        SELECT id, polygon_no, (generate_subscripts(polygon, 1) - 1)::INTEGER AS ring_no, unnest(polygon) AS ring
        FROM (
            SELECT {key_col} AS id, (generate_subscripts(geometry, 1) - 1)::INTEGER AS polygon_no,
                   unnest(geometry) AS polygon
            FROM {table}
        )
    )
)"""


def edges_cte(name: str, vertex_table: str) -> str:
    """Build CTE ``name`` with one row per edge from (x, y) to (x2, y2), plus its ring's first vertex (x0, y0)."""
    return f"""
{name} AS (
    SELECT *, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2, first(x) OVER ring AS x0, first(y) OVER ring AS y0
    FROM {vertex_table}
    WINDOW ring AS (PARTITION BY id, polygon_no, ring_no ORDER BY vertex_no)
    QUALIFY x2 IS NOT NULL
)"""


def centroids_cte(name: str, vertex_table: str) -> str:
    """Build CTEs ``<name>_edges`` and ``name``: the ``area`` and centroid (x, y) of each ``id`` with positive area."""
    return f"""{edges_cte(f"{name}_edges", vertex_table)},
{name} AS (
    SELECT id, sum(weight) AS area,
           sum(weight * (x0 + x + x2) / 3) / sum(weight) AS x, sum(weight * (y0 + y + y2) / 3) / sum(weight) AS y
    FROM (
        SELECT *, triangle * sign(sum(triangle) OVER (PARTITION BY id, polygon_no, ring_no))
                  * CASE ring_no WHEN 0 THEN 1 ELSE -1 END AS weight
        FROM (SELECT *, ((x - x0) * (y2 - y0) - (x2 - x0) * (y - y0)) / 2 AS triangle FROM {name}_edges)
    )
    GROUP BY id
    HAVING sum(weight) > 0
)"""


def point_in_polygon_cte(name: str, pairs_table: str) -> str:
    """Build CTE ``name`` matching each ``point`` to the ``id`` of any containing geometry, from edge-(px, py) pairs."""
    return f"""
{name} AS (
    SELECT DISTINCT point, id
    FROM (
        SELECT point, id, polygon_no, ring_no,
               count(*) FILTER ((y > py) <> (y2 > py) AND px < x + (py - y) * (x2 - x) / (y2 - y)) % 2 = 1 AS within,
               bool_or((x2 - x) * (py - y) = (y2 - y) * (px - x)
                       AND (px - x) * (px - x2) <= 0 AND (py - y) * (py - y2) <= 0) AS on_edge
        FROM {pairs_table}
        GROUP BY ALL
    )
    GROUP BY point, id, polygon_no
    HAVING bool_and(on_edge OR within = (ring_no = 0))
)"""


def _clean_trade_cte(table: str) -> str:
    return f"""
clean AS (
    SELECT * REPLACE (coalesce(quantity, 0) AS quantity)
    FROM {table}
    WHERE {IN_WINDOW} AND state IS NOT NULL AND animal_type IS NOT NULL AND flow_type IS NOT NULL
      AND value >= 0 AND coalesce(quantity, 0) >= 0
)"""


_LABELLED_CTE = """
kept AS (
    SELECT clean.*, commodity_label,
           concat_ws('_', state, animal_type, flow_type, commodity_label) AS series_id,
           date_trunc('month', period)::DATE AS month,
           (year(period) + (month(period) >= 10)::INTEGER)::INTEGER AS trade_year
    FROM clean JOIN commodity_lookup USING (commodity)
    WHERE commodity_label IS NOT NULL
),
series AS (
    SELECT strftime(period, '%Y-%m') AS year_month, period, state, animal_type, flow_type, commodity_label,
           sum(value)::BIGINT AS total_value, sum(quantity)::BIGINT AS total_quantity,
           count(*) AS num_transactions,
           CASE WHEN sum(quantity) > 0 THEN sum(value) / sum(quantity) ELSE 0 END AS avg_unit_price, series_id
    FROM kept
    GROUP BY ALL
)"""

# Defines `clean`, `kept` (cleaned and labelled rows) and `series` from the trade records table.
TRADE_CTE = f"{_clean_trade_cte('trade_records')}, {_LABELLED_CTE}"

# Defines `report_headers` and `report_lines` (unquoted CSV fields) and `report_rows` (typed columns).
REPORTS_CTE = rf"""
all_lines AS (
    SELECT report_id, generate_subscripts(lines, 1) AS line_no,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(unnest(lines) || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (
        SELECT report_id,
               [line FOR line IN regexp_split_to_array(content, '\r?\n|\r$')[2:] IF trim(line, ' ') <> ''] AS lines
        FROM trade_reports
    )
),
report_headers AS (SELECT report_id, fields AS names FROM all_lines WHERE line_no = 1),
report_lines AS (SELECT * FROM all_lines JOIN report_headers USING (report_id) WHERE line_no > 1),
report_rows AS (
    SELECT report_id, file_name, animal_type, flow_type, received_at,
           {parse_iso_date("fields[list_position(names, 'Period')]")} AS period,
           nullif(fields[list_position(names, 'Commodity')], '') AS commodity,
           nullif(fields[list_position(names, 'State')], '') AS state,
           {parse_bigint("fields[list_position(names, 'Value ($)')]")} AS value,
           {parse_bigint("fields[list_position(names, 'Quantity')]")} AS quantity
    FROM report_lines JOIN trade_reports USING (report_id)
)"""

# Defines `clean`, `kept` and `series` from the report files.
REPORTED_TRADE_CTE = (
    f"{REPORTS_CTE}, {_clean_trade_cte('report_rows')}, {_LABELLED_CTE}"
)

# Defines `responses` (with a status column), their exploded `records`, and the `county_totals` subset.
RESPONSES_CTE = f"""
responses AS (
    SELECT *, CASE
        WHEN http_status >= 400 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_array_length(document, '$.data') > 0 THEN 'ok'
        ELSE 'no_data' END AS status
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM census_responses)
),
records AS (
    SELECT response_id, fetched_at,
           item ->> 'source_desc' AS source_desc, item ->> 'agg_level_desc' AS agg_level_desc,
           item ->> 'year' AS year, item ->> 'commodity_desc' AS commodity_desc,
           item ->> 'short_desc' AS short_desc, item ->> 'domain_desc' AS domain_desc,
           item ->> 'domaincat_desc' AS domaincat_desc, item ->> 'state_name' AS state_name,
           item ->> 'state_ansi' AS state_ansi, item ->> 'district_code' AS district_code,
           item ->> 'county_ansi' AS county_ansi, item ->> 'Value' AS value
    FROM (SELECT *, unnest(json_extract(document, '$.data[*]')) AS item FROM responses WHERE status = 'ok')
),
county_totals AS (
    SELECT response_id, fetched_at, state_name, state_ansi, county_ansi, value AS printed,
           {number("records.value")} AS value, {COUNTY_KEY} AS geoid
    FROM records
    WHERE {IS_COUNTY_TOTAL}
)"""

# Defines `features`: deduplicated valid features, with geometry converted to the boundary tables' schema.
USABLE_FEATURES_CTE = """
features AS (
    SELECT feature_id, issued_at, document ->> '$.properties.GEOID' AS geoid,
           document ->> '$.properties.STATEFP' AS statefp,
           [[[{'x': xy[1], 'y': xy[2]} FOR xy IN ring] FOR ring IN polygon] FOR polygon IN polygons] AS geometry
    FROM (
        SELECT *, CASE document ->> '$.geometry.type'
            WHEN 'Polygon' THEN [TRY_CAST(json_extract(document, '$.geometry.coordinates') AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN TRY_CAST(json_extract(document, '$.geometry.coordinates') AS DOUBLE[][][][])
            END AS polygons
        FROM (SELECT DISTINCT *, CASE WHEN json_valid(feature) THEN feature END AS document FROM county_features)
    )
    WHERE geoid IS NOT NULL AND polygons IS NOT NULL
)"""

# Defines `county_vertices`, `county_centroids_edges` and `county_centroids`.
COUNTY_CENTROIDS_CTE = f"""
{vertices_cte("county_vertices", "county_boundaries", "geoid")}, {centroids_cte("county_centroids", "county_vertices")}"""

# Extends COUNTY_CENTROIDS_CTE with `herds` and `state_centres`.
HERDS_CTE = f"""{COUNTY_CENTROIDS_CTE},
herds AS (
    SELECT geoid, state_name, head, y AS centroid_lat, x AS centroid_lon
    FROM (
        SELECT {COUNTY_KEY} AS geoid, state_name, {number("value")} AS head
        FROM census_records
        WHERE {IS_COUNTY_TOTAL}
        QUALIFY row_number() OVER (PARTITION BY geoid ORDER BY load_time DESC, row_id DESC) = 1
    )
    JOIN county_boundaries USING (geoid)
    JOIN county_centroids ON id = geoid
    WHERE head > 0 AND (statefp {IS_OUTLYING}) IS NOT TRUE
),
state_centres AS (
    SELECT state_name, count(*) AS num_counties, sum(head) AS total_head,
           sum(head * centroid_lat) / sum(head) AS weighted_lat, sum(head * centroid_lon) / sum(head) AS weighted_lon
    FROM herds
    WHERE state_name IS NOT NULL
    GROUP BY state_name
)"""


# The projections below use different algorithms from the library's. Latitudes are solved iteratively, and transverse
# Mercator uses the classical power series in longitude, which is accurate to a millimetre within one province.
ELLIPSOID_CTE = """
ellipsoid AS (
    SELECT 6378137e0 AS a, 1 / 298.257222101e0 AS f, sqrt(f * (2 - f)) AS e, f / (2 - f) AS n
)"""


def _lambert_t(lat_deg: str) -> str:
    e_sin_lat = f"e * sin(radians({lat_deg}))"
    return f"(tan(pi() / 4 - radians({lat_deg}) / 2) / pow((1 - {e_sin_lat}) / (1 + {e_sin_lat}), e / 2))"


def _lambert_m(lat_deg: str) -> str:
    return f"(cos(radians({lat_deg})) / sqrt(1 - pow(e * sin(radians({lat_deg})), 2)))"


def national_to_degrees_cte(name: str, table: str) -> str:
    """Build CTE ``name``, adding ``lat`` and ``lon`` converted from the table's EPSG:3347 ``x`` and ``y``."""
    return f"""
{name} AS (
    SELECT points.*,
           degrees(list_reduce(
               [0e0 FOR step IN range(10)],
               lambda phi, step: pi() / 2 - 2 * atan(t * pow((1 - e * sin(phi)) / (1 + e * sin(phi)), e / 2))
           )) AS lat,
           degrees(atan2(east, south) / cone) - (91 + 52 / 60) AS lon
    FROM {table} AS points,
         (SELECT e, ln({_lambert_m("49")} / {_lambert_m("77")}) / ln({_lambert_t("49")} / {_lambert_t("77")}) AS cone,
                 a * {_lambert_m("49")} / (cone * pow({_lambert_t("49")}, cone)) AS scale,
                 scale * pow({_lambert_t("63.390675")}, cone) AS origin_radius
          FROM ellipsoid),
         LATERAL (SELECT x - 6200000 AS east, origin_radius - (y - 3000000) AS south,
                         pow(sqrt(east * east + south * south) / scale, 1 / cone) AS t)
)"""


def degrees_to_provincial_cte(name: str, table: str) -> str:
    """Build CTE ``name``, adding EPSG:3400 ``easting`` and ``northing`` projected from ``lat`` and ``lon``."""
    return f"""
{name} AS (
    SELECT points.*,
           500000 + 0.9992 * nu * (
               l + l ** 3 / 6 * (1 - t + c)
               + l ** 5 / 120 * (5 - 18 * t + t * t + 14 * c - 58 * t * c + 13 * c * c - 64 * t * c * c)
               + l ** 7 / 5040 * (61 - 479 * t + 179 * t * t - t ** 3)
           ) AS easting,
           0.9992 * (arc + nu * tan(phi) * (
               l ** 2 / 2 + l ** 4 / 24 * (5 - t + 9 * c + 4 * c * c)
               + l ** 6 / 720 * (61 - 58 * t + t * t + 270 * c - 330 * t * c)
               + l ** 8 / 40320 * (1385 - 3111 * t + 543 * t * t - t ** 3)
           )) AS northing
    FROM {table} AS points, ellipsoid,
         LATERAL (SELECT radians(lat) AS phi, radians(lon + 115) * cos(phi) AS l, tan(phi) ** 2 AS t,
                         (e * cos(phi)) ** 2 / (1 - e * e) AS c, a / sqrt(1 - (e * sin(phi)) ** 2) AS nu,
                         a / (1 + n) * (
                             (1 + n ** 2 / 4 + n ** 4 / 64) * phi - 3 / 2 * (n - n ** 3 / 8) * sin(2 * phi)
                             + 15 / 16 * (n ** 2 - n ** 4 / 4) * sin(4 * phi) - 35 / 48 * n ** 3 * sin(6 * phi)
                             + 315 / 512 * n ** 4 * sin(8 * phi)
                         ) AS arc)
)"""


def provincial_to_degrees_cte(name: str, table: str, num_iterations: int = 8) -> str:
    """Build CTE ``name`` with ``id``, ``lat`` and ``lon``, solved iteratively from EPSG:3400 ``x`` and ``y``."""
    ctes = [
        f"{name}_0 AS (SELECT id, x, y, y / 111000 AS lat, -115e0 AS lon FROM {table})"
    ]
    for i in range(num_iterations):
        correction_cte = f"""
{name}_{i + 1} AS MATERIALIZED (
    SELECT id, x, y,
           lat + degrees((dy * cos(turn) - dx * sin(turn)) / 6380000) AS lat,
           lon + degrees((dx * cos(turn) + dy * sin(turn)) / 6390000 / cos(radians(lat))) AS lon
    FROM (
        SELECT *, x - easting AS dx, y - northing AS dy, radians(lon + 115) * sin(radians(lat)) AS turn
        FROM {name}_{i}_on_map
    )
)"""
        ctes += [
            degrees_to_provincial_cte(f"{name}_{i}_on_map", f"{name}_{i}"),
            correction_cte,
        ]
    return f"{', '.join(ctes)}, {name} AS (SELECT id, lat, lon FROM {name}_{num_iterations})"


# Defines `province`, and its vertices in degrees (`province_degrees`) and in EPSG:3400 (`province_vertices`).
PROVINCE_CTE = f"""{ELLIPSOID_CTE},
province AS (SELECT * FROM region_boundaries WHERE pruid = '48'),
{vertices_cte("stored_vertices", "province", "caruid")},
{national_to_degrees_cte("province_degrees", "stored_vertices")},
{degrees_to_provincial_cte("province_on_map", "province_degrees")},
province_vertices AS (SELECT id, polygon_no, ring_no, vertex_no, easting AS x, northing AS y FROM province_on_map)"""

# Extends PROVINCE_CTE with `region_points`: the centroid, in degrees, of each region with positive area.
REGION_POINTS_CTE = f"""{PROVINCE_CTE},
{centroids_cte("province_centroids", "province_vertices")},
{provincial_to_degrees_cte("region_points", "province_centroids")}"""
