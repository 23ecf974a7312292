"""Builders for small test tables. All rows are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from herdline.settings import COUNTY_CATTLE_TOTAL
from herdline.sources.tables import SCHEMAS

LABELS = {"AA": "alpha", "AB": "alpha", "B": "beta", "X": None}
HEADER = "Period,Commodity,State,Value ($),Quantity"


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build the named input table. Omitted IDs are generated, and other omitted columns are null."""
    return spark.createDataFrame(_build_arrow_table(name, rows), SCHEMAS[name])


def write_table(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Build an input table like ``table`` and write it to a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(name, rows), path)


def month(offset: int) -> date:
    """Return the first day of the month at a zero-based offset into the default analysis window."""
    return date(2019 + (offset + 9) // 12, (offset + 9) % 12 + 1, 1)


def trade(
    period=date(2020, 1, 1),
    state="Idaho",
    commodity="B",
    value=100,
    quantity=1,
    **others
) -> dict:
    """Build a trade row whose defaults pass every cleaning rule."""
    defaults = {
        "animal_type": "Bovine",
        "flow_type": "Export",
        "received_at": datetime(2020, 2, 10),
    }
    return dict(
        period=period,
        state=state,
        commodity=commodity,
        value=value,
        quantity=quantity,
        **defaults | others
    )


def report(*lines: str, **others) -> dict:
    """Build an archived report with the default title and header followed by the given lines."""
    content = "\n".join(["A title", HEADER, *lines]) + "\n"
    defaults = {
        "animal_type": "Bovine",
        "flow_type": "Export",
        "received_at": datetime(2020, 2, 10),
    }
    return {"file_name": "report.csv", "content": content, **defaults, **others}


def figure(state_ansi="30", county_ansi="001", value="100", **others) -> dict:
    """Build a census record, by default a county's cattle total."""
    location = {
        "state_name": "MONTANA",
        "state_ansi": state_ansi,
        "district_code": "10",
        "county_ansi": county_ansi,
    }
    measurement = {
        "domaincat_desc": "ALL",
        "value": value,
        "load_time": datetime(2024, 2, 1),
    }
    return {**COUNTY_CATTLE_TOTAL, **location, **measurement, **others}


def make_response(*census_records: Mapping, **others) -> dict:
    """Build a successful census API response containing the given records."""
    api_records = [
        {
            "Value" if name == "value" else name: text
            for name, text in record.items()
            if name != "load_time"
        }
        for record in census_records
    ]
    return {
        "fetched_at": datetime(2024, 4, 1),
        "http_status": 200,
        "body": json.dumps({"data": api_records}),
        **others,
    }


def ring(*points: tuple[float, float]) -> list[tuple[float, float]]:
    """Build a closed ring from the given points."""
    return [(float(x), float(y)) for x, y in (*points, points[0])]


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    """Build a rectangular ring."""
    return ring((west, south), (east, south), (east, north), (west, north))


def county(geoid: str, *polygons: Sequence, **others) -> dict:
    """Build a county boundary row. Each polygon is a list of rings."""
    return {
        "geoid": geoid,
        "statefp": geoid[:2],
        "county_name": "Any",
        "geometry": list(polygons),
        **others,
    }


def feature(
    geoid: str | None, *polygons: Sequence, statefp: str | None = None, **others
) -> dict:
    """Build a GeoJSON boundary revision: a Polygon if one polygon is given, otherwise a MultiPolygon."""
    geometry_type, coordinates = (
        ("Polygon", polygons[0]) if len(polygons) == 1 else ("MultiPolygon", polygons)
    )
    geometry = {"type": geometry_type, "coordinates": coordinates}
    geojson = json.dumps(
        {
            "type": "Feature",
            "properties": {"GEOID": geoid, "STATEFP": statefp},
            "geometry": geometry,
        }
    )
    return {"issued_at": datetime(2023, 1, 1), "feature": geojson, **others}


def _build_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    rows_with_ids = [
        {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)
