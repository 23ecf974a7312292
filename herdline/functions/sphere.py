"""Distances and bearings on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, atan2, cos, lit, nanvl, pi, radians, sin, sqrt

from herdline.settings import Location

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the great-circle distance between two points."""
    phi1, phi2 = radians(lat1), radians(lat2)
    lat_term = F.pow(sin((phi2 - phi1) / 2), 2)
    lon_term = F.pow(sin((radians(lon2) - radians(lon1)) / 2), 2)
    half_angle = asin(sqrt(lat_term + cos(phi1) * cos(phi2) * lon_term))
    # For antipodal points, rounding error can push the sine slightly above 1, making asin return NaN.
    return nanvl(half_angle, pi() / 2) * (2 * EARTH_RADIUS_KM)


def distance_to_km(location: Location, lat: Column | str, lon: Column | str) -> Column:
    """Return the great-circle distance from each row's point to a fixed location."""
    return haversine_km(lat, lon, lit(location.lat), lit(location.lon))


def unit_vector(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """Convert a point to x, y and z on the unit sphere, avoiding special cases at the poles and the antimeridian."""
    phi, lam = radians(lat), radians(lon)
    return cos(phi) * cos(lam), cos(phi) * sin(lam), sin(phi)


def bearing(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the initial bearing from the first point to the second, in radians clockwise from north."""
    phi1 = radians(lat1)
    phi2 = radians(lat2)
    delta_lon = radians(lon2) - radians(lon1)
    return atan2(
        sin(delta_lon) * cos(phi2),
        cos(phi1) * sin(phi2) - sin(phi1) * cos(phi2) * cos(delta_lon),
    )
