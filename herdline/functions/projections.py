"""Conformal map projections implemented as chained column expressions.

Every coordinate system converts to and from longitude and isometric latitude, both in radians, so any two
can be chained without iterating. A transform is a list of steps, each mapping one pair of columns to the next.
Callers bind each pair before applying the next step, because a single nested expression would grow exponentially.

The Lambert formulas are from Snyder (1987), *Map Projections: A Working Manual*, chapter 15, and the series
are from Karney (2011), *Transverse Mercator with an accuracy of a few nanometers*. No datum shift is applied.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql.functions import (
    atan,
    atan2,
    atanh,
    cos,
    cosh,
    degrees,
    exp,
    ln,
    radians,
    sin,
    sinh,
)

CoordinatePair = tuple[Column, Column]
Step = Callable[[Column, Column], CoordinatePair]

# Each row gives one Fourier coefficient as a polynomial in the third flattening: n, n^2, n^3, n^4.
_CONFORMAL_TO_RECTIFYING = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_RECTIFYING_TO_CONFORMAL = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (0, -1 / 48, -1 / 15, 437 / 1440),
    (0, 0, -17 / 480, 37 / 840),
    (0, 0, 0, -4397 / 161280),
)
_CONFORMAL_TO_GEOGRAPHIC = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)


@dataclass(frozen=True)
class Ellipsoid:
    """A reference ellipsoid, defined by its equatorial radius in metres and its flattening."""

    radius: float
    flattening: float

    @property
    def eccentricity(self) -> float:
        return math.sqrt(self.flattening * (2 - self.flattening))

    @property
    def third_flattening(self) -> float:
        return self.flattening / (2 - self.flattening)

    @property
    def rectifying_radius(self) -> float:
        """The radius of a circle with the same circumference as the meridian ellipse."""
        n = self.third_flattening
        return self.radius / (1 + n) * (1 + n**2 / 4 + n**4 / 64)

    def isometric_latitude(self, lat_degrees: float) -> float:
        sin_lat = math.sin(math.radians(lat_degrees))
        e = self.eccentricity
        return math.atanh(sin_lat) - e * math.atanh(e * sin_lat)

    def parallel_radius(self, lat_degrees: float) -> float:
        lat = math.radians(lat_degrees)
        return (
            self.radius
            * math.cos(lat)
            / math.sqrt(1 - (self.eccentricity * math.sin(lat)) ** 2)
        )

    def harmonics(self, series: Sequence[Sequence[float]]) -> list[tuple[int, float]]:
        """Return the (frequency, amplitude) pairs of a sine series for this ellipsoid."""
        n = self.third_flattening
        return [
            (
                2 * order,
                sum(
                    coefficient * n**power
                    for power, coefficient in enumerate(polynomial, 1)
                ),
            )
            for order, polynomial in enumerate(series, 1)
        ]


GRS80 = Ellipsoid(6378137.0, 1 / 298.257222101)


class CoordinateSystem(Protocol):
    """Interface that a coordinate reference system (CRS) must implement to be used in transforms."""

    def to_isometric(self) -> list[Step]:
        """Return the steps that convert this system's x and y to longitude and isometric latitude."""

    def from_isometric(self) -> list[Step]:
        """Return the steps that convert longitude and isometric latitude to this system's x and y."""


@dataclass(frozen=True)
class Geographic:
    """Longitude (x) and latitude (y) in degrees."""

    ellipsoid: Ellipsoid = GRS80

    def to_isometric(self) -> list[Step]:
        e = self.ellipsoid.eccentricity
        return [
            lambda lon, lat: (radians(lon), sin(radians(lat))),
            lambda lon, sin_lat: (lon, atanh(sin_lat) - atanh(sin_lat * e) * e),
        ]

    def from_isometric(self) -> list[Step]:
        def to_degrees(lon: Column, conformal_lat: Column) -> CoordinatePair:
            harmonics = self.ellipsoid.harmonics(_CONFORMAL_TO_GEOGRAPHIC)
            lat = sum(
                (
                    sin(conformal_lat * frequency) * amplitude
                    for frequency, amplitude in harmonics
                ),
                conformal_lat,
            )
            return degrees(lon), degrees(lat)

        return [lambda lon, isometric_lat: (lon, atan(sinh(isometric_lat))), to_degrees]


@dataclass(frozen=True)
class LambertConic:
    """The Lambert conformal conic projection with two standard parallels, in metres."""

    parallels: tuple[float, float]
    origin_lat: float
    meridian: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    ellipsoid: Ellipsoid = GRS80

    def to_isometric(self) -> list[Step]:
        cone_constant, equator_radius, apex_y = self._constants()
        return [
            lambda x, y: (
                (x - self.false_easting) / equator_radius,
                (apex_y - y) / equator_radius,
            ),
            lambda east, south: (
                atan2(east, south) / cone_constant + math.radians(self.meridian),
                ln(east * east + south * south) / (-2 * cone_constant),
            ),
        ]

    def from_isometric(self) -> list[Step]:
        cone_constant, equator_radius, apex_y = self._constants()
        return [
            lambda lon, isometric_lat: (
                (lon - math.radians(self.meridian)) * cone_constant,
                exp(isometric_lat * -cone_constant) * equator_radius,
            ),
            lambda angle, radius: (
                radius * sin(angle) + self.false_easting,
                apex_y - radius * cos(angle),
            ),
        ]

    def _constants(self) -> tuple[float, float, float]:
        """Return the cone constant, the projected radius of the equator and the northing of the cone's apex."""
        psi1, psi2 = map(self.ellipsoid.isometric_latitude, self.parallels)
        radius1, radius2 = map(self.ellipsoid.parallel_radius, self.parallels)
        cone_constant = math.log(radius1 / radius2) / (psi2 - psi1)
        equator_radius = radius1 / cone_constant * math.exp(cone_constant * psi1)
        origin_radius = equator_radius * math.exp(
            -cone_constant * self.ellipsoid.isometric_latitude(self.origin_lat)
        )
        return cone_constant, equator_radius, self.false_northing + origin_radius


@dataclass(frozen=True)
class TransverseMercator:
    """The transverse Mercator projection with its origin on the equator, in metres."""

    meridian: float
    scale: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    ellipsoid: Ellipsoid = GRS80

    def to_isometric(self) -> list[Step]:
        scaled_radius = self.scale * self.ellipsoid.rectifying_radius
        return [
            lambda x, y: (
                (x - self.false_easting) / scaled_radius,
                (y - self.false_northing) / scaled_radius,
            ),
            self._series(_RECTIFYING_TO_CONFORMAL),
            lambda east, north: (
                atan2(sinh(east), cos(north)) + math.radians(self.meridian),
                atanh(sin(north) / cosh(east)),
            ),
        ]

    def from_isometric(self) -> list[Step]:
        scaled_radius = self.scale * self.ellipsoid.rectifying_radius

        def project_spherical(lon: Column, isometric_lat: Column) -> CoordinatePair:
            delta_lon = lon - math.radians(self.meridian)
            return atanh(sin(delta_lon) / cosh(isometric_lat)), atan2(
                sinh(isometric_lat), cos(delta_lon)
            )

        return [
            project_spherical,
            self._series(_CONFORMAL_TO_RECTIFYING),
            lambda east, north: (
                east * scaled_radius + self.false_easting,
                north * scaled_radius + self.false_northing,
            ),
        ]

    def _series(self, series: Sequence[Sequence[float]]) -> Step:
        """Return the step that converts between the spherical and ellipsoidal projections."""

        def apply_series(east: Column, north: Column) -> CoordinatePair:
            x, y = east, north
            for frequency, amplitude in self.ellipsoid.harmonics(series):
                east_phase = east * frequency
                north_phase = north * frequency
                x += cos(north_phase) * sinh(east_phase) * amplitude
                y += sin(north_phase) * cosh(east_phase) * amplitude
            return x, y

        return apply_series


WGS84_CRS = "EPSG:4326"

# Supported CRSs by EPSG code. NAD83 (4269) and WGS 84 (4326) are treated as equal; they differ by a metre or two.
CRS_REGISTRY: dict[str, CoordinateSystem] = {
    "EPSG:3347": LambertConic(
        (49.0, 77.0), 63.390675, -(91 + 52 / 60), 6_200_000.0, 3_000_000.0
    ),
    "EPSG:3400": TransverseMercator(-115.0, 0.9992, 500_000.0),
    "EPSG:4269": Geographic(),
    "EPSG:4326": Geographic(),
}

Crs = str | CoordinateSystem


def get_transform_steps(source: Crs, target: Crs) -> list[Step]:
    """Return the transform steps from one CRS to another, each given as an EPSG code or a ``CoordinateSystem``."""
    source = _resolve_crs(source)
    target = _resolve_crs(target)
    return [] if source == target else source.to_isometric() + target.from_isometric()


def is_geographic_crs(crs: Crs) -> bool:
    """Return whether a CRS is geographic (longitude and latitude) rather than projected (metres)."""
    return isinstance(_resolve_crs(crs), Geographic)


def _resolve_crs(crs: Crs) -> CoordinateSystem:
    if not isinstance(crs, str):
        return crs
    if crs.upper() not in CRS_REGISTRY:
        raise ValueError(
            f"unknown coordinate system {crs!r}; the known ones are {', '.join(CRS_REGISTRY)}"
        )
    return CRS_REGISTRY[crs.upper()]
