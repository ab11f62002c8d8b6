"""Conversion of New York State Plane coordinates to longitude and latitude using column arithmetic.

The source CRS is EPSG:2263, a Lambert conformal conic projection. The formulas are from Snyder,
*Map Projections: A Working Manual* (1987), chapters 3 and 15.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan, atan2, degrees, hypot, sin

# GRS80 ellipsoid and projection parameters. Lengths are in US survey feet (1200/3937 m).
SEMI_MAJOR_AXIS = 6378137 * 3937 / 1200
FLATTENING = 1 / 298.257222101
SOUTH_PARALLEL = math.radians(40 + 40 / 60)
NORTH_PARALLEL = math.radians(41 + 2 / 60)
ORIGIN_LATITUDE = math.radians(40 + 10 / 60)
ORIGIN_LONGITUDE_DEGREES = -74.0
FALSE_EASTING = 984250.0

_E2 = FLATTENING * (2 - FLATTENING)
_E = math.sqrt(_E2)


def _parallel_radius(latitude: float) -> float:
    return math.cos(latitude) / math.sqrt(1 - _E2 * math.sin(latitude) ** 2)


def _isometric_latitude(latitude: float) -> float:
    return math.atanh(math.sin(latitude)) - _E * math.atanh(_E * math.sin(latitude))


_CONE_CONSTANT = math.log(
    _parallel_radius(SOUTH_PARALLEL) / _parallel_radius(NORTH_PARALLEL)
) / (_isometric_latitude(NORTH_PARALLEL) - _isometric_latitude(SOUTH_PARALLEL))
_APEX_TO_EQUATOR = (
    SEMI_MAJOR_AXIS
    * _parallel_radius(SOUTH_PARALLEL)
    / _CONE_CONSTANT
    * math.exp(_CONE_CONSTANT * _isometric_latitude(SOUTH_PARALLEL))
)
_APEX_TO_ORIGIN = _APEX_TO_EQUATOR * math.exp(
    -_CONE_CONSTANT * _isometric_latitude(ORIGIN_LATITUDE)
)

# Coefficients of sin(2x), sin(4x), sin(6x) and sin(8x) in the conformal-to-geodetic latitude series.
_LATITUDE_SERIES = (
    _E2 / 2 + 5 * _E2**2 / 24 + _E2**3 / 12 + 13 * _E2**4 / 360,
    7 * _E2**2 / 48 + 29 * _E2**3 / 240 + 811 * _E2**4 / 11520,
    7 * _E2**3 / 120 + 81 * _E2**4 / 1120,
    4279 * _E2**4 / 161280,
)


def longitude(x: Column, y: Column) -> Column:
    """Convert State Plane coordinates to longitude in degrees east."""
    theta = atan2(x - FALSE_EASTING, _APEX_TO_ORIGIN - y)
    return degrees(theta / _CONE_CONSTANT) + ORIGIN_LONGITUDE_DEGREES


def latitude(x: Column, y: Column) -> Column:
    """Convert State Plane coordinates to latitude in degrees north."""
    apex_distance = hypot(x - FALSE_EASTING, _APEX_TO_ORIGIN - y)
    conformal_lat = math.pi / 2 - 2 * atan(
        F.pow(apex_distance / _APEX_TO_EQUATOR, 1 / _CONE_CONSTANT)
    )
    terms = (
        coeff * sin(2 * order * conformal_lat)
        for order, coeff in enumerate(_LATITUDE_SERIES, start=1)
    )
    return degrees(sum(terms, conformal_lat))
