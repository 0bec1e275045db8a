"""Great-circle distance and point helpers.

Distances are on a sphere of radius 6,371,000 m (haversine). Points are the
``(lat, long)`` columns of the city lookup; a point struct puts longitude
first, as geographic point constructors do.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import ColumnOrName, col

EARTH_RADIUS_M = 6_371_000.0
# The regional reports count 1609 metres to the mile.
METRES_PER_MILE = 1609.0
METRES_PER_KM = 1000.0


def great_circle_m(lat1: ColumnOrName, lon1: ColumnOrName,
                   lat2: ColumnOrName, lon2: ColumnOrName) -> Column:
    """Haversine distance in metres; NULL when any coordinate is NULL.

    The haversine term is capped at 1 with ``when`` rather than ``least``,
    because ``least`` skips NULLs and would turn a missing point into the
    antipode.
    """
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dlat = p2 - p1
    dlon = F.radians(col(lon2)) - F.radians(col(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(h))


def whole_units(metres: ColumnOrName, metres_per_unit: float) -> Column:
    """Distance in whole units, halves rounded away from zero, as INT."""
    return F.round(col(metres) / F.lit(metres_per_unit)).cast("int")


def unit_vector(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """3-D unit vector of a point; used to bucket points into cubes without
    special cases at the poles or the date line."""
    la, lo = F.radians(col(lat)), F.radians(col(lon))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def chord_to_metres(chord: float) -> float:
    """Great-circle metres of a chord length on the unit sphere."""
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, chord / 2))
