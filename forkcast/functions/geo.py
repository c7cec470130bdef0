"""Web-map (EPSG:3857, spherical Mercator) coordinates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0


def web_mercator_x(longitude: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.radians(longitude)


def web_mercator_y(latitude: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(latitude) / 2))
