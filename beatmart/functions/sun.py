"""Solar position approximation, accurate to about one degree."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    dayofyear,
    degrees,
    hour,
    minute,
    radians,
    sin,
)

from beatmart.functions.geometry import Point

# Solar elevation in degrees at sunset and at the end of civil twilight.
SUNSET_ELEVATION_DEG = -0.833
DUSK_ELEVATION_DEG = -6.0


def sun_elevation(utc_time: Column, point: Point) -> Column:
    """Return the solar elevation in degrees at ``point`` for a ``timestamp_ntz`` in UTC."""
    year_angle = (dayofyear(utc_time) - 81) * (2 * math.pi / 365)
    declination = radians(23.45 * sin(year_angle))
    # Apparent solar time minus mean solar time, in minutes.
    equation_of_time = (
        9.87 * sin(2 * year_angle) - 7.53 * cos(year_angle) - 1.5 * sin(year_angle)
    )
    minutes_after_noon = (
        (hour(utc_time) - 12) * 60 + minute(utc_time) + equation_of_time
    )
    hour_angle = radians(minutes_after_noon / 4 + point["lon"])
    lat = radians(point["lat"])
    sin_elevation = sin(lat) * sin(declination) + cos(lat) * cos(declination) * cos(
        hour_angle
    )
    return degrees(asin(sin_elevation))
