"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, lit, nanvl, radians, sin, sqrt

from chandlery.functions.columns import ColumnOrName

# Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def haversine_distance(
    lat_1: ColumnOrName,
    lon_1: ColumnOrName,
    lat_2: ColumnOrName,
    lon_2: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance for coordinates in degrees; null unless all are finite."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(
            f"unit must be one of {', '.join(UNITS_PER_MILE)}, not {unit!r}"
        )
    lat_1_rad, lon_1_rad, lat_2_rad, lon_2_rad = map(
        radians, (lat_1, lon_1, lat_2, lon_2)
    )
    cos_lat_product = cos(lat_1_rad) * cos(lat_2_rad)
    half_delta_lon = (lon_2_rad - lon_1_rad) / 2
    hav_point = (
        sin((lat_2_rad - lat_1_rad) / 2) ** 2
        + cos_lat_product * sin(half_delta_lon) ** 2
    )
    hav_antipode = (
        sin((lat_2_rad + lat_1_rad) / 2) ** 2
        + cos_lat_product * cos(half_delta_lon) ** 2
    )
    # The two haversines sum to 1. Using atan2 stays numerically stable where asin would not.
    central_angle = 2 * atan2(sqrt(F.abs(hav_point)), sqrt(F.abs(hav_antipode)))
    return nanvl(central_angle * EARTH_RADIUS_MILES * UNITS_PER_MILE[unit], lit(None))
