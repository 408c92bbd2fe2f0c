"""The measuring point nearest to each position on the globe.

Positions are points on the unit sphere, and space is cut into cubes, each into
smaller ones. The search goes from large cubes to small ones: a cube stays only
if it can hold a point at least as near as the nearest one known so far, for
which every cube shows one of its own. So a position meets few cubes at each
size, and few points at the end, however far away its nearest point is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
LEVELS = (3, 6, 9, 12)
"""Halvings of space at each size of cube; the smallest is 3 km wide."""
BROADCAST_LEVEL = 6
"""Up to here a level has at most 6 * 4 ** level cubes on the sphere, few enough to broadcast."""
SLACK = 1e-9
"""Added to distances between points of the unit sphere, so that rounding excludes nothing."""
AXES = ("x", "y", "z")


def on_globe(lat: str, lng: str) -> Column:
    """Whether latitude and longitude name a place on the globe."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180), F.lit(False))


def _with_xyz(df: DataFrame, lat: str, lng: str, prefix: str = "") -> DataFrame:
    la, ln = F.radians(lat), F.radians(lng)
    return df.withColumns({f"{prefix}x": F.cos(la) * F.cos(ln), f"{prefix}y": F.cos(la) * F.sin(ln), f"{prefix}z": F.sin(la)})


def _cube(level: int, prefix: str = "") -> list[Column]:
    """The three numbers of the cube that a point lies in."""
    return [F.least(F.floor((F.col(f"{prefix}{a}") + 1) * 2 ** (level - 1)), F.lit(2 ** level - 1)).cast("int") for a in AXES]


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts), F.lit(0.0)))


def measuring_points(weather: DataFrame) -> DataFrame:
    """``point_lat, point_lng, readings``: each place on the globe with Celsius readings, and how many."""
    return (weather.where(F.col("avg_tmpr_c").isNotNull() & on_globe("lat", "lng"))
            .groupBy(F.col("lat").alias("point_lat"), F.col("lng").alias("point_lng"))
            .agg(F.count(F.lit(1)).alias("readings")))


def nearest_points(positions: DataFrame, points: DataFrame) -> DataFrame:
    """``positions`` (distinct ``latitude, longitude``) with the nearest of ``points`` and ``distance_km`` along the globe.

    ``points`` has a row per ``point_lat, point_lng``; it is read once per level.
    Of equally near points, the one with the smallest latitude, then longitude, is taken.
    Without points there are no rows.
    """
    points = _with_xyz(points, "point_lat", "point_lng", "p")
    here, cube = ["latitude", "longitude"], [f"c{a}" for a in AXES]
    rows = _with_xyz(positions, *here).withColumns({c: F.lit(0) for c in cube})
    apart = _length([F.col(a) - F.col(f"p{a}") for a in AXES])
    before = 0
    for level in LEVELS:
        one = F.min(F.struct(*[f"p{a}" for a in AXES])).alias("one")
        cubes = (points.groupBy(*[c.alias(f"n{a}") for c, a in zip(_cube(level, "p"), AXES)]).agg(one)
                 .select(*[f"n{a}" for a in AXES], "one.*",
                         *[F.shiftright(f"n{a}", level - before).alias(f"c{a}") for a in AXES]))
        low = [F.col(f"n{a}") * 2.0 ** (1 - level) - 1 for a in AXES]
        least = _length([F.greatest(at - F.col(a), F.col(a) - at - 2.0 ** (1 - level), F.lit(0.0)) for at, a in zip(low, AXES)])
        rows = (rows.join(F.broadcast(cubes) if level <= BROADCAST_LEVEL else cubes, cube)
                .withColumn("known", F.min(apart).over(Window.partitionBy(*here)))
                .where(least <= F.col("known") + SLACK)
                .select(*here, *AXES, *[F.col(f"n{a}").alias(f"c{a}") for a in AXES]))
        before = level
    ends = points.withColumns(dict(zip(cube, _cube(before, "p"))))
    across = _length([F.col(a) + F.col(f"p{a}") for a in AXES])
    found = rows.join(ends, cube).withColumn("distance_km", 2 * EARTH_RADIUS_KM * F.atan2(apart, across))
    best = F.min(F.struct("distance_km", "point_lat", "point_lng", "readings")).alias("best")
    return found.groupBy(*here).agg(best).select(
        *here, "best.point_lat", "best.point_lng", "best.distance_km", "best.readings")
