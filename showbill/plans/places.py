"""Concerts near each other on the same night."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.functions import text as tx
from showbill.operators.reuse import materialize
from showbill.plans.events import flatten_event_struct, is_music
from showbill.sources.tables import Inputs

EARTH_KM = 6371.0
RADIUS_KM = 50.0


def degrees(text: str, most: int) -> Column:
    """A plain decimal number from -most to most; NULL for any other text."""
    number = F.regexp_extract(tx.strip_text(text), r"^([+-]?[0-9]+(\.[0-9]+)?)$", 1).try_cast("double")
    return F.when(F.abs(number) <= most, number + 0.0)  # -0.0 becomes 0.0


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    root = F.sqrt(half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon))
    return 2 * EARTH_KM * F.asin(F.least(root, F.lit(1.0)))


def nearby_concerts(concerts: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """(event_id, show_date, nearby, nearest_km) of concerts with event_id, show_date, lat and lon.

    All concerts of a night at one place count as one point.  Space is cut
    into cubes that are as wide as the radius reaches on both sides; a point
    is compared with those in the up to eight cubes that its reach touches.
    Cubes know neither poles nor a date line.
    """
    night = ["show_date", "lat", "lon"]
    points = materialize(concerts.groupBy(*night).agg(F.count("*").alias("here")))
    # The straight line through the earth between points at the radius, with the earth's radius as 1.
    reach = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2) * (1 + 1e-9) + 1e-12
    level = F.cos(F.radians("lat"))
    axes = {"x": level * F.cos(F.radians("lon")), "y": level * F.sin(F.radians("lon")), "z": F.sin(F.radians("lat"))}
    cube = lambda value: F.floor(value / (2 * reach))
    others = points.select("show_date", F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), F.col("here").alias("there"), *[cube(v).alias(k) for k, v in axes.items()])
    touched = points
    for k, v in axes.items():
        touched = touched.withColumn(k, F.explode(F.sequence(cube(v - reach), cube(v + reach))))
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b"))
    met = touched.join(others, ["show_date", *axes]).where((F.col("lat") != F.col("lat_b")) | (F.col("lon") != F.col("lon_b")))
    around = met.withColumn("km", km).where(F.col("km") <= radius_km).groupBy(*night).agg(F.sum("there").alias("around"), F.min("km").alias("km"))
    counted = points.join(around, night, "left").select(
        *night,
        (F.col("here") - 1 + F.coalesce("around", F.lit(0))).alias("nearby"),
        F.when(F.col("here") > 1, 0.0).otherwise(F.col("km")).alias("nearest_km"),
    )
    return concerts.join(counted, night).select("event_id", "show_date", "nearby", "nearest_km")


def same_night_concerts(spark: SparkSession, data_dir: str, radius_km: float = RADIUS_KM) -> DataFrame:
    """For every catalog concert, how many others take place within 50 km on the same night, and how near."""
    music = Inputs(spark, data_dir).event_catalog.where(is_music()).select("event_id", *flatten_event_struct(F.col("event")))
    placed = music.select("event_id", F.try_to_date("date", "yyyy-MM-dd").alias("show_date"), degrees("lat", 90).alias("lat"), degrees("lon", 180).alias("lon"))
    return nearby_concerts(materialize(placed.dropna()), radius_km)
