"""Helpers for city name matching and geographic distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def normalize_city(city: Column | str) -> Column:
    """Trim and lowercase a city name, preserving accents and Unicode normalization form."""
    return F.lower(F.trim(city))


def trigrams(name: Column | str) -> Column:
    """Return the distinct code point trigrams of a name padded with two leading spaces and one trailing space."""
    padded = F.concat(F.lit("  "), name, F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?s)(?=(...)).")))


def haversine_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Compute the haversine distance in km between two points given in degrees; exactly 0 for identical points."""

    def haversine(start: str, end: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(end) - F.col(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    half_chord = F.sqrt(
        F.abs(haversine(lat_a, lat_b) + cos_lat_product * haversine(lng_a, lng_b))
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
