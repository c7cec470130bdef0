"""The nearest places to a point, exactly and without comparing all pairs.

Places are dealt to the cells of a cube grid through the globe. A point is
compared with the places of its own and the 26 cells around it, which hold
everything within one cell's width. Points that find too few places are
tried again on a coarser grid; the coarsest one spans the globe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.operators.rankings import rank_top
from forkcast.session import store

EARTH_RADIUS_M = 6_378_137
CELL_WIDTHS_M = tuple(2_000 * 8**level for level in range(6))  # the last exceeds the globe's diameter


def has_place() -> Column:
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def distance_m(a: str, b: str) -> Column:
    """Great-circle distance of two structs with latitude and longitude, in whole metres."""
    lat_a, lat_b = (F.radians(f"{side}.latitude") for side in (a, b))
    across = F.pow(F.sin(F.radians(F.col(f"{a}.longitude") - F.col(f"{b}.longitude")) / 2), 2)
    half = F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * across
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).cast("bigint")


def _cell(width: int, shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.struct(*[(F.floor(axis * EARTH_RADIUS_M / width) + step).alias(name) for name, axis, step in zip("xyz", axes, shift)])


def nearest_places(centres: DataFrame, places: DataFrame) -> DataFrame:
    """``centre, rank, place, distance_m``: for every centre its ``wanted``
    nearest places outside it, ties by place.

    ``centres`` has ``centre, latitude, longitude, wanted`` and ``places`` has
    ``place, home, latitude, longitude``; a place whose ``home`` is the centre
    does not count. Centres get fewer rows only if there are fewer places."""
    left, places, found = store(centres.where("wanted > 0"), "centres"), store(places, "places"), []
    around = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    for width in CELL_WIDTHS_M:
        most = left.agg(F.max("wanted")).first()[0]
        if most is None:
            break
        cells = left.select(F.struct("*").alias("c"), F.explode(F.array(*[_cell(width, shift) for shift in around])).alias("cell"))
        near = cells.join(places.select(F.struct("*").alias("p"), _cell(width).alias("cell")), "cell").where("not (p.home <=> c.centre)")
        near = near.select("c.centre", "c.wanted", "p.place", distance_m("c", "p").alias("distance_m"))
        # Beyond one cell's width others may be as near.
        near = near.where(F.col("distance_m") < width)
        ranked = rank_top(near, ["centre"], [F.asc("distance_m"), F.asc("place")], most).where("rank <= wanted")
        ranked = store(ranked, "near-places")
        full = ranked.where("rank = wanted").select("centre")
        last = width == CELL_WIDTHS_M[-1]
        found.append(ranked if last else ranked.join(full, "centre", "left_semi"))
        left = left if last else store(left.join(full, "centre", "left_anti"), "centres")
    if not found:
        return centres.sparkSession.createDataFrame([], "centre string, rank int, place string, distance_m bigint")
    return reduce(DataFrame.unionByName, found).select("centre", F.col("rank").cast("int").alias("rank"), "place", "distance_m")
