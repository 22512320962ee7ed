"""Planar point-in-polygon and point-in-cell joins, implemented as equi-joins on a grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import explode_literals
from tallyhouse.operators.joins import broadcast_if_small, join_lookup, input_size_bytes

BAND_DEGREES = 2.0


def points_in_polygons(points: DataFrame, polygons: DataFrame, key: str) -> DataFrame:
    """Join each point (``lon``, ``lat``) to the ``key`` of every polygon whose ``ring`` strictly contains it.

    Uses ray casting: a point is inside if an eastward ray crosses the ring an odd number of times. Only edges
    at the point's latitude can be crossed, so edges are grouped into latitude bands and a point joins one band.
    """
    ring = F.col("ring")
    edges = F.transform(
        ring,
        lambda start, i: F.struct(
            start.alias("a"), ring[(i + 1) % F.size(ring)].alias("b")
        ),
    )
    bands = (
        polygons.select(key, F.inline(edges))
        .withColumn(
            "_band", F.explode(F.sequence(_band(F.col("a.lat")), _band(F.col("b.lat"))))
        )
        .groupBy(key, "_band")
        .agg(
            F.collect_list(F.struct("a", "b")).alias("_edges"),
            F.min(F.least("a.lon", "b.lon")).alias("_west"),
            F.max(F.greatest("a.lon", "b.lon")).alias("_east"),
        )
    )
    bands = broadcast_if_small(bands, input_size_bytes(polygons) * 180 / BAND_DEGREES)
    is_inside = (F.size(F.filter("_edges", _ray_crosses_edge)) % 2 == 1) & ~F.exists(
        "_edges", _is_on_edge
    )
    return (
        points.withColumn("_band", _band(F.col("lat")))
        .join(bands, "_band")
        .filter(F.col("lon").between(F.col("_west"), F.col("_east")) & is_inside)
        .select(key, *points.columns)
    )


def points_in_cells(points: DataFrame, cells: DataFrame, cell_size: float) -> DataFrame:
    """Join points (``lon``, ``lat``) to the square cells (``west``, ``south``) that strictly contain them.

    Cells need not be grid-aligned: a containing cell's corner lies in the point's own grid square or in a
    neighbour to the west, south or southwest, so each point probes those four.
    """
    lon = F.col("lon")
    lat = F.col("lat")
    west = F.col("west")
    south = F.col("south")
    probes = (
        points.withColumn("_x", explode_literals([0, 1]))
        .withColumn("_y", explode_literals([0, 1]))
        .withColumns(
            {
                "_x": F.floor(lon / cell_size) - F.col("_x"),
                "_y": F.floor(lat / cell_size) - F.col("_y"),
            }
        )
    )
    gridded = cells.withColumns(
        {"_x": F.floor(west / cell_size), "_y": F.floor(south / cell_size)}
    )
    contains = (
        (west < lon)
        & (lon < west + cell_size)
        & (south < lat)
        & (lat < south + cell_size)
    )
    return join_lookup(probes, gridded, ["_x", "_y"], "inner", condition=contains).drop(
        "_x", "_y", "west", "south"
    )


def _band(lat: Column) -> Column:
    return F.floor(lat / BAND_DEGREES)


def _edge_orientation(edge: Column) -> Column:
    """Return the cross product: positive if the point is left of the directed edge, 0 if it is collinear."""
    a, b = edge["a"], edge["b"]
    return (b["lon"] - a["lon"]) * (F.col("lat") - a["lat"]) - (b["lat"] - a["lat"]) * (
        F.col("lon") - a["lon"]
    )


def _ray_crosses_edge(edge: Column) -> Column:
    starts_above = edge["a"]["lat"] > F.col("lat")
    ends_above = edge["b"]["lat"] > F.col("lat")
    return (starts_above != ends_above) & ((_edge_orientation(edge) > 0) == ends_above)


def _is_on_edge(edge: Column) -> Column:
    a, b = edge["a"], edge["b"]
    in_lon_range, in_lat_range = (
        F.col(x).between(F.least(a[x], b[x]), F.greatest(a[x], b[x]))
        for x in ("lon", "lat")
    )
    return (_edge_orientation(edge) == 0) & in_lon_range & in_lat_range
