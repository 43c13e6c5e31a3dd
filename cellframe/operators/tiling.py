"""Polygons on web-mercator tiles: clipping through a tile pyramid, and thinning full tiles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellframe.functions import geom as G
from cellframe.functions import rings as R

# Zoom at which a feature's pieces are spread over the cluster before they are cut further.
SPREAD_ZOOM = 6
ROWS_AT_ONCE = 1000
# Squares a side of the grid on which the features of a tile are counted.
GRID = 8

TILE_COLUMNS = ["zoom", "x", "y", "square", "geom"]

Piece = tuple[int, int, int, list]


def tile_box(zoom: int, x: int, y: int) -> tuple[tuple[float, float], tuple[float, float]]:
    """South-west and north-east corner of a tile in degrees."""
    lon = lambda i: i / 2**zoom * 360 - 180
    lat = lambda j: math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * j / 2**zoom))))
    return (lon(x), lat(y + 1)), (lon(x + 1), lat(y))


def descend(piece: Piece, to_zoom: int) -> Iterator[Piece]:
    """A piece of a feature and its pieces on all finer tiles down to `to_zoom`."""
    todo = [piece]
    while todo:
        zoom, x, y, parts = todo.pop()
        yield zoom, x, y, parts
        for i, j in ((0, 0), (1, 0), (0, 1), (1, 1)) if zoom < to_zoom else ():
            child = zoom + 1, 2 * x + i, 2 * y + j
            inside = R.clip_parts(parts, *tile_box(*child))
            if inside:
                todo.append((*child, inside))


def square_of(zoom: int, x: int, y: int, parts: list) -> int:
    """The square of the tile's grid that holds the middle of a piece."""
    low, high = tile_box(zoom, x, y)
    west, south, east, north = G.bbox_of(parts)
    column, row = ((mid - lo) / (hi - lo) for mid, lo, hi in zip(((west + east) / 2, (south + north) / 2), low, high))
    return min(int(row * GRID), GRID - 1) * GRID + min(int(column * GRID), GRID - 1)


def tile_frames(pieces: Iterator[tuple], key: str) -> Iterator[pd.DataFrame]:
    """(key, piece) pairs as frames of a bounded number of rows."""
    while rows := [(k, *piece[:3], square_of(*piece), G.multipolygon_wkb(piece[3])) for k, piece in islice(pieces, ROWS_AT_ONCE)]:
        yield pd.DataFrame(rows, columns=[key, *TILE_COLUMNS])


def tile_schema(rows: DataFrame, key: str) -> str:
    return f"{key} {rows.schema[key].dataType.simpleString()}, zoom int, x int, y int, square int, geom binary"


def cut_further(pieces: DataFrame, key: str, from_zoom: int, to_zoom: int) -> DataFrame:
    """The pieces together with those that the ones of `from_zoom` give on finer tiles, down to `to_zoom`."""
    def cut(batches):
        def found():
            for batch in batches:
                for k, zoom, x, y, wkb in zip(*(batch[c] for c in (key, "zoom", "x", "y", "geom"))):
                    piece = zoom, x, y, G.parse_wkb(wkb)[1]
                    yield from ((k, p) for p in (descend(piece, to_zoom) if zoom == from_zoom else [piece]))
        return tile_frames(found(), key)

    # few small rows come in and many come out, so the number of tasks must not follow the input's size
    session = pieces.sparkSession
    tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), 4 * session.sparkContext.defaultParallelism)
    return pieces.repartition(tasks, key, "zoom", "x", "y").mapInPandas(cut, tile_schema(pieces, key))


def tile_features(polygons: DataFrame, key: str, max_zoom: int, geometry: str = "geom") -> DataFrame:
    """(key, zoom, x, y, square, geom): each polygon clipped to every tile of zooms 0 to `max_zoom` that it shares an area with.

    Each zoom is cut from the pieces of the one above. Pieces of a large feature
    are spread over tasks on the way. Self-crossing rings are mended first; null
    and empty geometries have no tiles.
    """
    def cut(batches):
        def found():
            for batch in batches:
                for k, wkb in zip(batch[key], batch["geom"]):
                    parts = [good for part in R.split_antimeridian(G.parse_wkb(wkb)[1]) for good in R.mend_part(part)]
                    world = R.clip_parts(parts, *tile_box(0, 0, 0))
                    if world:
                        yield from ((k, piece) for piece in descend((0, 0, 0, world), min(SPREAD_ZOOM, max_zoom)))
        return tile_frames(found(), key)

    top = polygons.select(key, F.col(geometry).alias("geom")).mapInPandas(cut, tile_schema(polygons, key))
    return cut_further(top, key, SPREAD_ZOOM, max_zoom) if max_zoom > SPREAD_ZOOM else top


def thin_tiles(pieces: DataFrame, key: str, budget: int) -> DataFrame:
    """The pieces that stay when no tile may hold more than `budget`; the densest places lose theirs first.

    Every square of a tile's grid keeps all its pieces up to a level that is
    the same over the tile, and those with the smallest keys beyond it. The level
    comes from counts by square, so the pieces of a full tile never meet in one task.
    """
    tile = ["zoom", "x", "y"]
    squares = pieces.groupBy(*tile, "square").agg(F.count(F.lit(1)).alias("n"))
    rising = Window.partitionBy(*tile).orderBy("n", "square")
    whole = Window.partitionBy(*tile)
    # in rising order of n, what the squares before one leave is shared by it and those after it
    free = F.lit(budget) - F.sum("n").over(rising.rowsBetween(Window.unboundedPreceding, 0)) + F.col("n")
    shares = squares.select("*", free.alias("free"), F.row_number().over(rising).alias("place"), F.count(F.lit(1)).over(whole).alias("squares")) \
        .withColumn("sharing", F.col("squares") - F.col("place") + 1)
    short = F.col("free") < F.col("n") * F.col("sharing")
    shares = shares.withColumn("first", F.min(F.when(short, F.struct("place", "free", "sharing"))).over(whole))
    level, rest = F.floor(F.col("first.free") / F.col("first.sharing")), F.col("first.free") % F.col("first.sharing")
    beyond = F.col("place") - F.col("first.place")
    quota = F.when(beyond >= 0, level + (beyond < rest).cast("int")).otherwise(F.col("n"))
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy(*tile, "square").orderBy(key))).where(F.col("rank") <= budget)
    return ranked.join(shares.select(*tile, "square", quota.alias("quota")), [*tile, "square"]).where("rank <= quota").select(*pieces.columns)
