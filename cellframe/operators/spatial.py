"""Spatial joins between points (or cell centres) and polygons.

Both sides are binned on coarse H3 cells: a polygon part emits the bin cells
that cover its padded bounding box, a point its single bin cell. The equi-join
on the bin finds candidates (a skewed bin is split by adaptive execution), and
an exact point-in-polygon test runs over Arrow batches of candidate pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellframe.functions import cells as C
from cellframe.functions import geom as G
from cellframe.functions import rings as R
from cellframe.operators.polyfill import _arrow_schema, held_cells, part_rows, polygon_parts, sized_batches, spread
from cellframe.sources.tables import written_once


def polygon_bins(polygons: DataFrame, id_cols, bin_res: int, geom_col: str | None = None) -> DataFrame:
    """(ids, part, bin, part_wkb): the bin cells covering each polygon part, with the edges that matter in them."""
    id_cols = list(id_cols)
    parts = polygon_parts(polygons, id_cols, geom_col)
    src = spread(parts.select(*id_cols, "part", "xmin", "ymin", "xmax", "ymax", "part_wkb"), *id_cols, "part")
    schema = T.StructType([src.schema[c] for c in id_cols] + [
        T.StructField("part", T.IntegerType()),
        T.StructField("bin", T.LongType()),
        T.StructField("part_wkb", T.BinaryType()),
    ])
    arrow = _arrow_schema(schema)

    def bins(batches):
        def rows():
            for some in part_rows(batches):
                for row, cell, near in R.around_parts(some, lambda *_: bin_res):
                    yield {**{c: row[c] for c in id_cols}, "part": row["part"], "bin": cell, "part_wkb": near}
        return sized_batches(rows(), arrow)

    return src.mapInArrow(bins, schema)


def points_in_polygons(points: DataFrame, x: str, y: str, polygons: DataFrame, id_cols,
                       bin_res: int = 5, boundary: bool = False, geom_col: str | None = None) -> DataFrame:
    """Every (point row, polygon) pair where the point lies in the polygon.

    Inside means inside the outer ring of a part and not inside a hole; with
    boundary=True points on a ring count as inside (and as outside a hole).
    A point matching several parts of one polygon is returned once.
    Returns the point columns plus the polygon id columns.
    """
    id_cols = list(id_cols)
    bins = polygon_bins(polygons, id_cols, bin_res, geom_col)
    if boundary:  # a point can lie on an edge that two parts share
        points = points.withColumn("__row", F.monotonically_increasing_id())
    pts = points.withColumn("bin", C.point_cell(y, x, bin_res)).where(F.col("bin").isNotNull())
    matched = points_in_bins(pts, x, y, bins, id_cols, boundary)
    return matched.dropDuplicates(["__row", *id_cols]).drop("__row") if boundary else matched


def points_in_bins(points: DataFrame, x: str, y: str, bins: DataFrame, id_cols: list[str], boundary: bool = False) -> DataFrame:
    """The points of each `bin` with the ids of every part (part_wkb) of that bin which holds them."""
    pcols = [c for c in points.columns if c != "bin"]
    pairs = points.join(bins, "bin")
    schema = T.StructType([points.schema[c] for c in pcols] + [bins.schema[c] for c in id_cols])
    in_cols = pcols + id_cols + ["part_wkb"]

    def test(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            near = batch.column("part_wkb").dictionary_encode()
            parts = [(G.parse_wkb(w)[1] or [[]])[0] for w in near.dictionary.to_pylist()]
            which = near.indices.to_numpy()
            px = np.asarray(batch.column(x).to_numpy(zero_copy_only=False), dtype=np.float64)
            py = np.asarray(batch.column(y).to_numpy(zero_copy_only=False), dtype=np.float64)
            if boundary:
                keep = np.zeros(batch.num_rows, dtype=bool)
                order = np.argsort(which, kind="stable")
                for rows in np.split(order, np.flatnonzero(np.diff(which[order])) + 1):
                    keep[rows] = G.points_in_part(px[rows], py[rows], parts[which[rows[0]]], boundary=True)
            else:
                keep = G.RingEdges(parts).hold(px, py, which)
            idx = np.nonzero(keep)[0]
            if len(idx) == 0:
                continue
            sub = batch.take(pa.array(idx))
            yield pa.RecordBatch.from_arrays([sub.column(c) for c in pcols + id_cols], names=pcols + id_cols)

    return pairs.select(*in_cols).mapInArrow(test, schema)


def smallest_at_points(points: DataFrame, x: str, y: str, polygons: DataFrame, value: str,
                       bin_res: int = 7, geom_col: str | None = None) -> DataFrame:
    """The distinct points (x, y) that lie in a polygon, with the smallest `value` of the polygons there; null if all are null.

    Bins that lie wholly inside polygons are settled at once, by one row each. Then a
    point is tested only against polygons that have a border in its bin and a smaller
    value, so the work does not follow how many polygons lie over each other.
    """
    pts = written_once(points.select(x, y).distinct().withColumn("bin", C.point_cell(y, x, bin_res)).where("bin IS NOT NULL"), "binned_points")
    homes = pts.select("bin").distinct().select("bin", F.explode(F.array(*[C.parent("bin", r) for r in range(bin_res + 1)])).alias("cell"))
    homes = written_once(homes, "point_bins")
    parts = polygon_parts(polygons, [value], geom_col)
    held = written_once(held_cells(parts, bin_res, [value], homes.select(F.col("cell").alias("cover")).distinct()), "held_cells")
    whole = held.where("part_wkb IS NULL").groupBy("cell").agg(F.min(value).alias(value), F.lit(True).alias("whole"))
    settled = written_once(homes.join(whole, "cell", "left").groupBy("bin").agg(F.min(value).alias("least"), F.count("whole").alias("wholes")), "settled_bins")
    smaller = (F.col("wholes") == 0) | (F.col(value) < F.col("least")) | (F.col("least").isNull() & F.col(value).isNotNull())
    borders = held.where("part_wkb IS NOT NULL").withColumnRenamed("cell", "bin").join(settled, "bin").where(smaller).select("bin", value, "part_wkb")
    found = points_in_bins(pts, x, y, borders, [value]).unionByName(pts.join(settled.where("wholes > 0"), "bin").select(x, y, F.col("least").alias(value)))
    return found.groupBy(x, y).agg(F.min(value).alias(value))


def cells_in_polygons(cells: DataFrame, cell_col: str, polygons: DataFrame, id_cols,
                      bin_res: int = 5, geom_col: str | None = None) -> DataFrame:
    """Distinct (cell, polygon ids) where the cell's centre lies inside the polygon.

    This is membership of a cell in a polygon's fill without filling the
    polygon: only the cells present in `cells` are tested.
    """
    distinct = cells.select(F.col(cell_col).alias("__cell")).where(F.col("__cell").isNotNull()).distinct()
    centres = distinct.withColumn("__c", cell_centre(F.col("__cell")))
    centres = centres.select("__cell", F.col("__c.lat").alias("__lat"), F.col("__c.lng").alias("__lng"))
    hits = points_in_polygons(centres, "__lng", "__lat", polygons, id_cols, bin_res, geom_col=geom_col)
    return hits.select(F.col("__cell").alias(cell_col), *id_cols).distinct()


def cell_centre(col):
    """Struct (lat, lng) in degrees of a cell id column's centre (Arrow UDF, run once as in ``point_cells``)."""
    schema = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())])

    @F.pandas_udf(schema)
    def _centre(c: pd.Series) -> pd.DataFrame:
        from cellframe.functions import hexgrid as hg

        ok = ~c.isna().to_numpy()
        lat = np.full(len(c), np.nan)
        lng = np.full(len(c), np.nan)
        if ok.any():
            la, ln = hg.cell_to_latlng(c[ok].astype("int64").to_numpy())
            lat[ok] = la
            lng[ok] = ln
        return pd.DataFrame({"lat": lat, "lng": lng})

    return _centre.asNondeterministic()(col)
