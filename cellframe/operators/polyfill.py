"""Polygon features to H3 cells (centre containment), as Spark jobs.

The fill is split so that no single feature lands in one task:

1. ``polygon_parts`` decodes each feature's WKB into one row per polygon part.
2. Each part is covered by coarse cells (padded so that every fine cell whose
   centre can fall in the part has its ancestor in the cover); one row per
   (part, cover cell) is emitted, with only the edges that matter there, and the
   rows are hash-repartitioned, which spreads a huge feature over many tasks.
3. Each cover row lists its descendants whose centres lie inside the part.
   A cover cell whose centre is far from every ring emits all or none of its
   descendants without testing them. Every fine cell is emitted only by its
   own ancestor, so a part never yields a cell twice.

A step of over 180 degrees between two vertices means that a part crosses the
180th meridian. Such a part is cut there first, and its pieces are filled.

Attributes never travel through the fill: the result is (ids, part, cell) and
callers join attributes back by id. ``fill_arrays`` keeps the cells of a cover in
one row, which makes such a join or a grouping by part far smaller.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellframe.functions import cells as C
from cellframe.functions import geom as G
from cellframe.functions import hexgrid as hg
from cellframe.functions import rings as R

BATCH_BYTES, BATCH_ROWS = 16 << 20, 10_000
CELLS_AT_ONCE = 1 << 17
PARTS_AT_ONCE = 256
# A cover is at most so many levels coarser than the cells that fill it.
COVER_LEVELS = 5

PART_FIELDS = [
    T.StructField("part", T.IntegerType()),
    T.StructField("n_rings", T.IntegerType()),
    T.StructField("n_vertices", T.IntegerType()),
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
    T.StructField("part_wkb", T.BinaryType()),
]


def geometry_column(df: DataFrame) -> str:
    """The first column named shape, geometry or geom in any letter case."""
    for name in df.columns:
        if name.lower() in ("shape", "geometry", "geom"):
            return name
    raise ValueError("no geometry column (shape, geometry or geom) in " + ", ".join(df.columns))


def polygon_parts(df: DataFrame, id_cols, geom_col: str | None = None, turned: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """One row per polygon part of every non-null, non-empty geometry.

    A POLYGON is one part; a MULTIPOLYGON has one per member, numbered from 1
    in stored order. part_wkb is the part as a little-endian WKB POLYGON.
    ``turned`` gives each ring in longitude and latitude where it has other coordinates.
    """
    id_cols = list(id_cols)
    geom_col = geom_col or geometry_column(df)
    src = df.select(*id_cols, F.col(geom_col).alias("__g"))
    id_fields = [src.schema[c] for c in id_cols]
    schema = T.StructType(id_fields + PART_FIELDS)
    arrow_schema = _arrow_schema(schema)

    def parts_of(batches):
        for batch in batches:
            cols = {c: batch.column(c).to_pylist() for c in id_cols}
            geoms = batch.column("__g").to_pylist()
            out = {f.name: [] for f in schema.fields}
            for row, g in enumerate(geoms):
                if g is None:
                    continue
                _, parts = G.parse_wkb(g)
                for pno, rings in enumerate(parts, start=1):
                    if not rings or len(rings[0]) == 0:
                        continue
                    rings = [turned(r) if turned else r for r in rings]
                    allv = np.concatenate(rings)
                    for c in id_cols:
                        out[c].append(cols[c][row])
                    out["part"].append(pno)
                    out["n_rings"].append(len(rings))
                    out["n_vertices"].append(int(sum(len(r) for r in rings)))
                    out["xmin"].append(float(allv[:, 0].min()))
                    out["ymin"].append(float(allv[:, 1].min()))
                    out["xmax"].append(float(allv[:, 0].max()))
                    out["ymax"].append(float(allv[:, 1].max()))
                    out["part_wkb"].append(G.polygon_wkb(rings))
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return src.mapInArrow(parts_of, schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    mapping = {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64(),
        T.StringType: pa.string(), T.BinaryType: pa.binary(), T.BooleanType: pa.bool_(),
        T.FloatType: pa.float32(), T.ShortType: pa.int16(),
    }
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            fields.append(pa.field(f.name, pa.list_(mapping[type(f.dataType.elementType)])))
        else:
            fields.append(pa.field(f.name, mapping[type(f.dataType)]))
    return pa.schema(fields)


def sized_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows with a `part_wkb` as Arrow batches of a bounded number of bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row["part_wkb"])
        if size > BATCH_BYTES or len(held) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema=schema)


def part_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of Arrow batches in lists of bounded length."""
    for batch in batches:
        for at in range(0, batch.num_rows, PARTS_AT_ONCE):
            yield batch.slice(at, PARTS_AT_ONCE).to_pylist()


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows by key over many tasks.

    Parts and covers are tiny but each takes long and expands into many rows, so
    neither the files that they come from nor adaptive coalescing may set the number of tasks.
    """
    spark = rows.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *keys)


def cover_resolution(res: int, width_deg: float, height_deg: float, lat: float) -> int:
    """Coarse level for covering a part: cells about the part's size.

    Bounded to 1..COVER_LEVELS levels above the fill level so that a cover row holds at
    most 7^5 descendants and a part has a moderate number of cover rows.
    """
    km = max(width_deg * max(0.05, math.cos(math.radians(lat))), height_deg) * G.KM_PER_DEG
    rc = res - 1
    while rc > max(0, res - COVER_LEVELS) and G.EDGE_KM[rc - 1] <= km:
        rc -= 1
    return max(0, rc)


def fill_parts(parts: DataFrame, res: int, id_cols, res_col: str | None = None,
               count_only: bool = False) -> DataFrame:
    """Cells (centre inside the outer ring, outside holes) of every part.

    `parts` is the output of ``polygon_parts``. With `res_col` each part is
    filled at the resolution in that column instead of `res`. Returns
    (ids, part, res, cell); with count_only, (ids, part, res, cells) rows whose
    cells sum to the part's cell count, without listing the cells.

    What lies well inside a part leaves the Python workers as coarser cells, so
    their work follows the length of the borders; Spark lists the descendants.
    """
    if count_only:
        return _filled(parts, res, id_cols, res_col, count_only=True)
    merged = _filled(parts, res, id_cols, res_col, merged=True).select(*id_cols, "part", "res", F.explode("cells").alias("cell"))
    return C.with_descendants(merged, "cell", "res", COVER_LEVELS)


def fill_arrays(parts: DataFrame, res: int, id_cols, res_col: str | None = None) -> DataFrame:
    """(ids, part, res, cells): the cells of ``fill_parts`` in arrays of bounded length, at times several for a part.

    The cells of an array have one ancestor at a coarser resolution, so their resolution-0 cell is the same.
    """
    return _filled(parts, res, id_cols, res_col)


def _cover_rows(parts: DataFrame, res: int, id_cols: list[str], res_col: str | None = None) -> DataFrame:
    """(ids, part, __res, cover, part_wkb): the coarse cells that cover each part, with the edges that matter there."""
    res_expr = F.col(res_col).cast("int") if res_col else F.lit(res)
    src = parts.select(*id_cols, "part", res_expr.alias("__res"), "xmin", "ymin", "xmax", "ymax", "part_wkb")
    cover_schema = T.StructType([src.schema[c] for c in id_cols] + [
        T.StructField("part", T.IntegerType()),
        T.StructField("__res", T.IntegerType()),
        T.StructField("cover", T.LongType()),
        T.StructField("part_wkb", T.BinaryType()),
    ])
    cover_arrow = _arrow_schema(cover_schema)

    def covers(batches):
        def level(row, box):
            return cover_resolution(row["__res"], box[2] - box[0], box[3] - box[1], (box[1] + box[3]) / 2.0)

        def rows():
            for some in part_rows(batches):
                for row, cell, near in R.around_parts([row for row in some if row["__res"] is not None], level):
                    yield {**{c: row[c] for c in id_cols}, "part": row["part"], "__res": row["__res"], "cover": cell, "part_wkb": near}
        return sized_batches(rows(), cover_arrow)

    return spread(src, *id_cols, "part").mapInArrow(covers, cover_schema)


def _filled(parts: DataFrame, res: int, id_cols, res_col: str | None, count_only: bool = False, merged: bool = False) -> DataFrame:
    id_cols = list(id_cols)
    cover_rows = _cover_rows(parts, res, id_cols, res_col)
    id_fields = [cover_rows.schema[c] for c in id_cols]
    shared = spread(cover_rows, *id_cols, "part", "cover")

    out_schema = T.StructType(id_fields + [
        T.StructField("part", T.IntegerType()),
        T.StructField("res", T.IntegerType()),
        T.StructField("cells", T.LongType() if count_only else T.ArrayType(T.LongType())),
    ])
    out_arrow = _arrow_schema(out_schema)

    def fill(batches):
        for batch in batches:
            cover, level = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cover", "__res"))
            for rows in _alike(cover, level, batch.column("part_wkb")):
                parts_ = [(G.parse_wkb(w)[1] or [[]])[0] for w in batch.column("part_wkb").take(pa.array(rows)).to_pylist()]
                owner, cells = fill_covers(cover[rows], int(level[rows[0]]), parts_, count_only, merged)
                if not count_only:
                    counts = np.bincount(owner, minlength=len(rows))
                    cells, owner = cells[np.argsort(owner, kind="stable")], np.flatnonzero(counts)
                    cells = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts[owner])).astype(np.int32), cells)
                if len(cells):
                    columns = [batch.column(c).take(pa.array(rows[owner])) for c in [*id_cols, "part", "__res"]]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(cells) if count_only else cells], schema=out_arrow)

    return shared.mapInArrow(fill, out_schema)


def held_cells(parts: DataFrame, res: int, id_cols, within: DataFrame) -> DataFrame:
    """(ids, cell, part_wkb): how each part lies on the cells at `res`, where ``within`` has them or their ancestors in its column `cover`.

    A cell that is wholly inside has no part_wkb and may be coarser, standing for all
    its descendants. One at `res` that a border may cross has the edges that matter there.
    """
    id_cols = list(id_cols)
    covers = _cover_rows(parts, res, id_cols).join(within, "cover", "left_semi")
    schema = T.StructType([covers.schema[c] for c in id_cols] + [T.StructField("cell", T.LongType()), T.StructField("part_wkb", T.BinaryType())])
    arrow = _arrow_schema(schema)

    def held(batches):
        def rows():
            for batch in batches:
                cover, level = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cover", "__res"))
                ids = batch.select(id_cols).to_pylist()
                for some in _alike(cover, level, batch.column("part_wkb")):
                    wkb = batch.column("part_wkb").take(pa.array(some)).to_pylist()
                    borders: list[tuple[np.ndarray, np.ndarray]] = []
                    inside = fill_covers(cover[some], res, [(G.parse_wkb(w)[1] or [[]])[0] for w in wkb], merged=True, borders=borders)
                    for k, cell in zip(*(column.tolist() for column in inside)):
                        yield {**ids[some[k]], "cell": cell, "part_wkb": b""}
                    owner, cells = (np.concatenate(column) for column in zip(*borders)) if borders else inside
                    for k in np.unique(owner) if borders else ():
                        for cell, near in R.around_cells(wkb[k], cells[owner == k]):
                            yield {**ids[some[k]], "cell": cell, "part_wkb": near}
        return sized_batches(rows(), arrow)

    found = spread(covers, *id_cols, "part", "cover").mapInArrow(held, schema)
    return found.withColumn("part_wkb", F.when(F.length("part_wkb") > 0, F.col("part_wkb")))


def _alike(cover: np.ndarray, res: np.ndarray, wkb: pa.Array) -> Iterator[np.ndarray]:
    """Rows whose covers have one resolution and are filled at one, with a bounded number of descendants and vertices together."""
    if not len(cover):
        return
    levels = hg.cell_resolution(cover)
    order = np.lexsort((levels, res))
    cost = 7 ** (res - levels).astype(np.int64) + pc.binary_length(wkb).to_numpy(zero_copy_only=False) // 16
    blocks = np.cumsum(cost[order]) // CELLS_AT_ONCE
    keys = np.column_stack([levels[order], res[order], blocks])
    yield from np.split(order, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)


def fill_covers(covers: np.ndarray, res: int, parts: list[R.Part], count_only: bool = False, merged: bool = False,
                borders: list[tuple[np.ndarray, np.ndarray]] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Descendants at `res` of each cover cell whose centres are inside the part beside it, with the position of their cover.

    The covers have one resolution. All are refined together, level by level: cells
    whose centre is farther than their descendants' reach from every ring edge are
    wholly inside (all descendants emitted) or wholly outside (dropped); the rest
    split. With count_only there is one number for each cover instead. With merged, a
    coarser cell stands for all its descendants, unless it is a pentagon. With a list for
    borders, cells at `res` that an edge comes near go there, whatever their centres.
    """
    edges = G.RingEdges(parts)
    level = int(hg.cell_resolution(covers[:1])[0])
    cells, owner, found, counts = covers, np.arange(len(covers)), [], np.zeros(len(covers))
    while len(cells):
        lat, lng = hg.cell_to_latlng(cells)
        if level == res and borders is None:
            whole = edges.hold(lng, lat, owner)
            near = np.zeros(len(cells), dtype=bool)
        else:
            lon_scale = np.maximum(0.05, np.cos(np.radians(lat)))
            reach = G.REACH_EDGES * G.EDGE_KM[level] / G.KM_PER_DEG
            # a cell over the 180th meridian has descendants on its other side, and planar distances
            # mislead next to a pole and in the largest cells, so none of these is ever far
            near = edges.near(lng, lat, owner, lon_scale, reach) | (np.abs(lng) + reach / lon_scale >= 180) | (np.abs(lat) >= 80) | (level == 0)
            whole = ~near
            whole[whole] = edges.hold(lng[whole], lat[whole], owner[whole])
        inner = G.descendant_counts(cells[whole], res) if level < res else np.ones(int(whole.sum()), dtype=np.int64)
        if count_only:
            counts += np.bincount(owner[whole], inner, len(covers))
        else:
            held, holder = cells[whole], owner[whole]
            if merged or level == res:
                as_is = inner == 7 ** (res - level)
                found.append((holder[as_is], held[as_is]))
                held, holder, inner = held[~as_is], holder[~as_is], inner[~as_is]
            found.append((np.repeat(holder, inner), G.children(held, res)[1]))
        if level == res and borders is not None:
            borders.append((owner[near], cells[near]))
        if level == res or not near.any():
            break
        owner = np.repeat(owner[near], G.descendant_counts(cells[near], level + 1))
        cells = G.children(cells[near], level + 1)[1]
        level += 1
    if count_only:
        return np.arange(len(covers)), counts.astype(np.int64)
    return tuple(np.concatenate(columns) for columns in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _fill_one(cover, res, rings, hg, count_only=False):
    """Descendants at `res` of cover cells of one resolution whose centres are inside one part, or their number."""
    cells = fill_covers(cover, res, [rings] * len(cover), count_only)[1]
    return int(cells.sum()) if count_only else cells
