"""Pairs of polygons that share at least one point."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.functions import geom as G
from cellframe.operators.polyfill import polygon_parts

TILE_DEG = 0.5
EDGE_PAIRS_AT_ONCE = 1 << 21


def edges_touch(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether any edge of one closed ring meets an edge of another, end points included."""
    edges = lambda ring: np.hstack([ring[:-1], ring[1:]])
    low = lambda e: np.minimum(e[:, :2], e[:, 2:])
    high = lambda e: np.maximum(e[:, :2], e[:, 2:])
    a, b = edges(a), edges(b)
    a = a[((high(a) >= low(b).min(axis=0)) & (low(a) <= high(b).max(axis=0))).all(axis=1)]
    side = lambda e, x, y: np.sign((e[..., 2] - e[..., 0]) * (y - e[..., 1]) - (e[..., 3] - e[..., 1]) * (x - e[..., 0]))
    step = max(1, EDGE_PAIRS_AT_ONCE // len(b)) if len(b) else 1
    for k in range(0, len(a), step):
        p, q = a[k : k + step, None], b[None]
        near = ((np.maximum(p[..., :2], p[..., 2:]) >= np.minimum(q[..., :2], q[..., 2:])) & (np.minimum(p[..., :2], p[..., 2:]) <= np.maximum(q[..., :2], q[..., 2:]))).all(axis=-1)
        crossing = (side(p, q[..., 0], q[..., 1]) * side(p, q[..., 2], q[..., 3]) <= 0) & (side(q, p[..., 0], p[..., 1]) * side(q, p[..., 2], p[..., 3]) <= 0)
        if (near & crossing).any():
            return True
    return False


def parts_intersect(a: list[np.ndarray], b: list[np.ndarray]) -> bool:
    """Whether two polygon parts (outer ring, then holes) share a point; touching counts.

    Where no edges meet, one part lies inside the other, in one of its holes, or apart.
    """
    if any(edges_touch(r, s) for r in a for s in b):
        return True
    inside = lambda ring, part: bool(G.points_in_part(ring[:1, 0], ring[:1, 1], part, boundary=True)[0])
    return inside(a[0], b) or inside(b[0], a)


def tiles(low: str, high: str):
    return F.explode(F.sequence(F.floor(F.col(low) / TILE_DEG), F.floor(F.col(high) / TILE_DEG)))


def intersecting_pairs(small: DataFrame, small_id: str, large: DataFrame, large_id: str) -> DataFrame:
    """Distinct (small_id, large_id) whose polygons (column `geom`) share a point.

    `small` is a table that stays small. Only boxes are joined, on the tiles that
    they touch; then each large polygon is read once, together with the small
    ones near it. Null and empty geometries intersect nothing.
    """
    boxes = lambda rows, key: polygon_parts(rows.select(key, "geom"), [key])
    near = lambda rows, *keep: rows.select("*", tiles("xmin", "xmax").alias("tx")).select("*", tiles("ymin", "ymax").alias("ty")).select(*keep, "tx", "ty", "xmin", "xmax", "ymin", "ymax")
    s, b = near(boxes(small, small_id), small_id).alias("s"), near(boxes(large, large_id), large_id).alias("b")
    overlap = (F.col("s.xmin") <= F.col("b.xmax")) & (F.col("b.xmin") <= F.col("s.xmax")) & (F.col("s.ymin") <= F.col("b.ymax")) & (F.col("b.ymin") <= F.col("s.ymax"))
    pairs = s.join(b, ["tx", "ty"]).where(overlap).select(small_id, large_id).distinct()
    others = pairs.join(small.select(small_id, F.col("geom").alias("other")), small_id).groupBy(large_id).agg(F.collect_list(F.struct(small_id, "other")).alias("others"))

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, geom, near_by in zip(batch[large_id], batch["geom"], batch["others"]):
                parts = G.parse_wkb(geom)[1]
                found += [(o[small_id], key) for o in near_by if any(parts_intersect(p, q) for p in parts for q in G.parse_wkb(o["other"])[1])]
            yield pd.DataFrame(found, columns=[small_id, large_id])

    schema = f"{small_id} {small.schema[small_id].dataType.simpleString()}, {large_id} {large.schema[large_id].dataType.simpleString()}"
    return large.select(large_id, "geom").join(others, large_id).mapInPandas(test, schema)
