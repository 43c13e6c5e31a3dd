"""Polygon pairs that share a point: crossing, touching, nested, in holes and apart."""

import numpy as np

from cellframe.functions import geom as G
from cellframe.operators.intersections import intersecting_pairs
from cellframe.operators.spatial import points_in_polygons


def square(x, y, size):
    return np.array([[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]], float)


def test_pairs(spark):
    wkb = lambda *rings: bytearray(G.polygon_wkb(list(rings)))
    small = spark.createDataFrame([(1, wkb(square(0, 0, 1))), (2, wkb(square(5, 5, 0.2))), (3, None)], "area_id int, geom binary")
    large = [
        (10, wkb(square(0.5, 0.5, 3))), (11, wkb(square(1, 1, 1))), (12, wkb(square(1, 0.2, 0.5))), (13, wkb(square(-9, -9, 30))),
        (14, wkb(square(4, 4, 3), square(4.5, 4.5, 1))), (15, wkb(square(1.01, 0, 1))), (16, wkb(square(0.2, 0.2, 0.1))), (17, None),
        (18, bytearray(G.multipolygon_wkb([[square(20, 20, 1)], [square(5.1, 5.1, 9)]]))), (19, bytearray(G.polygon_wkb([]))),
    ]
    got = {(r.area_id, r.fid) for r in intersecting_pairs(small, "area_id", spark.createDataFrame(large, "fid long, geom binary"), "fid").collect()}
    assert got == {(1, 10), (1, 11), (1, 12), (1, 13), (1, 16), (2, 13), (2, 18)}


def test_point_on_a_shared_edge_matches_once(spark):
    two = bytearray(G.multipolygon_wkb([[square(0, 0, 1)], [square(1, 0, 1)]]))
    polygons = spark.createDataFrame([(1, two)], "area_id int, geom binary")
    points = spark.createDataFrame([(1.0, 0.5), (1.0, 0.5), (0.5, 0.5), (3.0, 0.5)], "x double, y double")  # one row repeated
    got = points_in_polygons(points, "x", "y", polygons, ["area_id"], boundary=True)
    assert got.columns == ["x", "y", "area_id"] and sorted(r.x for r in got.collect()) == [0.5, 1.0, 1.0]
