"""Geometry repair, tiles and GeoJSON on small polygons and on the given tables."""

import json

import numpy as np
from pyspark.sql import functions as F

from cellframe.functions import geom as G
from cellframe.functions import rings as R
from cellframe.operators.tiling import thin_tiles, tile_box, tile_features
from cellframe.plans import publishing
from cellframe.sources.geojson import read_features, write_collections
from cellframe.sources.tables import output_path, read_table

BOW_TIE = np.array([[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]], float)


def square(x, y, size):
    return np.array([[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]], float)


def covered(parts, x, y):
    return np.any([G.points_in_part(x, y, rings) for rings in parts], axis=0) if parts else np.zeros(len(x), bool)


def area(parts):
    return sum(G.ring_area(rings[0]) - sum(map(G.ring_area, rings[1:])) for rings in parts)


def test_mending_keeps_the_covered_ground():
    rng = np.random.default_rng(1)
    x, y = rng.uniform(-1, 4, (2, 5000))
    star = np.array([[np.cos(a), np.sin(a)] for a in np.arange(6) * 4 * np.pi / 5])  # winds twice round its middle
    scribble = rng.uniform(0, 3, (12, 2))
    for ring in (BOW_TIE, star, scribble, square(0, 0, 1)[:-1]):
        parts = R.mend_part([ring])
        assert not any(R.rings_cross(part) for part in parts)
        assert (covered(parts, x, y) == G.points_in_ring(x, y, ring)).all()
    assert len(R.mend_part([BOW_TIE])) == 2
    assert R.mend_part([np.array([[0, 0], [1, 1], [0, 0]], float)]) == []


def test_repair_of_areas(spark, tables_root):
    areas = read_table(spark, f"{tables_root}/sf0.1", "areas")
    rows = publishing.area_geometry_repair(spark, f"{tables_root}/sf0.1").join(areas.select("fid", F.col("geom").alias("old")), "fid").collect()
    assert len(rows) == areas.count()
    assert {r.status for r in rows} >= {"valid", "repaired", "missing"}
    rng = np.random.default_rng(2)
    for r in rows:
        before, after = G.parse_wkb(r.old)[1], G.parse_wkb(r.geom)[1]
        assert (r.status == "missing") == (not before)
        if r.status == "repaired":
            west, south, east, north = G.bbox_of(before)
            x, y = rng.uniform(west, east, 200), rng.uniform(south, north, 200)
            assert (covered(before, x, y) == covered(after, x, y)).all()


def test_antimeridian():
    east = square(175, 0, 10)
    crossing = np.column_stack([(east[:, 0] + 180) % 360 - 180, east[:, 1]])
    halves = R.split_antimeridian([[crossing]])
    assert sorted((r[0][:, 0].min(), r[0][:, 0].max()) for r in halves) == [(-180, -175), (175, 180)]
    same = [[square(0, 0, 1), square(0.2, 0.2, 0.1)]]
    assert R.split_antimeridian(same)[0] is same[0]
    assert R.split_antimeridian([]) == []


def test_tiles_share_out_each_polygon(spark):
    shapes = {1: [[square(-10, 20, 30), square(0, 30, 5)]], 2: [[square(1, 1, 0.01)], [square(-100, -40, 3)]], 3: [[BOW_TIE]]}
    rows = [(k, bytearray(G.multipolygon_wkb(parts))) for k, parts in shapes.items()] + [(4, None), (5, bytearray(G.polygon_wkb([])))]
    tiles = tile_features(spark.createDataFrame(rows, "fid long, geom binary"), "fid", 8).collect()
    assert len({(t.fid, t.zoom, t.x, t.y) for t in tiles}) == len(tiles)
    assert {t.fid for t in tiles} == {1, 2, 3}
    for k, want in ((1, 900 - 25), (2, 9.0001), (3, 2)):
        for zoom in range(9):
            pieces = [t for t in tiles if (t.fid, t.zoom) == (k, zoom)]
            assert np.isclose(sum(area(G.parse_wkb(t.geom)[1]) for t in pieces), want)
            for t in pieces:
                (west, south), (east, north) = tile_box(zoom, t.x, t.y)
                box = G.bbox_of(G.parse_wkb(t.geom)[1])
                assert west <= box[0] and south <= box[1] and east >= box[2] and north >= box[3]


def test_thinning_takes_from_dense_squares(spark):
    counts = {0: 40, 1: 3, 2: 20, 3: 1}
    rows = [(100 * q + k, 5, 1, 1, q) for q, n in counts.items() for k in range(n)] + [(k, 5, 2, 1, 7) for k in range(4)]
    pieces = spark.createDataFrame(rows, "fid long, zoom int, x int, y int, square int")

    def kept(budget):
        return {(r.x, r.square): r["count"] for r in thin_tiles(pieces, "fid", budget).groupBy("x", "square").count().collect()}

    assert kept(64) == {(1, 0): 40, (1, 1): 3, (1, 2): 20, (1, 3): 1, (2, 7): 4}
    assert kept(25) == {(1, 0): 10, (1, 1): 3, (1, 2): 11, (1, 3): 1, (2, 7): 4}
    assert kept(2) == {(1, 3): 1, (1, 1): 1, (2, 7): 2}


def test_zooms_are_added_while_tiles_are_full(spark):
    near = [(k, bytearray(G.polygon_wkb([square(10 + k * 0.5, 10, 0.1)]))) for k in range(8)]
    tiles = publishing.thinned_pyramid(spark.createDataFrame(near, "fid long, geom binary"), "fid", 2, 4, 12)
    per_tile = tiles.groupBy("zoom", "x", "y").count().collect()
    assert max(r["count"] for r in per_tile) <= 2
    last = max(r.zoom for r in per_tile)
    assert 4 < last < 12 and tiles.where(F.col("zoom") == last).select("fid").distinct().count() == 8


def test_area_features_keep_every_value(spark, tables_root):
    for name in ("sf0.01", "odd"):
        got = publishing.area_geojsonseq_export(spark, f"{tables_root}/{name}")
        want = read_table(spark, f"{tables_root}/{name}", "areas").select(*got.columns[:-1], F.col("geom").alias("geometry"))
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_collections_are_whole_files(spark):
    path = output_path(spark, "collections", "test")
    rows = [(1, "a \"b\"\n", bytearray(G.point_wkb(1.5, 2))), (2, None, bytearray(G.polygon_wkb([square(3, 4, 1)]))), (3, "c", None)]
    table = spark.createDataFrame(rows, "id int, name string, shape binary").coalesce(1)
    write_collections(table, path, "shape", ["id", "name"], bbox=True)
    files = [json.loads(r.value) for r in spark.read.text(path, wholetext=True).collect()]
    assert [f["bbox"] for f in files] == [[1.5, 2, 4, 5]] and [len(f["features"]) for f in files] == [3]
    got = read_features(spark, path, "id int, name string").select("properties.*", "geometry")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, table.collect()))


def test_zoom_bands(spark, tables_root):
    got = {(r.subtype, r.minzoom, r.maxzoom) for r in publishing.zoom_band_merge(spark, f"{tables_root}/sf0.01").collect()}
    assert got == {(level, *band) for level, band in publishing.ZOOM_BANDS.items()}
