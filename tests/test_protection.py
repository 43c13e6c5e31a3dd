"""Source files of other programs, and what protected areas hold, on small tables made up for the tests."""

import io
import json
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cellframe.functions import geom as G
from cellframe.functions import hexgrid as hg
from cellframe.operators.blocks import connected_cells
from cellframe.operators.flow import upstream_totals
from cellframe.operators.polyfill import fill_parts, polygon_parts
from cellframe.operators import spatial
from cellframe.operators.spatial import points_in_polygons, smallest_at_points
from cellframe.plans import occurrences, protection
from cellframe.sources import hexstore
from cellframe.sources.geojson import document_features, feature_borders, read_features
from cellframe.sources.geotiff import raster_pixels
from cellframe.sources.packed import parquet_rows

AREAS = "fid long, unit_nm string, featclass string, gap_sts string, own_type string, mang_name string, pub_access string, state_nm string, gis_acres int, geom binary"


def box(west, south, east, north):
    return np.array([[west, south], [east, south], [east, north], [west, north], [west, south]], float)


def polygon(*rings):
    return bytearray(G.polygon_wkb(list(rings)))


def area(fid, gap, *rings):
    return fid, None, "Fee", gap, "FED", "NPS", None, "CA", 1, polygon(*rings) if rings else None


@pytest.fixture
def tables(spark, tmp_path):
    """Writes tables given as (schema, rows) and returns their folder."""
    def write(**given):
        for name, (schema, rows) in given.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def files(rows):
    return "path string, content binary", [(path, bytearray(content)) for path, content in rows.items()]


def cells_in(res, *rings):
    found = G.cover_cells(rings[0][:, 0].min(), rings[0][:, 1].min(), rings[0][:, 0].max(), rings[0][:, 1].max(), res)
    lat, lng = hg.cell_to_latlng(found)
    return set(found[G.points_in_part(lng, lat, list(rings))].tolist())


# GeoJSON

def basin(k, down, ring, name):
    return {"type": "Feature", "properties": {"HYBAS_ID": k, "NEXT_DOWN": down, "NAME": name, "COAST": 0},
            "geometry": ring if ring is None else {"type": "Polygon", "coordinates": [ring.tolist()]}}


FEATURES = [basin(1, 0, box(0, 0, 1, 1), 'a "quoted" {brace}'), basin(2, 1, box(1, 0, 2, 1), "back\\slash\\"), basin(3, 1, None, None), basin(4, 9, box(5, 0, 6, 1), '"features":[')]


def layouts():
    whole = {"type": "FeatureCollection", "features": FEATURES}
    around = {"name": "features", "crs": {"list": [{"type": "Feature"}]}, "features": FEATURES, "after": [{"x": [1]}], "type": "FeatureCollection"}
    lines = [json.dumps(f, ensure_ascii=False) for f in FEATURES]
    return {
        "indented": json.dumps(whole, indent=2), "one_line": json.dumps(around, separators=(",", ":")), "lines": "\r\n".join(lines) + "\n",
        "feature_a_line": '{"type": "FeatureCollection",\n"features": [\n' + ",\n".join(lines) + "\n]}\n", "collections": json.dumps(whole) + "\n" + json.dumps({"features": [], "type": "FeatureCollection"}),
    }


def test_any_layout_gives_the_same_features(spark, tmp_path):
    documents = {name: text.encode() for name, text in layouts().items()}
    found = document_features(spark.createDataFrame(files(documents)[1], files({})[0]), protection.BASIN).select("path", "properties.*", "geometry").collect()
    for name in documents:
        rows = sorted((r.HYBAS_ID, r.NEXT_DOWN, r.NAME, r.geometry and bytes(r.geometry)) for r in found if r.path == name)
        want = [(f["properties"]["HYBAS_ID"], f["properties"]["NEXT_DOWN"], f["properties"]["NAME"],
                 f["geometry"] and bytes(polygon(np.array(f["geometry"]["coordinates"][0])))) for f in FEATURES]
        assert rows == want, name
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "basins.geojson").write_bytes(documents["indented"])
    assert read_features(spark, f"{tmp_path}/in").count() == 4


def test_documents_that_broke_off_or_are_empty():
    text = layouts()["indented"]
    assert len(list(feature_borders(text[: text.index('"HYBAS_ID": 3')].encode()))) == 2
    assert list(feature_borders(b"")) == list(feature_borders(b"{")) == list(feature_borders(b'"')) == []


# rasters

def packed(values, predictor, codec):
    """One tile of a raster, shaped (rows, columns, bands), as a file holds it."""
    if predictor == 2:
        values = np.diff(values, axis=1, prepend=np.zeros_like(values[:, :1]))
    data = values.tobytes()
    if predictor == 3:
        rows, _, bands = values.shape
        planes = values.astype(values.dtype.newbyteorder(">")).view("u1").reshape(rows, -1, values.itemsize).transpose(0, 2, 1).reshape(rows, -1, bands)
        data = np.diff(planes, axis=1, prepend=np.zeros_like(planes[:, :1])).tobytes()
    return {1: lambda d: d, 8: zlib.compress, 50000: lambda d: pa.Codec("zstd").compress(d).to_pybytes()}[codec](data)


def raster(values, predictor=1, codec=1, nodata=-9999, tile=16, west=10.0, north=50.0, size=0.01):
    height, width, bands = values.shape
    down, across = -(-height // tile), -(-width // tile)
    padded = np.zeros((down * tile, across * tile, bands), values.dtype)
    padded[:height, :width] = values
    tiles = [packed(np.ascontiguousarray(padded[r * tile:(r + 1) * tile, c * tile:(c + 1) * tile]), predictor, codec) for r in range(down) for c in range(across)]
    offsets = np.cumsum([8, *map(len, tiles)])
    tags = [(256, "u2", [width]), (257, "u2", [height]), (258, "u2", [values.itemsize * 8] * bands), (259, "u2", [codec]), (277, "u2", [bands]), (317, "u2", [predictor]),
            (322, "u2", [tile]), (323, "u2", [tile]), (324, "u4", offsets[:-1]), (325, "u4", [*map(len, tiles)]), (339, "u2", [3 if values.dtype.kind == "f" else 1] * bands),
            (33550, "f8", [size, size, 0]), (33922, "f8", [0, 0, 0, west, north, 0]), (42113, "S1", [*map(chr, f"{nodata}\0".encode())])]
    codes, entries, extra, start = {"S1": 2, "u2": 3, "u4": 4, "f8": 12}, b"", b"", int(offsets[-1]) + 6 + 12 * len(tags)
    for tag, kind, content in tags:
        data = np.array(content, "<" + kind).tobytes()
        entries += struct.pack("<HHI", tag, codes[kind], len(content)) + (data.ljust(4, b"\0") if len(data) <= 4 else struct.pack("<I", start + len(extra)))
        extra += data if len(data) > 4 else b""
    return b"II*\0" + struct.pack("<I", offsets[-1]) + b"".join(tiles) + struct.pack("<H", len(tags)) + entries + bytes(4) + extra


def test_predictors_and_packings(spark):
    pick = np.random.default_rng(3)
    whole, floats = pick.integers(0, 65536, (20, 35, 2)).astype("<u2"), pick.normal(size=(17, 33, 2)).astype("<f4")
    given = {"plain": (whole, 1, 8), "whole": (whole, 2, 50000), "bytes": (whole.astype("u1"), 2, 8), "float": (floats, 3, 50000), "float_plain": (floats, 1, 50000), "float3": (floats, 3, 1)}
    table = {name: raster(values, predictor, codec) for name, (values, predictor, codec) in given.items()}
    for band in (1, 2):
        got = raster_pixels(spark.createDataFrame(files(table)[1], files({})[0]), band).collect()
        for name, (values, _, _) in given.items():
            found = {(r.row, r.column): r.value for r in got if r.path == name}
            assert found == {at: float(v) for at, v in np.ndenumerate(values[..., band - 1])}, name


def test_rasters_that_can_t_be_decoded_are_reported(spark):
    good = raster(np.ones((40, 40, 1), "<f4"), 3, 8)
    bad = {"cut": good[: len(good) // 2], "text": b"no raster", "empty": b"", "lzw": raster(np.ones((4, 4, 1), "u1")).replace(struct.pack("<HHIHH", 259, 3, 1, 1, 0), struct.pack("<HHIHH", 259, 3, 1, 5, 0)),
           "damaged": good[:8] + b"\xff" * 9 + good[17:]}
    got = raster_pixels(spark.createDataFrame(files({"good": good} | bad)[1], files({})[0])).collect()
    assert {r.path for r in got if r.error} == set(bad)
    assert len([r for r in got if r.path == "good"]) == 1600 and {r.path for r in got if r.value is not None} == {"good", "damaged"}


def test_carbon_loss(spark, tables):
    values = np.arange(400, dtype="<f4").reshape(20, 20, 1)
    later = values / 2
    later[0, 0], values[0, 1] = -9999, np.nan
    cogs = {"cogs/a_c_total_2018/t1.tif": raster(values, 3, 50000), "cogs/a_c_total_2024/t1.tif": raster(later, 1, 8, tile=32),
            "cogs/a_c_total_2018/t2.tif": raster(values, west=20.0), "cogs/b_c_total_2018/t1.tif": raster(values), "cogs/b_c_total_2024/t1.tif": b"II*\0broken"}
    left, top = box(10, 49, 10.1, 51), box(9, 49.95, 11, 51)
    areas = [area(1, "3", left), area(2, None, left), area(3, "2", top), area(4, None, box(9, 49.7, 11, 49.85)), area(5, "1")]
    folder = tables(source_files=files(cogs), areas=(AREAS, areas))
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for r, c in np.ndindex(20, 20):
        if (r, c) not in ((0, 0), (0, 1)):
            kind = "2" if r < 5 else "3" if c < 10 else "unknown" if r >= 15 else "none"
            for k, v in enumerate((1, values[r, c, 0], later[r, c, 0])):
                want[kind][k] += float(v)
    got = {r.protection: r for r in protection.carbon_loss_by_protection(spark, folder).collect()}
    assert {k: [r.pixels, r.carbon_2018, r.carbon_2024] for k, r in got.items()} == want
    assert all(r.category == "a" and r.lost_percent == pytest.approx(50) for r in got.values())


# rivers

def test_upstream_totals_match_a_walk_down(spark):
    pick = random.Random(2)
    down = {k: pick.choice([k - 1, k // 2, max(0, k - 3)]) if k > 3 else None if k else 99_999 for k in range(300)}
    got = upstream_totals(spark.createDataFrame([(k, d, k, 1) for k, d in down.items()], "id long, to long, size long, n long"), "id", "to", ["size", "n"])
    want = {k: [0, 0] for k in down}
    for k in down:
        at = k
        while at in want:
            want[at][0] += k
            want[at][1] += 1
            at = down[at]
    assert {r.id: [r["size"], r.n] for r in got.collect()} == want
    with pytest.raises(ValueError, match="circle"):
        upstream_totals(spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 1)], "id long, to long, n long"), "id", "to", ["n"])


def test_basins_add_up_what_lies_upstream(spark, tables):
    text = layouts()
    folder = tables(source_files=files({"basins/a.geojson": text["indented"].encode(), "basins/b.geojsonl": text["lines"].encode(), "other/c.geojson": b"{"}),
                    areas=(AREAS, [area(1, "1", box(0.5, 0, 1.5, 1), box(0.9, 0.4, 1.1, 0.6)), area(2, None)]))
    first, second, far = (cells_in(8, b) for b in (box(0, 0, 1, 1), box(1, 0, 2, 1), box(5, 0, 6, 1)))
    held = cells_in(8, box(0.5, 0, 1.5, 1), box(0.9, 0.4, 1.1, 0.6))
    got = {r.hybas_id: tuple(r)[2:7] for r in protection.basin_upstream_protection(spark, folder).collect()}
    a, b, both = (len(first), len(first & held)), (len(second), len(second & held)), (len(first) + len(second), len(first & held) + len(second & held))
    assert got == {1: (*a, 2, *both), 2: (*b, 0, *b), 3: (0, 0, 0, 0, 0), 4: (len(far), 0, 0, len(far), 0)}


# the 180th meridian

def test_shapes_over_the_180th_meridian(spark):
    over = np.array([[179, -1], [-179, -1], [-179, 1], [179, 1], [179, -1]], float)
    hole = np.array([[179.5, -0.5], [-179.8, -0.5], [-179.8, 0.5], [179.5, 0.5], [179.5, -0.5]], float)
    shapes = spark.createDataFrame([(1, polygon(over, hole)), (2, polygon(box(178, -1, 180, 1)))], "id long, geom binary")
    found = {k: {r.cell for r in fill_parts(polygon_parts(shapes, ["id"]), 6, ["id"]).collect() if r.id == k} for k in (1, 2)}
    west, east = cells_in(6, box(179, -1, 180, 1), box(179.5, -0.5, 180, 0.5)), cells_in(6, box(-180, -1, -179, 1), box(-180, -0.5, -179.8, 0.5))
    assert found == {1: west | east, 2: cells_in(6, box(178, -1, 180, 1))} and west and east
    places = [(179.2, 0.0), (-179.2, 0.0), (179.7, 0.0), (-179.9, 0.1), (0.0, 0.0), (178.5, 0.0)]
    inside = points_in_polygons(spark.createDataFrame(places, "x double, y double"), "x", "y", shapes, ["id"])
    assert sorted((r.x, r.id) for r in inside.collect()) == [(-179.2, 1), (178.5, 2), (179.2, 1), (179.2, 2), (179.7, 2)]


def test_sea_counts_once_and_from_its_first_year(spark, tables):
    over = np.array([[179.9, -0.1], [-179.9, -0.1], [-179.9, 0.1], [179.9, 0.1], [179.9, -0.1]], float)
    halves = G.multipolygon_wkb([[box(179.9, -0.1, 180, 0.1)], [box(-180, -0.1, -179.9, 0.1)]])
    reserves = [(1, "FJI", "Designated", 2001, bytes(polygon(over))), (2, "FJI", "Established", 1990, bytes(polygon(box(179.9, -0.1, 179.95, 0.1)))),
                (3, "FJI", "Proposed", 1950, bytes(polygon(over))), (4, "NZL", "Inscribed", 0, halves), (5, "NZL", None, 2010, halves), (6, "TON", "Designated", 5, None)]
    sink = io.BytesIO()
    names = ["wdpaid", "iso3", "status", "status_yr", "geom"]
    pq.write_table(pa.table(dict(zip(names, map(list, zip(*reserves)))), pa.schema([("wdpaid", pa.int64()), ("iso3", pa.string()), ("status", pa.string()), ("status_yr", pa.int32()), ("geom", pa.binary())])), sink)
    got = {(r.iso3, r.status_yr): r for r in protection.marine_protection_growth(spark, tables(source_files=files({"marine/a.parquet": sink.getvalue()}))).collect()}
    old, whole = len(cells_in(8, box(179.9, -0.1, 179.95, 0.1))), len(cells_in(8, box(179.9, -0.1, 180, 0.1)) | cells_in(8, box(-180, -0.1, -179.9, 0.1)))
    assert {k: r.new_cells for k, r in got.items()} == {("FJI", 1990): old, ("FJI", 2001): whole - old, ("NZL", 0): whole}
    assert got["FJI", 2001].total_km2 == pytest.approx(whole * G.CELL_KM2_RES8)


# blocks

def test_neighbours_share_an_edge_both_ways():
    pick = np.random.default_rng(8)
    lat, lng = np.degrees(np.arcsin(pick.uniform(-1, 1, 3000))), pick.uniform(-180, 180, 3000)
    pentagons = [1 << 59 | 8 << 52 | int(b) << 45 | (1 << 21) - 1 for b in np.flatnonzero(hg.IS_PENTAGON)]
    cells = np.unique(np.append(hg.latlng_to_cell(lat, lng, 8), pentagons))
    a, b = G.neighbours(cells)
    count = dict(zip(*np.unique(a, return_counts=True)))
    assert all(n == (5 if cell in pentagons else 6) for cell, n in count.items()) and len(count) == len(cells) and (a != b).all()
    back = set(zip(*(x.tolist() for x in G.neighbours(np.unique(b)))))
    assert all((y, x) in back for x, y in zip(a.tolist(), b.tolist()))


def test_blocks_match_a_flood_fill(spark):
    pick = np.random.default_rng(1)
    cells = np.array(sorted(cells_in(8, box(-120, 36, -119, 37))))
    cells = cells[pick.random(len(cells)) < 0.55]
    around = defaultdict(list)
    for a, b in zip(*(x.tolist() for x in G.neighbours(cells))):
        around[a].append(b)
    want, held = {}, set(cells.tolist())
    for start in cells.tolist():  # ascending, so each block is met at its smallest cell first
        todo = [start] if start not in want else []
        while todo:
            cell = todo.pop()
            if cell in held and cell not in want:
                want[cell] = start
                todo += around[cell]
    table = spark.createDataFrame([(c,) for c in [*cells.tolist(), int(cells[0])]], "h8 long")
    assert {r.h8: r.block for r in connected_cells(table, "h8", 8).collect()} == want


def test_protected_blocks(spark, tables):
    west, east, apart = box(0, 0, 0.1, 0.1), box(0.1, 0, 0.2, 0.1), box(1, 0, 1.1, 0.1)
    got = protection.protected_blocks(spark, tables(areas=(AREAS, [area(1, "1", west), area(2, "3", east), area(3, None, west), area(4, "4", apart), area(5, "1")]))).collect()
    both, other = cells_in(8, west) | cells_in(8, east), cells_in(8, apart)
    assert sorted(tuple(r) for r in got) == sorted([(min(both), len(both), len(both) * G.CELL_KM2_RES8, 3, len(cells_in(8, west))), (min(other), len(other), len(other) * G.CELL_KM2_RES8, 1, 0)])


# projected maps


def test_packed_rows_are_worked_on_apart_from_reading(spark, tables):
    """Python processes that read files don't run beside those that take polygons apart, and one file's rows reach many tasks."""
    sink = io.BytesIO()
    pq.write_table(pa.table({"id": list(range(5000))}), sink)
    rows = parquet_rows(spark.read.parquet(f"{tables(source_files=files({'a.parquet': sink.getvalue()}))}/source_files.parquet"), "id bigint")
    assert "Exchange RoundRobinPartitioning" in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.select("id", F.spark_partition_id().alias("task")).agg(F.sum("id"), F.count_distinct("task") > 8).first()[:] == (5000 * 4999 // 2, True)


# regions

def test_survey_gaps_read_only_the_region_s_partitions(spark, tables):
    tract = polygon(box(-120, 38, -119.5, 38.5))
    places = [(1, "Aa", 2001, 38.2, -119.8), (1, "Aa", 2003, 38.2, -119.8), (2, "Aa", None, 38.3, -119.8), (3, None, 2020, 38.2, -119.8), (4, "Bb", None, 38.2, -119.7), (5, "Cc", 1999, -30.0, 20.0)]
    cell = lambda lat, lon: int(hg.latlng_to_cell([lat], [lon], 8)[0])
    ranges = [("Aa", cell(38.4, -119.9)), ("Aa", cell(38.4, -119.9)), ("Dd", cell(38.4, -119.9)), ("Ee", cell(-30.0, 20.0))]
    folder = tables(tracts=("geoid string, statefp string, geom binary", [("1", "06", tract), ("2", "32", polygon(box(19, -31, 21, -29)))]), range_cells=("sci_name string, h8 long", ranges),
                    occurrences=("gbifid long, species string, year int, decimallatitude double, decimallongitude double", places))
    got = occurrences.region_survey_gaps(spark, folder)
    assert sorted(map(tuple, got.collect())) == [("Aa", "expected", 2, 2, 1, 2003), ("Bb", "unexpected", 1, 1, 0, None), ("Dd", "missing", 0, 0, 1, None)]

    path = occurrences.existing_index(spark, folder)
    region = hexstore.base_cells(spark.createDataFrame([(cell(38.2, -119.8),), (None,)], "h8 long"), "h8")
    one = hexstore.read_partitioned(spark, path, region=region)
    assert one.count() == 5 and len(region) == 1
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert f"PartitionFilters: [isnotnull(h0" in plan and str(region[0]) in plan


def test_smallest_value_at_points_matches_a_plain_test(spark):
    """Polygons made up for the test lie over each other at all sizes, some without a value."""
    pick = np.random.default_rng(5)
    shapes = []
    for k in range(120):
        west, south = pick.uniform([10, 49], [11, 50])
        size = 10 ** pick.uniform(-2.5, 0)
        outer = box(west, south, west + size, south + size)
        shapes.append((pick.choice(["1", "2", "3", None]), [outer, box(west + size / 4, south + size / 4, west + size / 2, south + size / 2)][: 1 + k % 2]))
    shapes.append((None, [box(9.9, 48.9, 10, 49)]))
    points = pick.uniform([9.9, 48.9], [11.5, 50.5], (4000, 2))
    polygons = spark.createDataFrame([(v, polygon(*rings)) for v, rings in shapes], "v string, geom binary")
    table = spark.createDataFrame(points.tolist() * 2, "x double, y double")
    got = {(r.x, r.y): r.v for r in smallest_at_points(table, "x", "y", polygons, "v").collect()}
    want = {}
    for v, rings in shapes:
        for at in map(tuple, points[G.points_in_part(*points.T, rings)].tolist()):
            want[at] = min(filter(None, (v, want.get(at))), default=None)
    assert got == want and None in want.values()


def test_bins_inside_a_polygon_need_no_test_against_others(spark):
    """However many areas lie over a settled bin, none of their borders is kept unless its value is smaller."""
    areas = [("1", polygon(box(9, 48, 12, 51)))] + [("2", polygon(box(10 + k / 1000, 49, 10.4, 49.5))) for k in range(50)]
    polygons = spark.createDataFrame(areas, "v string, geom binary")
    table = spark.createDataFrame(np.random.default_rng(1).uniform([10, 49], [10.4, 49.5], (500, 2)).tolist(), "x double, y double")
    tested = []
    pairs = spatial.points_in_bins
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spatial, "points_in_bins", lambda points, x, y, bins, ids: tested.append(bins.count()) or pairs(points, x, y, bins, ids))
        assert {r.v for r in smallest_at_points(table, "x", "y", polygons, "v").collect()} == {"1"}
    assert tested == [0]
