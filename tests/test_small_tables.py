"""Jobs on small tables made up for the tests, with the rows they must return."""

import io
import struct
import zipfile
import zlib

import numpy as np
import pytest

from cellframe.functions import geom as G
from cellframe.functions import hexgrid as hg
from cellframe.plans import areas, boundaries, divisions, ranges, sites, tracts

SCHEMAS = {
    "areas": "fid long, unit_nm string, featclass string, gap_sts string, own_type string, mang_name string, pub_access string, "
             "state_nm string, gis_acres int, geom binary",
    "area_codes": "domain string, code string, dom string",
    "pixels": "source string, layer string, x float, y float, z float",
    "tracts": "fid long, statefp string, countyfp string, tractce string, geoid string, name string, aland long, awater long, "
              "population double, poverty double, unemployment double, pm25 double, ozone double, diesel_pm double, asthma double, "
              "no_vehicle double, geom binary",
    "divisions": "id string, subtype string, country string, region string, names struct<primary:string, common:map<string,string>>, geometry binary",
    "range_cells": "taxon_id long, sci_name string, category string, h8 long, h0 long",
    "cell_layers": "layer string, year int, value double, h8 string, h0 string",
    "raster_files": "path string, content binary",
    "shape_files": "path string, content binary",
    "zones": "area_id int, city string, state string, grade string, label string, residential boolean, geom binary",
    "sites": "ramsarid int, site_name string, country string, area_ha double, designated int",
    "site_shapes": "ramsarid int, kind string, geometry binary",
    "candidates": "wdpaid long, name string, desig string, desig_eng string, iso3 string, rep_area double, shape binary",
}


def square(x, y, size):
    return np.array([[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]], float)


def polygon(*rings):
    return bytearray(G.polygon_wkb(list(rings)))


@pytest.fixture
def run(spark, tmp_path):
    """Runs a job on tables given as lists of dicts and returns its rows as tuples."""
    def run(job, columns=None, **tables):
        for name, rows in tables.items():
            fields = [f.split()[0] for f in SCHEMAS[name].replace("primary:string, common:map<string,string>", "").split(", ")]
            spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
        found = job(spark, str(tmp_path))
        return sorted((tuple(r) for r in (found.select(*columns) if columns else found).collect()), key=repr)
    return run


def area(fid, **values):
    return {"fid": fid, "state_nm": "CA", "featclass": "Fee", "own_type": "FED", "mang_name": "NPS"} | values


def test_codes_get_their_labels(run):
    codes = [{"domain": "own_type", "code": "FED", "dom": "Federal"}, {"domain": "gap_sts", "code": "1", "dom": "Strict "}]
    got = run(areas.area_code_decode, ["fid", "own_type_label", "gap_sts_label"], area_codes=codes,
              areas=[area(1, gap_sts="1"), area(2, own_type="JNT"), area(3)])
    assert got == [(1, "Federal", "Strict "), (2, None, None), (3, "Federal", None)]


def test_rollup_totals_every_level(run):
    rows = [area(1, unit_nm="a", gis_acres=5), area(2, unit_nm="a", gis_acres=None), area(3, unit_nm=None, gis_acres=2, state_nm="NV")]
    got = run(areas.area_rollup, ["level", "state_nm", "unit_nm", "units", "acres"], areas=rows)
    assert (0, None, None, 3, 7) in got and (1, "CA", None, 2, 5) in got and (3, "CA", "a", 2, 5) in got and (3, "NV", None, 1, 2) in got
    assert len(got) == 1 + 2 + 2 + 2


def test_parts_and_vertices(run):
    two = bytearray(G.multipolygon_wkb([[square(0, 0, 1), square(0.2, 0.2, 0.1)], [square(5, 5, 1)[[0, 1, 2, 0]]]]))
    rows = [area(1, geom=two), area(2), area(3, geom=polygon())]
    assert run(areas.area_parts, ["fid", "part", "n_rings", "n_vertices"], areas=rows) == [(1, 1, 2, 10), (1, 2, 1, 4)]


def test_complexity_ranks_within_states(run):
    rows = [area(k, geom=polygon(square(0, 0, 1)), state_nm="CA" if k < 7 else "NV") for k in range(8)]
    got = run(areas.area_complexity_report, ["state_nm", "rank", "fid", "n_vertices"], areas=rows)
    assert got == [("CA", k + 1, k, 5) for k in range(5)] + [("NV", 1, 7, 5)]


def test_coverage_counts_overlaps_once(run):
    shape = polygon(square(-120, 40, 0.05))
    cells = G.cover_cells(-120, 40, -119.95, 40.05, 8)
    lat, lon = hg.cell_to_latlng(cells)
    inside = int(((lon > -120) & (lon < -119.95) & (lat > 40) & (lat < 40.05)).sum())
    rows = [area(1, gap_sts="1", geom=shape), area(2, gap_sts="2", geom=shape), area(3, gap_sts="3", geom=polygon(square(0, 0, 1)))]
    ((features, found, km2),) = run(areas.covered_area, ["features", "cells", "area_km2"], areas=rows)
    assert (features, found) == (2, inside) and np.isclose(km2, inside * 0.737327598)


def pixel(x, y, z, layer="ncp", source="ncp/2020/tile_1.xyz"):
    return {"x": (x + 0.5) / 120, "y": (y + 0.5) / 120, "z": z, "layer": layer, "source": source}


def geotiff(values, nodata, deflate, tile=16):
    """A tiled raster of 0.5 degree pixels from 10 W, 50 N; values has the shape (rows, columns, bands)."""
    height, width, bands = values.shape
    down, across = -(-height // tile), -(-width // tile)
    padded = np.zeros((down * tile, across * tile, bands), values.dtype)
    padded[:height, :width] = values
    tiles = [padded[r * tile:(r + 1) * tile, c * tile:(c + 1) * tile].tobytes() for r in range(down) for c in range(across)]
    tiles = [zlib.compress(t) for t in tiles] if deflate else tiles
    offsets = np.cumsum([8, *map(len, tiles)])
    tags = [(256, "u2", [width]), (257, "u2", [height]), (258, "u2", [values.itemsize * 8] * bands), (259, "u2", [8 if deflate else 1]), (277, "u2", [bands]),
            (322, "u2", [tile]), (323, "u2", [tile]), (324, "u4", offsets[:-1]), (325, "u4", [*map(len, tiles)]), (339, "u2", [3 if values.dtype.kind == "f" else 1] * bands),
            (33550, "f8", [0.5, 0.5, 0]), (33922, "f8", [0, 0, 0, -10, 50, 0]), (42113, "S1", [*map(chr, f"{nodata}\0".encode())])]
    codes = {"S1": 2, "u2": 3, "u4": 4, "f8": 12}
    entries, extra, start = b"", b"", int(offsets[-1]) + 2 + 12 * len(tags) + 4
    for tag, kind, content in tags:
        data = np.array(content, "<" + kind).tobytes()
        entries += struct.pack("<HHI", tag, codes[kind], len(content)) + (data.ljust(4, b"\0") if len(data) <= 4 else struct.pack("<I", start + len(extra)))
        extra += data if len(data) > 4 else b""
    return b"II*\0" + struct.pack("<I", offsets[-1]) + b"".join(tiles) + struct.pack("<H", len(tags)) + entries + bytes(4) + extra


def test_theme_ranks(run):
    rows = [{"geoid": str(k), "poverty": p, "unemployment": 1.0, "no_vehicle": -999.0 if k == 3 else float(k)} for k, p in enumerate([5.0, 5.0, 9.0, 1.0])]
    got = run(tracts.tract_theme_ranks, ["geoid", "rank_poverty", "rank_no_vehicle", "overall", "flag_poverty"], tracts=rows)
    assert got == [("0", 1 / 3, 0.0, 0.0, False), ("1", 1 / 3, 0.5, 0.5, False), ("2", 1.0, 1.0, 1.0, True), ("3", 0.0, None, None, False)]


def test_area_extremes_break_ties_by_key(run):
    rows = [{"geoid": g, "aland": a} for g, a in (("b", 4_000_000), ("a", 4_000_000), ("d", 0), ("c", 0))]
    assert run(tracts.tract_area_extremes, ["total_km2", "mean_km2", "largest", "smallest"], tracts=rows) == [(8.0, 2.0, "a", "c")]


def test_names_fall_back_to_the_primary_one(run):
    rows = [{"id": "1", "names": ("Wien", {"en": "Vienna"})}, {"id": "2", "names": ("Graz", {"fr": "Gratz"})}, {"id": "3", "names": ("Linz", None)}, {"id": "4"}]
    got = run(divisions.division_preferred_names, ["id", "name", "name_source"], divisions=rows)
    assert got == [("1", "Vienna", "en"), ("2", "Graz", "primary"), ("3", "Linz", "primary"), ("4", None, None)]


def test_name_audit(run):
    rows = [{"id": "1", "region": "r", "names": ("Wien", {"en": "Vienna"})}, {"id": "2", "names": ("Graz", None)}]
    assert run(divisions.division_name_audit, divisions=rows) == [("names.common.en", 1, 1), ("names.primary", 0, 2), ("region", 1, 1)]


CELLS = [int(c) for c in hg.latlng_to_cell(np.array([40.0, 41.0]), np.array([-120.0, -120.0]), 8)]


def test_exposure_counts_rows_and_cells(run):
    ranges_ = [{"taxon_id": 1, "h8": CELLS[0]}, {"taxon_id": 1, "h8": CELLS[0]}, {"taxon_id": 1, "h8": CELLS[1]}, {"taxon_id": 2, "h8": CELLS[1]}]
    layers = [{"layer": "a", "value": v, "h8": h} for v, h in ((1.0, f"{CELLS[0]:x}"), (3.0, f"{CELLS[0]:X}"), (8.0, str(CELLS[1])), (None, str(CELLS[1])))]
    got = run(ranges.species_layer_exposure, range_cells=ranges_, cell_layers=layers)
    assert got == [(1, "a", None, 4, 2, 4.0), (2, "a", None, 2, 1, 8.0)]


def test_children_skip_a_pentagon_s_missing_digit(run):
    pentagon = int(hg.latlng_to_cell(*[np.atleast_1d(v) for v in hg.cell_to_latlng(np.array([0x8009FFFFFFFFFFF]))], 8)[0])
    rows = [{"category": "CR", "h8": h} for h in (CELLS[0], CELLS[0], pentagon)] + [{"category": "EN", "h8": CELLS[1]}]
    got = run(ranges.cell_children, range_cells=rows)
    assert got == sorted(((p, c) for p, c in zip(*map(np.ndarray.tolist, map(np.concatenate, zip(*(G.children(np.array([h]), 10) for h in (CELLS[0], pentagon))))))), key=repr)
    assert len(got) == 49 + 41


def test_each_site_takes_the_best_geometry(run):
    dot = lambda x: bytearray(G.point_wkb(x, 0))
    table = [{"ramsarid": k, "site_name": n, "area_ha": 100.0} for k, n in ((1, "Lake A"), (2, "Big Marsh "), (3, "Nowhere"), (4, "Gone"))]
    shapes = [{"ramsarid": 1, "kind": "polygon", "geometry": dot(1)}] + [{"ramsarid": k, "kind": "centroid", "geometry": dot(9)} for k in (1, 2, 3)]
    found = [{"wdpaid": 7, "name": "big marsh", "desig": "Ramsar Site", "rep_area": 95.0, "shape": dot(2)}, {"wdpaid": 8, "name": "Nowhere", "desig": "Park", "shape": dot(3)}]
    got = run(sites.site_conflation, ["ramsarid", "source", "geometry"], sites=table, site_shapes=shapes, candidates=found)
    assert got == [(1, "original", dot(1)), (2, "WDPA", dot(2)), (3, "centroid", dot(9))]


def shapefile(rows, names=("AREA_ID", "NAME")):
    """Bytes of a .shp and a .dbf file for (id text, name bytes, rings or None, deleted) rows."""
    shp, dbf = bytearray(100), bytearray()
    for k, (key, name, rings, deleted) in enumerate(rows):
        body = struct.pack("<i", 0)
        if rings is not None:
            points = np.concatenate(rings)
            starts = np.cumsum([0, *map(len, rings)])[:-1].astype("<i4")
            body = struct.pack("<i4dii", 5, *points.min(axis=0), *points.max(axis=0), len(rings), len(points)) + starts.tobytes() + points.astype("<f8").tobytes()
        shp += struct.pack(">ii", k + 1, len(body) // 2) + body
        dbf += (b"*" if deleted else b" ") + key.rjust(18).encode() + name.ljust(10)
    fields = b"".join(n.encode().ljust(11, b"\0") + t + bytes(4) + bytes([w]) + bytes(15) for n, t, w in zip(names, (b"N", b"C"), (18, 10)))
    return bytes(shp), struct.pack("<4xIHH20x", len(rows), 32 + 64 + 1, 29) + fields + b"\r" + bytes(dbf)


def test_boundaries_from_plain_zipped_and_damaged_files(run, spark):
    outer, hole, other = square(-120, 40, 0.02)[::-1], square(-119.99, 40.005, 0.005), square(-119, 40, 0.01)[::-1]
    rows = [("123456789012345678", "Xáu".encode(), [outer, other, hole], False), ("2", b"gone", [other], True), ("", b"", None, False)]
    shp, dbf = shapefile(rows)
    lower = shapefile([("7", "é".encode("latin-1"), [other], False)], ("area_id", "name"))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for suffix, content in zip(("shp", "dbf", "cpg"), (*lower, b"ISO-8859-1")):
            archive.writestr(f"data/b.{suffix}", content)
    files = {"in/a.shp": shp, "in/a.dbf": dbf, "in/a.cpg": b"UTF-8", "in/b.zip": packed.getvalue(), "in/c.zip": packed.getvalue()[:90], "in/d.shp": shp, "in/e.shp": shp[:-30], "in/e.dbf": dbf}
    table = [{"path": path, "content": bytearray(content)} for path, content in files.items()]
    got = run(boundaries.shapefile_ingest, ["layer", "area_id", "name", "geometry"], shape_files=table)
    assert got == [("a", 123456789012345678, "Xáu", bytearray(G.multipolygon_wkb([[outer, hole], [other]]))), ("a", None, None, None),
                   ("b", 7, "é", bytearray(G.multipolygon_wkb([[other]])))]
    first, second = run(boundaries.boundary_publish), run(boundaries.boundary_publish)
    assert first == second and [r[:4] for r in first] == [("a", 2, 1, 2), ("b", 1, 0, 1)]
    assert first[0][4] == first[0][5] > first[1][4] > 0 and first[0][6] > first[1][6] >= 13
