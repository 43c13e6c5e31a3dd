"""Index refresh, range maps from containers, county overlay and axis swap."""

import os
import sqlite3
from collections import defaultdict
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from cellframe.functions import cells as C
from cellframe.functions import geom as G
from cellframe.functions import hexgrid as hg
from cellframe.plans import areas, occurrences, ranges, tracts
from cellframe.sources import hexstore
from cellframe.sources.containers import layer_features
from cellframe.sources.tables import output_path, read_table


def square(x, y, size):
    return np.array([[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]], float)


def test_refreshed_index_equals_a_fresh_one(spark, tables_root):
    for name in ("sf0.01", "odd"):
        path = f"{tables_root}/{name}"
        got = occurrences.occurrence_refresh(spark, path)
        newest = {}
        for r in read_table(spark, path, "occurrences").select(*occurrences.REFRESH_COLUMNS).collect():
            if r.gbifid not in newest or r.lastinterpreted > newest[r.gbifid].lastinterpreted:
                newest[r.gbifid] = r
        ok = lambda v, most: v is not None and abs(v) <= most
        want = {tuple(r) for r in newest.values() if ok(r.decimallatitude, 90) and ok(r.decimallongitude, 180)}
        rows = got.collect()
        assert len(rows) == len(want) and {tuple(r)[:5] for r in rows} == want
        lat, lon = np.array([[r.decimallatitude, r.decimallongitude] for r in rows]).T
        for k, res in enumerate((0, 8, 10)):
            assert (np.array([r[5 + k] for r in rows]) == hg.latlng_to_cell(lat, lon, res)).all()


def test_refresh_touches_only_changed_partitions(spark):
    path = output_path(spark, "refresh", "test")
    day = lambda n: datetime(2025, 1, n)
    make = lambda rows: spark.createDataFrame(rows, "gbifid long, lastinterpreted timestamp, species string, decimallatitude double, decimallongitude double")
    held = make([(1, day(1), "a", 40.0, -120.0), (2, day(1), "b", 0.0, 20.0), (3, day(1), "c", -30.0, 140.0), (4, day(1), "d", 40.0, -120.0)])
    hexstore.write_partitioned(occurrences.index_points(held, [8, 10, 0]), path, ["h0"])

    def files():
        found = defaultdict(set)
        for folder, _, names in os.walk(path):
            found[os.path.basename(folder)] |= {n for n in names if n.endswith(".parquet")}
        return found

    before = files()
    # record 1 gets a new version, 2 moves away and leaves its partition empty, 4 loses its place, 5 is new, 6 never had one
    arrived = make([(1, day(3), "a3", 40.0, -120.0), (1, day(2), "a2", 0.0, 0.0), (2, day(2), "b2", 40.1, -120.0), (4, day(2), "d2", None, 1.0),
                    (5, day(2), "e", 40.2, -120.0), (5, day(2), "e", 40.2, -120.0), (6, day(2), "f", 99.0, 0.0)])
    for _ in range(2):
        occurrences.refresh_index(spark, path, arrived)
        index = spark.read.schema(occurrences.REFRESH_SCHEMA).parquet(path)
        assert sorted((r.gbifid, r.species) for r in index.collect()) == [(1, "a3"), (2, "b2"), (3, "c"), (5, "e")]
        after, first = files(), locals().get("after")
        assert first is None or first == after
    untouched = f"h0={hg.latlng_to_cell(np.array([-30.0]), np.array([140.0]), 0)[0]}"
    assert before[untouched] == after[untouched]


def test_range_maps(spark, tables_root):
    path = f"{tables_root}/sf0.001"
    rows = ranges.taxon_range_index(spark, path).collect()
    maps = layer_features(read_table(spark, path, "layer_files"), "ranges", ranges.RANGE_MAP).collect()
    got, want = defaultdict(list), {}
    for r in rows:
        got[r.taxon_id].append(r.h4)
        assert r.h0 == int(hg.latlng_to_cell(*[np.atleast_1d(v) for v in hg.cell_to_latlng(np.array([r.h0]))], 0)[0])
    for m in maps:
        cells = []
        for rings in G.parse_wkb(m.geometry)[1]:
            near = G.cover_cells(*G.bbox_of([rings]), 4)
            lat, lon = hg.cell_to_latlng(near)
            cells += near[G.points_in_part(lon, lat, rings)].tolist()
        if cells:
            want[m.taxon_id] = sorted(cells)
    assert want and {k: sorted(v) for k, v in got.items()} == want


def test_containers_without_the_layer_or_damaged(spark):
    made = sqlite3.connect(":memory:")
    made.executescript("CREATE TABLE gpkg_geometry_columns (table_name TEXT, column_name TEXT); CREATE TABLE r (geom BLOB, id INTEGER);"
                       "INSERT INTO gpkg_geometry_columns VALUES ('r', 'geom')")
    made.executemany("INSERT INTO r VALUES (?, ?)", [(b"GP\0\1\0\0\0\0" + G.point_wkb(1, 2), 2**60 + 1), (None, None)])
    made.commit()
    whole = made.serialize()
    table = spark.createDataFrame([("a", bytearray(whole)), ("b", bytearray(whole[:5000])), ("c", bytearray(b"text")), ("d", None), ("e", bytearray())], "path string, content binary")
    assert [tuple(r) for r in layer_features(table, "r", "id long").orderBy("id").collect()] == [(None, None), (bytearray(G.point_wkb(1, 2)), 2**60 + 1)]
    assert layer_features(table, "other", "id long").isEmpty()


def test_county_overlay(spark, tables_root):
    path = f"{tables_root}/sf0.001"
    table = lambda name: read_table(spark, path, name)
    protected = {r.h8 for r in areas.area_cells(table("areas")).collect()}
    values = defaultdict(list)
    for r in table("cell_layers").select("layer", "value", C.parse_cell_text("h8").alias("h8")).where("value IS NOT NULL").collect():
        values[r.layer, r.h8].append(r.value)
    tract = {r.fid: r for r in table("tracts").drop("geom").collect()}
    counties = defaultdict(lambda: defaultdict(set))
    for r in tracts.tract_fill(table("tracts"), 8).collect():
        counties[tract[r.fid].statefp, tract[r.fid].countyfp][r.cell].add(r.fid)
    mean = lambda v: sum(v) / len(v) if v else None
    rows = tracts.county_conservation_overlay(spark, path).collect()
    assert len(rows) == len(counties)
    for r in rows:
        cells = counties[r.statefp, r.countyfp]
        inside = cells.keys() & protected
        poverty = [tract[f].poverty for c in inside for f in cells[c] if tract[f].poverty not in (None, -999)]
        layer = lambda name: mean([mean(values[name, c]) for c in inside if values.get((name, c))])
        assert (r.cells, r.protected_cells) == (len(cells), len(inside))
        for got, want in ((r.richness, layer("richness_birds")), (r.carbon, layer("carbon_total")), (r.poverty, mean(poverty))):
            assert (got is None) == (want is None) and (got is None or np.isclose(got, want))
    assert any(r.richness for r in rows) or not any(c in protected for layer, c in values if layer == "richness_birds")
