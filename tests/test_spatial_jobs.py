"""Spatial and matching jobs against brute-force versions on small inputs."""

import os

import duckdb
import numpy as np

from cellframe.functions import cells as C
from cellframe.functions import hexgrid as hg
from cellframe.plans import areas, occurrences, sites


def test_point_index_matches_numpy(spark, tables_root):
    path = os.path.join(tables_root, "odd")
    got = occurrences.index_points(spark.read.parquet(f"{path}/occurrences.parquet"), [0, 5, 10]).select(
        "decimallatitude", "decimallongitude", "h0", "h5", "h10").collect()
    lat = np.array([r[0] for r in got])
    lng = np.array([r[1] for r in got])
    for i, res in enumerate((0, 5, 10)):
        assert np.array_equal(np.array([r[2 + i] for r in got]), hg.latlng_to_cell(lat, lng, res))
    # every valid row stays (bag semantics) and no invalid row does
    con = duckdb.connect()
    n = con.execute(f"""SELECT count(*) FROM '{path}/occurrences.parquet' WHERE decimallatitude IS NOT NULL
        AND decimallongitude IS NOT NULL AND NOT isnan(decimallatitude) AND NOT isnan(decimallongitude)
        AND decimallatitude BETWEEN -90 AND 90 AND decimallongitude BETWEEN -180 AND 180""").fetchone()[0]
    assert len(got) == n


def test_fuzzy_match_matches_brute_force(spark, tables_root):
    path = os.path.join(tables_root, "sf0.1")
    got = {(r.ramsarid, r.wdpaid): r.total_score for r in sites.fuzzy_site_match(spark, path).collect()}
    con = duckdb.connect()
    srows = con.execute(f"SELECT ramsarid, site_name, area_ha FROM '{path}/sites.parquet'").fetchall()
    crows = con.execute(f"""SELECT wdpaid, name, rep_area FROM '{path}/candidates.parquet'
        WHERE contains(desig, 'Ramsar') OR contains(desig_eng, 'Ramsar')""").fetchall()
    want = {}
    for rid, sname, a in srows:
        s = (sname or "").strip().lower()
        for wid, cname, b in crows:
            c = (cname or "").strip().lower()
            if not s or not c:
                continue
            if s == c:
                ns = 1.0
            elif s in c or c in s:
                ns = 0.8
            else:
                continue
            if a is None or b is None or (a == 0 and b == 0):
                ascore = 0.0
            else:
                d = abs(a - b) / max(a, b)
                ascore = 1.0 if d < 0.1 else 0.5 if d < 0.3 else 0.0
            want[(rid, wid)] = (ns + ascore) / 2
    assert got == want


def test_area_cells_are_not_broadcast(spark, tables_root):
    """A small file of polygons gives far more cells than one machine should hold."""
    plan = areas.wetland_protection_overlay(spark, os.path.join(tables_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [h8" not in plan and "SortMergeJoin [h8" in plan


def test_points_get_their_cells_once(spark):
    """A filter on a cell must not make Spark run the indexing again below it."""
    points = spark.createDataFrame([(1.0, 2.0), (None, 3.0)], "lat double, lon double")
    found = points.withColumn("h8", C.point_cell("lat", "lon", 8)).where("h8 IS NOT NULL").groupBy("h8").count()
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert found.count() == 1
