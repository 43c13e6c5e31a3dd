"""Jobs that go on with tables written before, and files with footers of their own. All rows are made up for the tests."""

import io
import json
import zipfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellframe.functions import geom as G
from cellframe.plans import areas, occurrences, tracts
from cellframe.sources.geoparquet import write_geoparquet
from cellframe.sources.tables import output_path, read_table

AREAS = "fid long, unit_nm string, featclass string, gap_sts string, own_type string, mang_name string, pub_access string, state_nm string, gis_acres int, geom binary"
POINTS = "gbifid long, decimallatitude double, decimallongitude double"


def square(x, y, size):
    return bytearray(G.polygon_wkb([np.array([[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]], float)]))


@pytest.fixture
def area_folder(spark, tmp_path):
    rows = [(k, f"unit {k}", "Fee", "1", "FED", "NPS", None, "CA", k, square(x, y, 0.1)) for k, (x, y) in enumerate(((-120, 38), (10, 50), (-120.05, 38)))]
    spark.createDataFrame([*rows, (9, None, "Fee", None, "FED", "NPS", None, "CA", None, None)], AREAS).write.parquet(f"{tmp_path}/areas.parquet")
    return str(tmp_path)


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_half_migrated_table_is_completed(spark, area_folder):
    index = areas.area_hex_index(spark, area_folder)
    path = output_path(spark, "area_hex_index", area_folder)
    done, other = sorted(r.h0 for r in index.select("h0").distinct().collect())
    part = spark.read.parquet(f"{path}/h0={done}").withColumn("unit_nm", F.concat(F.lit("now "), "unit_nm")).withColumnRenamed("unit_nm", "unit_name")
    rows = part.collect()
    spark.createDataFrame(rows, part.schema).write.mode("overwrite").parquet(f"{path}/h0={done}")
    got = areas.area_column_migration(spark, area_folder)
    assert "unit_nm" not in got.columns and got.where(F.col("h0") == done).count() == len(rows)
    assert {r.unit_name[:4] for r in got.where(F.col("h0") == done).collect()} == {"now "}
    assert {r.unit_name[:4] for r in got.where(F.col("h0") == other).collect()} == {"unit"}

    spark.createDataFrame(rows, part.schema).drop("unit_name").write.mode("overwrite").parquet(f"{path}/h0={done}")
    with pytest.raises(ValueError, match="neither"):
        areas.area_column_migration(spark, area_folder)


def test_chunks_merge_without_a_new_fill(spark, area_folder, monkeypatch):
    index = areas.area_hex_index(spark, area_folder)
    monkeypatch.setattr(areas, "area_hex_index", None)
    assert same_rows(areas.area_chunk_merge(spark, area_folder), index)


def test_stored_sketches_estimate_the_covered_area(spark, area_folder, monkeypatch):
    index = areas.area_hex_index(spark, area_folder)
    exact = {r.gap_sts: r.n for r in index.groupBy("gap_sts").agg(F.count_distinct("h8").alias("n")).collect()}
    monkeypatch.setattr(areas, "fill_parts", None)  # no polygon is filled for an estimate
    got = {r.gap_sts: r.cells for r in areas.covered_area_approx(spark, area_folder).collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.03 * n for k, n in exact.items())


def test_a_stopped_index_is_completed_in_place(spark, tmp_path, monkeypatch):
    points = [(1, 38.0, -120.0), (1, 38.0, -120.0), (2, 50.0, 10.0), (3, -30.0, 20.0), (4, None, 5.0), (5, 91.0, 5.0)]
    spark.createDataFrame(points, POINTS).write.parquet(f"{tmp_path}/occurrences.parquet")
    occ = read_table(spark, str(tmp_path), "occurrences")
    path = output_path(spark, "occurrence_hex_index", str(tmp_path))
    occurrences.write_occurrence_index(spark, occ.where("gbifid = 1"), path)  # where the stopped run had come to
    first = {r.h0: (r.rows, r.written_now) for r in occurrences.occurrence_resume_index(spark, str(tmp_path)).collect()}
    assert sorted(first.values()) == [(1, True), (1, True), (2, False)]
    assert same_rows(spark.read.parquet(path).select(*occ.columns, "h10"), occurrences.index_points(occ).select(*occ.columns, "h10"))

    def refuse(*_):
        raise AssertionError("a point was indexed again")
    monkeypatch.setattr(occurrences.C, "with_point_cells", refuse)
    again = occurrences.occurrence_resume_index(spark, str(tmp_path)).collect()
    assert {r.h0: r.rows for r in again} == {h0: rows for h0, (rows, _) in first.items()} and not any(r.written_now for r in again)


def test_geoparquet_files_describe_their_geometry(spark, area_folder):
    found = areas.area_geoparquet(spark, area_folder)
    assert found.count() == 4
    box = found.where("fid = 1").first().bbox
    assert tuple(box) == (10.0, 50.0, 10.1, 50.1) and found.where("fid = 9").first().bbox is None
    files = [f.replace("file:", "", 1).replace("///", "/") for f in found.inputFiles()]
    for file in files:
        footer = pq.ParquetFile(file)
        geo = json.loads(footer.schema_arrow.metadata[b"geo"])
        assert geo["primary_column"] == "geom" and geo["columns"]["geom"]["encoding"] == "WKB" and geo["columns"]["geom"]["crs"]["id"] == {"authority": "EPSG", "code": 4326}
        assert geo["columns"]["geom"]["covering"]["bbox"]["xmax"] == ["bbox", "xmax"]
        assert footer.metadata.row_group(0).column(0).compression == "ZSTD"


def test_row_groups_are_full(spark, tmp_path):
    rows = spark.range(0, 2500, 1, 1).withColumn("geom", F.lit(bytes(square(0, 0, 1))))
    path = write_geoparquet(rows, f"{tmp_path}/out", "geom", ["Polygon"], rows_per_group=1000)
    footer = pq.ParquetFile(f"{path}/part-00000.parquet").metadata
    assert [footer.row_group(k).num_rows for k in range(footer.num_row_groups)] == [1000, 1000, 500]
    assert same_rows(spark.read.parquet(path), rows)
    assert spark.read.parquet(write_geoparquet(rows.limit(0), f"{tmp_path}/none", "geom", ["Polygon"])).count() == 0


def test_code_lists(spark, tmp_path):
    schema = "domain string, code string, dom string"
    spark.createDataFrame([("a", "1", "x "), ("a", "2", "y"), ("b", "1", "z")], schema).write.parquet(f"{tmp_path}/some/area_codes.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/area_codes.parquet")
    assert sorted(map(tuple, areas.lookup_extract(spark, f"{tmp_path}/some").collect())) == [("a", 2), ("b", 1)]
    assert areas.lookup_extract(spark, f"{tmp_path}/none").collect() == []


def test_unknown_pollution_gives_no_score(spark, tmp_path):
    schema = "geoid string, population double, poverty double, unemployment double, pm25 double, ozone double, diesel_pm double, asthma double, no_vehicle double"
    rows = [("a", 900.0, 5.0, 5.0, None, -999.0, None, 5.0, 5.0), ("b", 900.0, 9.0, 9.0, 9.0, 0.0, None, 9.0, 9.0), ("c", 900.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/tracts.parquet")
    got = {r.geoid: r.score for r in tracts.tract_burden_score(spark, str(tmp_path)).collect()}
    assert got["a"] is None and got["b"] is not None


def test_a_migrated_table_has_few_files(spark, tmp_path):
    """Tasks that each hold rows of many partitions would write a file for every one of them."""
    rows = spark.range(1000).selectExpr("id % 5 AS h0", "id", "'a' AS unit_nm")
    rows.repartition(8, "id").write.partitionBy("h0").parquet(f"{tmp_path}/old")
    moved = areas.migrate_column(spark, f"{tmp_path}/old", f"{tmp_path}/new", "unit_nm", "unit_name")
    assert moved.where("unit_name = 'a'").count() == 1000
    assert len(moved.inputFiles()) == 5
