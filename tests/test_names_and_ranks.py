"""Name containment, percentile ranks and numbered chunks against plain Python, on rows made up for the tests."""

import random

import pytest

from cellframe.operators.ranks import with_percentile_ranks
from cellframe.operators.substrings import contained_names
from cellframe.plans import areas, tracts


def test_contained_names_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(3)
    names = ["".join(pick.choices("ab é%_😀", k=pick.randint(1, 9))) for _ in range(300)]
    names += ["lake", "great lake", "great lake park", "", None, "lake"]
    parts, wholes = names[::2] + ["a", "é", "ab", "lake"], names[1::2] + ["lake"]
    frame = lambda rows, name: spark.createDataFrame([(r,) for r in rows], f"{name} string")
    got = [tuple(r) for r in contained_names(frame(parts, "part"), frame(wholes, "whole")).collect()]
    want = {(p, w) for p in parts for w in wholes if p and w and p != w and p in w}
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100
    assert contained_names(frame([], "part"), frame(wholes, "whole")).count() == 0
    assert contained_names(frame(parts, "part"), frame([None, ""], "whole")).count() == 0


def test_ranks_count_smaller_values(spark):
    pick = random.Random(5)
    rows = [(i, pick.choice([None, 7.0, float(pick.randint(-50, 50))]), pick.randint(0, 3), None, 1.5 if i == 4 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, x double, y int, nothing double, single double")
    names = {"x": "rx", "y": "ry", "nothing": "rn", "single": "rs"}
    got = {r.id: r for r in with_percentile_ranks(df, names).collect()}
    assert len(got) == 500
    for at, (column, out) in enumerate(names.items(), 1):
        known = [r[at] for r in rows if r[at] is not None]
        for r in rows:
            want = None if r[at] is None else sum(v < r[at] for v in known) / max(1, len(known) - 1)
            assert got[r[0]][out] == (want if want is None else pytest.approx(want)), column
    assert with_percentile_ranks(df.limit(0), names).columns == df.columns + list(names.values())


def test_burden_score_multiplies_scaled_components(spark, tmp_path):
    # three tracts: the second is worst in everything, the third has hardly anybody
    kinds = "geoid string, population double, " + ", ".join(f"{c} double" for c in tracts.INDICATORS)
    rows = [("a", 900.0, *[1.0] * 7), ("b", 900.0, *[2.0] * 7), ("c", 9.0, *[1.5] * 7), ("d", 900.0, 1.0, 1.0, None, None, -999.0, 1.0, 1.0)]
    spark.createDataFrame(rows, kinds).write.parquet(f"{tmp_path}/tracts.parquet")
    got = {r.geoid: (r.burden_score, r.popchar_score, r.score) for r in tracts.tract_burden_score(spark, str(tmp_path)).collect()}
    assert got["b"] == (10.0, 10.0, 100.0) and got["a"] == (0.0, 0.0, 0.0)
    assert got["c"] == (None, None, None) and got["d"][0] is None and got["d"][2] is None


def test_chunks_partition_the_table(spark, tmp_path):
    rows = [(f, f"u{i}", "Fee", "1", "FED", "NPS", "OA", "CA", i) for i, f in enumerate([5, 3, 3, 9, None, 1, 12, 3, 7, 8, 2])]
    kinds = "fid long, unit_nm string, featclass string, gap_sts string, own_type string, mang_name string, pub_access string, state_nm string, gis_acres int"
    spark.createDataFrame(rows, kinds).repartition(3).write.parquet(f"{tmp_path}/areas.parquet")
    numbered = areas.numbered_areas(spark, str(tmp_path))
    chunks = [sorted(map(tuple, areas.area_chunks(spark, str(tmp_path), k, 4, numbered).collect()), key=repr) for k in range(4)]
    assert [len(c) for c in chunks] == [4, 4, 3, 0]
    assert sorted(sum(chunks, []), key=repr) == sorted(rows, key=repr)
    assert {r[0] for r in chunks[0]} == {None, 1, 2, 3} and {r[0] for r in chunks[2]} == {8, 9, 12}
    assert sorted(map(tuple, areas.area_chunks(spark, str(tmp_path), 1, 4).collect()), key=repr) == chunks[1]
