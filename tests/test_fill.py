"""Polygon fill equals a brute-force centre test; split fills are disjoint and complete."""

import numpy as np

from cellframe.functions import geom as G
from cellframe.functions import hexgrid as hg
from cellframe.functions import rings as R
from cellframe.operators.polyfill import _fill_one, cover_resolution, fill_arrays, fill_covers, fill_parts, polygon_parts

SQUARE = np.array([[-122.5, 37.5], [-122.3, 37.5], [-122.3, 37.7], [-122.5, 37.7], [-122.5, 37.5]])
HOLE = np.array([[-122.45, 37.55], [-122.4, 37.55], [-122.4, 37.6], [-122.45, 37.6], [-122.45, 37.55]])
# a bow-tie ring, made up for the test: self-crossing input must not break the fill
BOWTIE = np.array([[-122.5, 37.5], [-122.3, 37.7], [-122.3, 37.5], [-122.5, 37.7], [-122.5, 37.5]])


def fill(rings, res):
    xs = np.concatenate([r[:, 0] for r in rings])
    ys = np.concatenate([r[:, 1] for r in rings])
    rc = cover_resolution(res, xs.max() - xs.min(), ys.max() - ys.min(), ys.mean())
    covers = G.cover_cells(xs.min(), ys.min(), xs.max(), ys.max(), rc, pad_edges=1.5)
    return np.concatenate([_fill_one(np.array([c]), res, rings, hg) for c in covers])


def brute(rings, res):
    xs = np.concatenate([r[:, 0] for r in rings])
    ys = np.concatenate([r[:, 1] for r in rings])
    every = G.cover_cells(xs.min(), ys.min(), xs.max(), ys.max(), res, pad_edges=3)
    la, ln = hg.cell_to_latlng(every)
    return every[G.points_in_part(ln, la, rings)]


def test_fill_matches_brute_force_with_hole():
    for res in (7, 8, 9):
        got = fill([SQUARE, HOLE], res)
        assert len(got) == len(np.unique(got))
        assert set(got.tolist()) == set(brute([SQUARE, HOLE], res).tolist())


def test_count_mode_matches_cells():
    rings = [SQUARE, HOLE]
    covers = G.cover_cells(-122.5, 37.5, -122.3, 37.7, 5, pad_edges=1.5)
    n = sum(_fill_one(np.array([c]), 9, rings, hg, count_only=True) for c in covers)
    assert n == len(brute(rings, 9))


def test_halves_tile_the_whole():
    left = np.array([[-122.5, 37.5], [-122.4, 37.5], [-122.4, 37.7], [-122.5, 37.7], [-122.5, 37.5]])
    right = np.array([[-122.4, 37.5], [-122.3, 37.5], [-122.3, 37.7], [-122.4, 37.7], [-122.4, 37.5]])
    a, b, whole = fill([left], 9), fill([right], 9), fill([SQUARE], 9)
    assert not set(a.tolist()) & set(b.tolist())
    assert set(a.tolist()) | set(b.tolist()) == set(whole.tolist())


def test_bowtie_matches_brute_force():
    assert sorted(fill([BOWTIE], 8)) == sorted(brute([BOWTIE], 8))


def test_trimmed_parts_answer_alike_in_their_cells():
    rng = np.random.default_rng(3)
    turn = np.linspace(0, 2 * np.pi, 20001)
    size = 1 + 0.3 * np.sin(40 * turn) + 0.05 * rng.random(len(turn))
    for lon, lat in ((-120, 40), (179, -10), (20, 86)):
        ring = np.column_stack([lon + size * np.cos(turn), lat + size * np.sin(turn)])
        ring[-1] = ring[0]
        part = [ring, ring[0] + (ring - ring[0]) * 0.3]
        cells = G.cover_cells(*G.bbox_of([part]), 4, pad_edges=1.5)
        trimmed = dict(R.around_cells(G.polygon_wkb(part), cells))
        points = rng.uniform(ring.min(axis=0), ring.max(axis=0), (3000, 2))
        home = hg.latlng_to_cell(points[:, 1], (points[:, 0] + 180) % 360 - 180, 4)
        want = G.points_in_part(*points.T, part, boundary=True)
        for cell in np.unique(home):
            here = home == cell
            near = G.parse_wkb(trimmed[cell])[1][0] if cell in trimmed else []
            assert (G.points_in_part(*points[here].T, near, boundary=True) == want[here]).all()
    assert max(map(len, trimmed.values())) <= len(G.polygon_wkb(part))


def test_a_polygon_of_a_million_vertices(spark):
    turn = np.linspace(0, 2 * np.pi, 1_000_001)
    size = 1 + 0.2 * np.sin(3000 * turn)
    ring = np.column_stack([-120 + 2 * size * np.cos(turn), 40 + size * np.sin(turn)])
    ring[-1] = ring[0]
    parts = polygon_parts(spark.createDataFrame([(1, bytearray(G.polygon_wkb([ring])))], "fid int, geom binary"), ["fid"])
    got = np.array([r.cell for r in fill_parts(parts, 6, ["fid"]).select("cell").collect()])
    cells = G.cover_cells(*G.bbox_of([[ring]]), 6)
    lat, lon = hg.cell_to_latlng(cells)
    angle = np.arctan2(lat - 40, (lon + 120) / 2)  # the curve is a circle with waves in these coordinates
    inside = np.hypot(lat - 40, (lon + 120) / 2) < 1 + 0.2 * np.sin(3000 * angle)
    # a chord of the curve may pass a centre on the other side, hence the small allowance
    assert len(np.setxor1d(got, cells[inside])) <= 2 and len(np.unique(got)) == len(got) > 500


def test_wkb_round_trip():
    wkb = G.polygon_wkb([SQUARE, HOLE])
    gtype, parts = G.parse_wkb(wkb)
    assert gtype == G.WKB_POLYGON and len(parts) == 1
    assert np.array_equal(parts[0][1], HOLE)
    multi = G.multipolygon_wkb([[SQUARE], [HOLE]])
    assert len(G.parse_wkb(multi)[1]) == 2


def test_covers_of_many_parts_are_refined_together(monkeypatch):
    """A batch takes a few grid calls however many parts it has, and each part gets its own cells."""
    corners = np.random.default_rng(3).uniform([-122, 37], [-119, 40], (300, 2))
    square = np.array([[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]])
    parts = [[corner + 0.1 * square, corner + 0.02 + 0.03 * square, corner + 0.04 + 0.03 * square] for corner in corners]
    rows = [{"part_wkb": G.polygon_wkb(part), **dict(zip(("xmin", "ymin", "xmax", "ymax"), G.bbox_of([part])))} for part in parts]
    calls = []
    centres = hg.cell_to_latlng
    monkeypatch.setattr(hg, "cell_to_latlng", lambda cells: calls.append(len(cells)) or centres(cells))
    at = {id(row): k for k, row in enumerate(rows)}
    covers = [(at[id(row)], cell, G.parse_wkb(near)[1][0]) for row, cell, near in R.around_parts(rows, lambda *_: 5)]
    owner, cells = fill_covers(np.array([c for _, c, _ in covers]), 8, [near for *_, near in covers])
    assert len(calls) <= 5
    found = {k: set() for k in range(len(parts))}
    for k, cell in zip(owner.tolist(), cells.tolist()):
        found[covers[k][0]].add(cell)
    for k, part in enumerate(parts):
        every = G.cover_cells(*G.bbox_of([part]), 8)
        lat, lng = centres(every)
        assert found[k] == set(every[G.points_in_part(lng, lat, part)].tolist())


def test_points_meet_only_edges_at_their_height():
    """The number of pairs follows the edges beside a point, not all edges of its part."""
    turn = np.linspace(0, 2 * np.pi, 2001)
    ring = np.column_stack([np.cos(turn), np.sin(turn)])
    ring[-1] = ring[0]
    edges = G.RingEdges([[ring], [ring * 0.5]])
    x, y = np.random.default_rng(1).uniform(-1, 1, (2, 4000))
    part = np.arange(4000) % 2
    assert sum(len(point) for point, _ in edges._pairs(np.arange(4000), 0, y, part)) <= 2 * len(x)
    radius = np.hypot(x, y)
    clear = np.abs(radius - np.where(part, 0.5, 1)) > 1e-5
    assert (edges.hold(x, y, part) == (radius < np.where(part, 0.5, 1)))[clear].all()
    near = np.abs(radius - np.where(part, 0.5, 1)) <= 0.1
    assert (edges.near(x, y, part, np.ones(4000), 0.1) == near)[np.abs(np.abs(radius - np.where(part, 0.5, 1)) - 0.1) > 1e-5].all()


def test_cells_of_a_cover_come_in_one_row(spark):
    shapes = spark.createDataFrame([(1, bytearray(G.polygon_wkb([SQUARE, HOLE])))], "fid int, geom binary")
    rows = fill_arrays(polygon_parts(shapes, ["fid"]), 9, ["fid"]).collect()
    cells = [cell for row in rows for cell in row.cells]
    assert sorted(cells) == sorted(brute([SQUARE, HOLE], 9).tolist())
    assert len(rows) < len(cells) / 20


def test_merged_cells_are_listed_in_full(spark):
    """Coarse cells inside a part, next to a pentagon too, give each of their descendants once."""
    turn = np.linspace(0, 2 * np.pi, 41)
    lat, lng = hg.cell_to_latlng(np.array([(1 << 59) | (4 << 45) | ((1 << 45) - 1)]))  # the centre of a base cell that is a pentagon
    ring = np.column_stack([lng + 3 * np.cos(turn), lat + 3 * np.sin(turn)])
    ring[-1] = ring[0]
    shapes = spark.createDataFrame([(1, 6, bytearray(G.polygon_wkb([ring]))), (2, 9, bytearray(G.polygon_wkb([SQUARE, HOLE])))], "fid int, level int, geom binary")
    parts = polygon_parts(shapes, ["fid", "level"])
    found = fill_parts(parts, 0, ["fid", "level"], res_col="level").collect()
    for fid, level, rings in ((1, 6, [ring]), (2, 9, [SQUARE, HOLE])):
        assert sorted(r.cell for r in found if r.fid == fid and r.res == level) == sorted(brute(rings, level).tolist())


def test_workers_send_few_cells_for_a_large_part():
    square = np.array([[-122, 37], [-120, 37], [-120, 39], [-122, 39], [-122, 37]], float)
    covers = G.cover_cells(-122, 37, -120, 39, 4, pad_edges=1.5)
    cells = fill_covers(covers, 9, [[square]] * len(covers), merged=True)[1]
    counts = fill_covers(covers, 9, [[square]] * len(covers), count_only=True)[1]
    assert len(cells) < counts.sum() / 20
    assert (7 ** (9 - hg.cell_resolution(cells))).sum() == counts.sum()
