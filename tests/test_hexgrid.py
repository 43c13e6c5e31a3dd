"""Grid arithmetic: published vectors, grid properties and round trips."""

import numpy as np

from cellframe.functions import geom as G
from cellframe.functions import hexgrid as hg

# Published H3 examples: (lat, lng, resolution) -> cell.
VECTORS = [
    (40.689167, -74.044444, 10, 0x8A2A1072B59FFFF),
    (37.3615593, -122.0553238, 7, 0x87283472BFFFFFF),
    (37.7752702151959, -122.418307270836, 9, 0x8928308280FFFFF),
]


def test_published_vectors():
    for lat, lng, res, cell in VECTORS:
        assert int(hg.latlng_to_cell(np.array([lat]), np.array([lng]), res)[0]) == cell


def test_published_centre():
    lat, lng = hg.cell_to_latlng(np.array([0x87283472BFFFFFF]))
    assert abs(lat[0] - 37.35171820183272) < 1e-9
    assert abs(lng[0] + 122.05032565263946) < 1e-9


def test_base_cells_in_latitude_order_and_distinct():
    lat, lng = hg._base_cell_centers()
    assert len(set(zip(np.round(lat, 9), np.round(lng, 9)))) == 122
    assert np.all(np.diff(lat) <= 1e-12)


def test_every_cell_reached_at_coarse_levels():
    rng = np.random.default_rng(11)
    z = rng.uniform(-1, 1, 400_000)
    lat = np.degrees(np.arcsin(z))
    lng = rng.uniform(-180, 180, 400_000)
    for res in (0, 1):
        assert len(np.unique(hg.latlng_to_cell(lat, lng, res))) == 2 + 120 * 7 ** res


def test_round_trip_worldwide_and_near_pentagons():
    rng = np.random.default_rng(5)
    z = rng.uniform(-1, 1, 50_000)
    lat = np.degrees(np.arcsin(z))
    lng = rng.uniform(-180, 180, 50_000)
    clat, clng = hg._base_cell_centers()
    pents = np.nonzero(hg.IS_PENTAGON)[0]
    lat = np.concatenate([lat, np.clip(np.degrees(clat[pents]).repeat(500) + rng.normal(0, 2, 6000), -90, 90)])
    lng = np.concatenate([lng, (np.degrees(clng[pents]).repeat(500) + rng.normal(0, 2, 6000) + 180) % 360 - 180])
    for res in (0, 2, 5, 9, 12):
        cells = hg.latlng_to_cell(lat, lng, res)
        assert hg.is_valid_cell(cells).all()
        la, ln = hg.cell_to_latlng(cells)
        assert np.array_equal(hg.latlng_to_cell(la, ln, res), cells)


def test_poles_and_antimeridian_are_valid():
    cells = hg.latlng_to_cell(np.array([90.0, -90.0, 0.0, 0.0]), np.array([0.0, 0.0, 180.0, -180.0]), 8)
    assert hg.is_valid_cell(cells).all()
    assert cells[2] == cells[3]


def test_parent_is_bit_arithmetic():
    cell = np.array([0x882A993A8DFFFFF])
    assert int(hg.cell_to_parent(cell, 0)[0]) == 0x802BFFFFFFFFFFF
    assert int(hg.cell_to_parent(cell, 6)[0]) == 0x862A993AFFFFFFF


def test_invalid_ids_rejected():
    bad = np.array([633564256014688256, 592370033168572416, 612845965541203967])
    assert not hg.is_valid_cell(bad).any()


def test_children_counts_hexagon_and_pentagon():
    hexa = hg.latlng_to_cell(np.array([37.5]), np.array([-122.0]), 8)
    assert len(G.children(hexa, 10)[1]) == 49
    pent = np.array([(1 << 59) | (2 << 52) | (4 << 45) | ((1 << 39) - 1)], dtype=np.int64)
    kids = G.children(pent, 4)[1]
    assert len(kids) == 1 + 5 + 5 * 7
    assert int(G.descendant_counts(pent, 4)[0]) == len(kids)
    assert hg.is_valid_cell(kids).all()
