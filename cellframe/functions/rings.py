"""Cutting and mending polygon rings on NumPy arrays.

A part is a list of closed rings, the outer one first, as in ``geom``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np

from cellframe.functions import geom as G
from cellframe.functions import hexgrid as hg

Part = list[np.ndarray]
PAIRS_AT_ONCE = 1 << 20
# Below this share of the outer ring's area, what a hole leaves is rounding.
AREA_TOLERANCE = 1e-9
# Bytes up to which a part goes whole to each cell: trimming it would cost more than it saves.
SMALL_PART = 1 << 10


def clip_ring(ring: np.ndarray, axis: int, bound: float, below: bool) -> np.ndarray:
    """The ring on one side of a line x = bound (axis 0) or y = bound (axis 1); empty if it lies beyond."""
    inside = ring[:, axis] <= bound if below else ring[:, axis] >= bound
    if inside.all() or not inside.any():
        return ring if inside.all() else ring[:0]
    start, end = ring[:-1], ring[1:]
    crosses = inside[:-1] != inside[1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        cut = start + ((bound - start[:, axis]) / (end[:, axis] - start[:, axis]))[:, None] * (end - start)
    cut[:, axis] = bound
    kept = np.stack([start, cut], axis=1)[np.stack([inside[:-1], crosses], axis=1)]
    return np.vstack([kept, kept[:1]])


def clip_parts(parts: list[Part], low: tuple[float, float], high: tuple[float, float]) -> list[Part]:
    """What lies inside a box, without parts that only touch it."""
    found = []
    for rings in parts:
        for axis in (0, 1):
            rings = [clip_ring(clip_ring(r, axis, low[axis], False), axis, high[axis], True) if len(r) else r for r in rings]
        areas = [G.ring_area(r) for r in rings]
        if areas and areas[0] - sum(areas[1:]) > AREA_TOLERANCE * areas[0]:
            found.append([r for r, area in zip(rings, areas) if area > 0])
    return found


def trim_part(rings: Part, low: np.ndarray, high: np.ndarray) -> Part:
    """The part without vertices that do not matter inside a box; nothing if it lies beside the box.

    Of a run of vertices beyond one side only the ends stay. Edges that reach into
    the box are the original ones, so tests of points in it give the same answers.
    """
    kept = []
    for ring in rings:
        for axis, bound, sign in ((0, low, 1), (0, high, -1), (1, low, 1), (1, high, -1)):
            beyond = (ring[:, axis] - bound[axis]) * sign < 0
            if beyond.all():
                break
            ring = ring[~np.concatenate([[False], beyond[:-2] & beyond[1:-1] & beyond[2:], [False]])]
        else:
            kept.append(ring)
            continue
        if not kept:
            return []
    return kept


def cell_boxes(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """South-west and north-east corners of boxes (lon, lat) that hold each cell and the centres of its descendants.

    Next to a pole or the 180th meridian a box takes all longitudes.
    """
    lat, lon = hg.cell_to_latlng(cells)
    reach = G.REACH_EDGES * np.take(G.EDGE_KM, hg.cell_resolution(cells)) / G.KM_PER_DEG
    edge = np.abs(lat) + reach
    with np.errstate(divide="ignore"):
        wide = np.where(edge < 89, reach / np.cos(np.radians(np.minimum(edge, 89))), np.inf)
    wide = np.where(np.abs(lon) + 2 * wide < 180, wide, np.inf)  # rings may reach a little over the meridian
    return np.column_stack([lon - wide, lat - reach]), np.column_stack([lon + wide, lat + reach])


def around_cells(part_wkb: bytes, cells: np.ndarray, boxes: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[tuple[int, bytes]]:
    """Each cell that a part may reach into, with what matters of the part there.

    The part is trimmed to half of the cells at a time, so many vertices never meet many cells.
    """
    low, high = boxes or cell_boxes(cells)
    todo = [(G.parse_wkb(part_wkb)[1][0], np.arange(len(cells)), 0)]
    while todo:
        rings, some, axis = todo.pop()
        if not len(some):
            continue
        if 16 * sum(map(len, rings)) > SMALL_PART:
            rings = trim_part(rings, low[some].min(axis=0), high[some].max(axis=0))
            if rings and len(some) > 1:
                some = some[np.argsort(low[some, axis], kind="stable")]
                todo += [(rings, half, 1 - axis) for half in np.array_split(some, 2)]
                continue
        if rings:
            meet = ((low[some] <= rings[0].max(axis=0)) & (high[some] >= rings[0].min(axis=0))).all(axis=1)
            near = G.polygon_wkb(rings)
            yield from ((cell, near) for cell in cells[some[meet]].tolist())


def unbroken(part_wkb: bytes, west: float, south: float, east: float, north: float) -> Iterator[tuple[bytes, tuple[float, float, float, float]]]:
    """A part and its box, or its pieces and theirs where the part crosses the 180th meridian."""
    if east - west <= 180:
        yield part_wkb, (west, south, east, north)
        return
    for piece in split_antimeridian(G.parse_wkb(part_wkb)[1]):
        yield G.polygon_wkb(piece), G.bbox_of([piece])


def around_parts(rows: list[dict], resolution: Callable[[dict, tuple[float, float, float, float]], int]) -> Iterator[tuple[dict, int, bytes]]:
    """Each row of a polygon part with every cell that the part may reach into, and what matters of the part there.

    ``resolution`` chooses the cells' resolution from the row and the part's box.
    """
    pieces = [(row, piece, box) for row in rows for piece, box in unbroken(row["part_wkb"], row["xmin"], row["ymin"], row["xmax"], row["ymax"])]
    levels = np.array([resolution(row, box) for row, _, box in pieces], dtype=np.int64)
    for level in np.unique(levels):
        some = np.flatnonzero(levels == level)
        at, cells = G.covering_cells(np.array([pieces[k][2] for k in some]), int(level), pad_edges=1.5)
        low, high = cell_boxes(cells)
        ends = np.searchsorted(at, np.arange(len(some) + 1))
        for k, start, end in zip(some.tolist(), ends[:-1], ends[1:]):
            row, piece, _ = pieces[k]
            for cell, near in around_cells(piece, cells[start:end], (low[start:end], high[start:end])):
                yield row, cell, near


def close_pairs(edges: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of edges (x1, y1, x2, y2) whose boxes meet, in blocks of bounded size."""
    low, high = np.minimum(edges[:, :2], edges[:, 2:]), np.maximum(edges[:, :2], edges[:, 2:])
    order = np.argsort(low[:, 0], kind="stable")
    last = np.searchsorted(low[order, 0], high[order, 0], side="right")
    counts = last - np.arange(len(order)) - 1
    blocks = np.cumsum(counts) // PAIRS_AT_ONCE
    for block in np.unique(blocks):
        rows = np.flatnonzero(blocks == block)
        n = counts[rows]
        first = np.repeat(rows, n)
        second = first + 1 + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        a, b = order[first], order[second]
        meet = (low[a, 1] <= high[b, 1]) & (low[b, 1] <= high[a, 1])
        yield a[meet], b[meet]


def meeting_points(edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where edges that are not parallel meet: both edges, the place along each (0 to 1), and the point."""
    found = []
    for a, b in close_pairs(edges):
        p, q = edges[a], edges[b]
        d, e, gap = p[:, 2:] - p[:, :2], q[:, 2:] - q[:, :2], q[:, :2] - p[:, :2]
        cross = lambda v, w: v[:, 0] * w[:, 1] - v[:, 1] * w[:, 0]
        turn = cross(d, e)
        with np.errstate(divide="ignore", invalid="ignore"):
            t, u = cross(gap, e) / turn, cross(gap, d) / turn
        hit = (turn != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
        found.append((a[hit], b[hit], t[hit], u[hit], (p[:, :2] + t[:, None] * d)[hit]))
    return tuple(np.concatenate(columns) for columns in zip(*found))


def ring_edges(ring: np.ndarray) -> np.ndarray:
    return np.hstack([ring[:-1], ring[1:]])


def clean_ring(ring: np.ndarray) -> np.ndarray:
    """The ring closed and without repeated neighbours."""
    ring = ring[np.isfinite(ring).all(axis=1)]
    ring = np.vstack([ring, ring[:1]])
    return ring[np.append(True, (ring[1:] != ring[:-1]).any(axis=1))] if len(ring) else ring


def simple_loops(ring: np.ndarray) -> list[np.ndarray]:
    """A ring cut where it meets itself into loops that don't; loops without an area are dropped."""
    ring = clean_ring(ring)
    n = len(ring) - 1
    if n < 3:
        return []
    first, second, t, u, points = meeting_points(ring_edges(ring))
    apart = (np.abs(first - second) != 1) & (np.abs(first - second) != n - 1)
    nodes: dict[int, list] = {}
    for i, j, s, v, point in zip(first[apart], second[apart], t[apart], u[apart], points[apart]):
        ends = {0.0: ring[int(i)], 1.0: ring[int(i) + 1]}.get(s), {0.0: ring[int(j)], 1.0: ring[int(j) + 1]}.get(v)
        point = tuple(next((end for end in ends if end is not None), point))
        nodes.setdefault(int(i), []).append((s, point))
        nodes.setdefault(int(j), []).append((v, point))
    if not nodes:
        return [ring] if G.ring_area(ring) > 0 else []
    path = []
    for k in range(n):
        path += [tuple(ring[k]), *(point for _, point in sorted(nodes.get(k, [])))]
    path = [point for k, point in enumerate(path) if point != path[k - 1]]
    loops = [loop for loop in uncrossed(path) if len(loop) > 3]
    return [loop for loop in loops if G.ring_area(loop) > 0]


def uncrossed(path: list[tuple]) -> list[np.ndarray]:
    """A closed path that passes some points twice, as loops that touch there but do not cross.

    Where two passes meet, each goes on as the other did, unless that would make them cross.
    """
    onward = [*range(1, len(path)), 0]
    passes: dict[tuple, list[int]] = {}
    for k, point in enumerate(path):
        for j in passes.setdefault(point, []):
            turn = lambda other: math.atan2(other[1] - point[1], other[0] - point[0])
            start = turn(path[j - 1])
            end, *others = ((turn(path[i]) - start) % math.tau for i in (onward[k], k - 1, onward[j]))
            if (others[0] < end) == (others[1] < end):
                onward[j], onward[k] = onward[k], onward[j]
        passes[point].append(k)
    loops, left = [], set(range(len(path)))
    while left:
        k, loop = min(left), []
        while k in left:
            left.remove(k)
            loop.append(path[k])
            k = onward[k]
        loops.append(np.array([*loop, loop[0]]))
    return loops


def first_edge_inside(loop: np.ndarray, part: Part) -> bool:
    x, y = (loop[:1] + loop[1:2]).T / 2
    return bool(G.points_in_part(x, y, part)[0])


def nest(loops: list[np.ndarray]) -> list[Part]:
    """Parts that cover what an odd number of the loops surround; the loops may touch but not cross."""
    parts: list[Part] = []
    for loop in sorted(loops, key=G.ring_area, reverse=True):
        around = next((part for part in parts if first_edge_inside(loop, part)), None)
        if around:
            around.append(loop)
        else:
            parts.append([loop])
    return parts


def mend_part(rings: Part) -> list[Part]:
    """Valid parts that cover the same ground: inside the outer ring by the even-odd rule, and not so inside a hole.

    Holes beside the outer ring go. A hole that crosses it stays as it is, which ``rings_cross`` tells.
    """
    split = [simple_loops(ring) for ring in rings]
    if all(len(loops) == 1 for loops in split):
        return [[loops[0] for loops in split]]
    parts = nest(split[0])
    for loops in split[1:]:
        for hole, *islands in nest(loops):
            around = next((part for part in parts if first_edge_inside(hole, part)), None)
            if around:
                around.append(hole)
                parts += [[island] for island in islands]
    return parts


def rings_cross(rings: Part) -> bool:
    """Whether any two edges of a part cross between their ends."""
    _, _, t, u, _ = meeting_points(np.vstack([ring_edges(r) for r in rings]))
    inner = lambda s: (s > AREA_TOLERANCE) & (s < 1 - AREA_TOLERANCE)
    return bool((inner(t) & inner(u)).any())


def split_antimeridian(parts: list[Part]) -> list[Part]:
    """Parts cut at the 180th meridian, all longitudes within -180 to 180.

    A step of over 180 degrees between two vertices means that the ring crosses the meridian.
    """
    found = []
    for rings in parts:
        if not rings or not len(rings[0]):
            continue
        turned = []
        for ring in rings:
            lon = np.unwrap(ring[:, 0], period=360)
            if turned:  # holes follow their outer ring
                lon = lon + 360 * np.round((turned[0][:, 0].mean() - lon.mean()) / 360)
            turned.append(np.column_stack([lon, ring[:, 1]]))
        if all((a == b).all() for a, b in zip(turned, rings)) and np.abs(rings[0][:, 0]).max() <= 180:
            found.append(rings)
            continue
        for west in (-540, -180, 180):
            for part in clip_parts([turned], (west, -90), (west + 360, 90)):
                found.append([ring - [west + 180, 0] for ring in part])
    return found
