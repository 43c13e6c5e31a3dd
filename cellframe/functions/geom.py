"""Geometry helpers that run inside Spark tasks on NumPy arrays.

Geometries travel through Spark as WKB (``binary``). Inside a task they are
decoded into a small nested form: a list of parts, each a list of rings, each
an (n, 2) float64 array of (x = longitude, y = latitude) vertices.
"""

from __future__ import annotations

import math
import struct

import numpy as np

from cellframe.functions import hexgrid as hg

WKB_POINT = 1
WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6

# Mean H3 cell edge length in km at resolutions 0..15.
EDGE_KM = [
    1107.712591, 418.6760055, 158.2446558, 59.81085794, 22.6063794, 8.544408276,
    3.229482772, 1.220629759, 0.461354684, 0.174375668, 0.065907807, 0.024910561,
    0.009415526, 0.003559893, 0.001348575, 0.000509713,
]
# Mean H3 cell area in km2 at resolutions 8 and 10, as used for area estimates.
CELL_KM2_RES8 = 0.737327598
CELL_KM2_RES10 = 0.015047502
KM_PER_DEG = 111.195
# No descendant's centre lies farther from a cell's centre than this, in mean edge lengths (1.35 at most, from resolution 1 and below 80 degrees).
REACH_EDGES = 1.5


def parse_wkb(b):
    """Decode WKB POINT / POLYGON / MULTIPOLYGON into (type, parts).

    Parts are lists of rings (arrays of shape (n, 2)); a point is one part with
    one single-vertex ring. Returns (None, []) for null input and raises on
    other geometry types.
    """
    if b is None:
        return None, []
    b = bytes(b)
    gtype, parts, _ = _parse(b, 0)
    return gtype, parts


def _parse(b, off):
    order = "<" if b[off] == 1 else ">"
    gtype = struct.unpack_from(order + "I", b, off + 1)[0]
    has_z = False
    if gtype > 1000:
        has_z = (gtype // 1000) in (1, 3)
        gtype = gtype % 1000
    dims = 3 if has_z else 2
    off += 5
    if gtype == WKB_POINT:
        xy = np.frombuffer(b, dtype=order + "f8", count=dims, offset=off)[:2].reshape(1, 2)
        return WKB_POINT, [[xy.astype(np.float64)]], off + 8 * dims
    if gtype == WKB_POLYGON:
        rings, off = _parse_rings(b, off, order, dims)
        return WKB_POLYGON, ([rings] if rings else []), off
    if gtype == WKB_MULTIPOLYGON:
        n = struct.unpack_from(order + "I", b, off)[0]
        off += 4
        parts = []
        for _ in range(n):
            _, sub, off = _parse(b, off)
            parts.extend(sub)
        return WKB_MULTIPOLYGON, parts, off
    raise ValueError(f"unsupported WKB geometry type {gtype}")


def _parse_rings(b, off, order, dims):
    nr = struct.unpack_from(order + "I", b, off)[0]
    off += 4
    rings = []
    for _ in range(nr):
        n = struct.unpack_from(order + "I", b, off)[0]
        off += 4
        arr = np.frombuffer(b, dtype=order + "f8", count=n * dims, offset=off).reshape(n, dims)
        rings.append(arr[:, :2].astype(np.float64))
        off += 8 * n * dims
    return rings, off


def polygon_wkb(rings):
    """Little-endian WKB POLYGON from a list of (n, 2) rings."""
    out = [struct.pack("<BII", 1, WKB_POLYGON, len(rings))]
    for r in rings:
        r = np.ascontiguousarray(r, dtype="<f8")
        out.append(struct.pack("<I", len(r)))
        out.append(r.tobytes())
    return b"".join(out)


def multipolygon_wkb(parts):
    """Little-endian WKB MULTIPOLYGON from a list of parts."""
    out = [struct.pack("<BII", 1, WKB_MULTIPOLYGON, len(parts))]
    for rings in parts:
        out.append(polygon_wkb(rings))
    return b"".join(out)


def point_wkb(x, y):
    return struct.pack("<BIdd", 1, WKB_POINT, float(x), float(y))


def geometry_wkb(gtype, parts):
    """Little-endian WKB of what ``parse_wkb`` returned, in the same geometry type."""
    if gtype == WKB_POINT:
        return point_wkb(*parts[0][0][0])
    if gtype == WKB_POLYGON:
        return polygon_wkb(parts[0] if parts else [])
    return multipolygon_wkb(parts)


def bbox_of(parts):
    if not parts:
        return None
    allv = np.concatenate([r for p in parts for r in p if len(r)]) if any(len(r) for p in parts for r in p) else None
    if allv is None:
        return None
    return float(allv[:, 0].min()), float(allv[:, 1].min()), float(allv[:, 0].max()), float(allv[:, 1].max())


# ---------------------------------------------------------------------------
# point in polygon
# ---------------------------------------------------------------------------

def points_in_ring(px, py, ring, chunk=2_000_000):
    """Even-odd test of many points against one ring (strict interior)."""
    ring = np.asarray(ring, dtype=np.float64)
    if len(ring) < 3 or len(px) == 0:
        return np.zeros(len(px), dtype=bool)
    x1, y1 = ring[:-1, 0], ring[:-1, 1]
    x2, y2 = ring[1:, 0], ring[1:, 1]
    if ring[0, 0] != ring[-1, 0] or ring[0, 1] != ring[-1, 1]:
        x1 = np.append(x1, ring[-1, 0])
        y1 = np.append(y1, ring[-1, 1])
        x2 = np.append(x2, ring[0, 0])
        y2 = np.append(y2, ring[0, 1])
    keep = y1 != y2
    x1, y1, x2, y2 = x1[keep], y1[keep], x2[keep], y2[keep]
    inside = np.zeros(len(px), dtype=bool)
    if len(x1) == 0:
        return inside
    step = max(1, chunk // len(x1))
    slope = (x2 - x1) / (y2 - y1)
    for s in range(0, len(px), step):
        qx = px[s:s + step, None]
        qy = py[s:s + step, None]
        cross = ((y1 > qy) != (y2 > qy)) & (qx < x1 + (qy - y1) * slope)
        inside[s:s + step] = (np.count_nonzero(cross, axis=1) % 2) == 1
    return inside


def points_on_ring(px, py, ring, eps=1e-12, chunk=2_000_000):
    """True where a point lies on a ring's boundary (within eps)."""
    ring = np.asarray(ring, dtype=np.float64)
    if len(ring) < 2 or len(px) == 0:
        return np.zeros(len(px), dtype=bool)
    x1, y1 = ring[:-1, 0], ring[:-1, 1]
    x2, y2 = ring[1:, 0], ring[1:, 1]
    on = np.zeros(len(px), dtype=bool)
    step = max(1, chunk // max(1, len(x1)))
    dx = x2 - x1
    dy = y2 - y1
    for s in range(0, len(px), step):
        qx = px[s:s + step, None]
        qy = py[s:s + step, None]
        crs = (qx - x1) * dy - (qy - y1) * dx
        within = (np.minimum(x1, x2) - eps <= qx) & (qx <= np.maximum(x1, x2) + eps) & \
                 (np.minimum(y1, y2) - eps <= qy) & (qy <= np.maximum(y1, y2) + eps)
        on[s:s + step] = np.any((np.abs(crs) <= eps) & within, axis=1)
    return on


def points_in_part(px, py, rings, boundary=False):
    """Points inside the outer ring and not inside a hole.

    With boundary=True a point on the outer ring counts as inside and a point
    on a hole's ring is not strictly inside that hole.
    """
    if not rings:
        return np.zeros(len(px), dtype=bool)
    inside = points_in_ring(px, py, rings[0])
    if boundary:
        inside |= points_on_ring(px, py, rings[0])
    for hole in rings[1:]:
        in_hole = points_in_ring(px, py, hole)
        if boundary:
            in_hole &= ~points_on_ring(px, py, hole)
        inside &= ~in_hole
    return inside


class RingEdges:
    """The edges of many parts at once, so that each of many points can be tested against its own part.

    A point names its part by position. It is paired only with the edges at its own
    height, in blocks of bounded size.
    """

    PAIRS_AT_ONCE = 1 << 17

    def __init__(self, parts):
        rings = [np.vstack([r, r[:1]]) if len(r) and (r[0] != r[-1]).any() else r for rings in parts for r in rings]
        lengths = np.array([max(0, len(r) - 1) for r in rings], dtype=np.int64)
        vertices = np.concatenate(rings) if rings else np.zeros((0, 2))
        joint = np.cumsum([len(r) for r in rings])[:-1] - 1 if rings else []
        onward = np.ones(max(0, len(vertices) - 1), dtype=bool)
        onward[np.asarray(joint, dtype=np.int64)] = False  # from one ring's end to the next one's start
        self.x1, self.y1 = vertices[:-1][onward].T
        self.x2, self.y2 = vertices[1:][onward].T
        self.low, self.high = np.minimum(self.y1, self.y2), np.maximum(self.y1, self.y2)
        with np.errstate(divide="ignore", invalid="ignore"):  # no point is paired with a level edge
            self.slope = (self.x2 - self.x1) / (self.y2 - self.y1)
        counts = np.array([len(p) for p in parts], dtype=np.int64)
        self.part = np.repeat(np.repeat(np.arange(len(parts)), counts), lengths)  # the part of each edge
        self.ring = np.repeat(np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts), lengths)  # its ring's place in the part

    def _pairs(self, edges, margin, py, part):
        """Blocks of (point, edge) for each point of an edge's part that is not above or below the edge by more than the margin.

        An edge's upper end counts only with a margin.
        """
        order = np.lexsort((py, part))
        heights = np.sort(py)
        place = lambda part, y, side="left": part * (len(py) + 1) + np.searchsorted(heights, y, side)
        places = place(part[order], py[order])
        first = np.searchsorted(places, place(self.part[edges], self.low[edges] - margin))
        last = np.searchsorted(places, place(self.part[edges], self.high[edges] + margin, "right" if margin else "left"))
        some = np.flatnonzero(last > first)
        edges, first, counts = edges[some], first[some], (last - first)[some]
        total = np.cumsum(counts)
        at = 0
        while at < len(edges):
            stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + self.PAIRS_AT_ONCE, "right")))
            n = counts[at:stop]
            yield order[np.arange(n.sum()) + np.repeat(first[at:stop] - (np.cumsum(n) - n), n)], np.repeat(edges[at:stop], n)
            at = stop

    def hold(self, px, py, part):
        """Which points lie inside the outer ring of their part and in none of its holes."""
        inside = np.zeros(len(px), dtype=bool)
        for k in range(int(self.ring.max(initial=0)) + 1):
            rows = np.flatnonzero(inside) if k else np.arange(len(px))
            x, y = px[rows], py[rows]
            odd = np.zeros(len(rows), dtype=bool)
            for point, edge in self._pairs(np.flatnonzero(self.ring == k), 0, y, part[rows]):
                right = x[point] < self.x1[edge] + (y[point] - self.y1[edge]) * self.slope[edge]
                odd ^= np.bincount(point[right], minlength=len(rows)) % 2 == 1
            inside[rows] = ~odd if k else odd
        return inside

    def near(self, px, py, part, lon_scale, reach):
        """Which points have an edge of their part within a planar distance (degrees of latitude)."""
        found = np.zeros(len(px), dtype=bool)
        for point, edge in self._pairs(np.arange(len(self.x1)), reach, py, part):
            scale, lon = lon_scale[point], px[point]
            x, end = (self.x1[edge] - lon) * scale, (self.x2[edge] - lon) * scale
            close = np.flatnonzero((np.minimum(x, end) <= reach) & (np.maximum(x, end) >= -reach) & ~found[point])
            point, edge, x, dx = point[close], edge[close], x[close], (end - x)[close]
            y, dy = self.y1[edge] - py[point], self.y2[edge] - self.y1[edge]
            length = dx * dx + dy * dy
            t = np.clip(-(x * dx + y * dy) / np.where(length > 0, length, 1), 0, 1)
            found[point[np.hypot(x + t * dx, y + t * dy) <= reach]] = True
        return found


def ring_area(ring):
    """Absolute planar shoelace area of a ring."""
    r = np.asarray(ring, dtype=np.float64)
    if len(r) < 3:
        return 0.0
    x, y = r[:, 0], r[:, 1]
    return abs(float(np.dot(x, np.roll(y, -1)) - np.dot(np.roll(x, -1), y))) / 2.0


# ---------------------------------------------------------------------------
# covering cells of bounding boxes
# ---------------------------------------------------------------------------

def cover_cells(xmin, ymin, xmax, ymax, res, pad_edges=2.0):
    """All cells at `res` that may hold a point of the box or a descendant centre in it."""
    return covering_cells(np.array([[xmin, ymin, xmax, ymax]]), res, pad_edges)[1]


def covering_cells(boxes, res, pad_edges=2.0, points_at_once=400_000):
    """(position of the box, cell): for each box (xmin, ymin, xmax, ymax) the cells at `res` that may hold a point or a descendant centre in it.

    A box is widened by `pad_edges` mean edge lengths and sampled on a grid
    finer than the smallest cell's inner radius, so every cell touching the
    widened box is found.
    """
    xmin, ymin, xmax, ymax = np.asarray(boxes, dtype=np.float64).reshape(-1, 4).T
    pad_deg = pad_edges * EDGE_KM[res] / KM_PER_DEG
    step_deg = 0.35 * EDGE_KM[res] / KM_PER_DEG
    lat0, lat1 = np.maximum(-90.0, ymin - pad_deg), np.minimum(90.0, ymax + pad_deg)
    coslat = np.maximum(0.02, np.minimum(np.cos(np.radians(lat0)), np.cos(np.radians(lat1))))
    lon0, lon1 = xmin - pad_deg / coslat, xmax + pad_deg / coslat
    all_round = lon1 - lon0 >= 360.0
    lon0, lon1 = np.where(all_round, -180.0, lon0), np.where(all_round, 180.0, lon1)
    ny = np.ceil((lat1 - lat0) / step_deg).astype(np.int64) + 1
    nx = np.ceil((lon1 - lon0) / (step_deg / coslat)).astype(np.int64) + 1
    ends = np.cumsum(ny * nx)
    held = [np.zeros((0, 2), dtype=np.int64)]
    for s in range(0, int(ends[-1]) if len(ends) else 0, points_at_once):  # bounds memory
        point = np.arange(s, min(s + points_at_once, int(ends[-1])))
        box = np.searchsorted(ends, point, side="right")
        row, column = np.divmod(point - (ends - ny * nx)[box], nx[box])
        lat = lat0[box] + row * ((lat1 - lat0) / np.maximum(1, ny - 1))[box]
        lon = lon0[box] + column * ((lon1 - lon0) / np.maximum(1, nx - 1))[box]
        held.append(_distinct_rows(box, hg.latlng_to_cell(np.minimum(lat, 90.0), (lon + 180.0) % 360.0 - 180.0, res)))
    return _distinct_rows(*np.concatenate(held).T).T


def _distinct_rows(first, second):
    order = np.lexsort((second, first))
    rows = np.column_stack([first[order], second[order]])
    return rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))] if len(rows) else rows


def children(cells, res):
    """All descendants at `res` of an array of cells of one coarser resolution.

    Pentagon cells skip the deleted k-axis (digit 1) sub-sequence.
    """
    cells = np.asarray(cells, dtype=np.int64)
    if len(cells) == 0:
        return cells, cells
    parent_res = int(hg.cell_resolution(cells[:1])[0])
    k = res - parent_res
    n = 7 ** k
    # digit patterns for k levels
    pat = np.arange(n, dtype=np.int64)
    digits = np.zeros((n, k), dtype=np.int64)
    rem = pat.copy()
    for lvl in range(k - 1, -1, -1):
        digits[:, lvl] = rem % 7
        rem //= 7
    bits = np.zeros(n, dtype=np.int64)
    for lvl in range(k):
        shift = (hg.MAX_RES - (parent_res + lvl + 1)) * 3
        bits |= digits[:, lvl] << shift
    # first non-zero new digit, for pentagon filtering
    lead = np.zeros(n, dtype=np.int64)
    found = np.zeros(n, dtype=bool)
    for lvl in range(k):
        d = digits[:, lvl]
        take = (~found) & (d != 0)
        lead = np.where(take, d, lead)
        found |= take
    clear = np.int64(((1 << (3 * k)) - 1) << ((hg.MAX_RES - res) * 3))
    base = (cells & ~np.int64(0xF << 52)) | np.int64(res << 52)
    base = base & ~clear
    out = (base[:, None] | bits[None, :])
    parent = np.repeat(cells, n).reshape(len(cells), n)
    bc = (cells >> 45) & 0x7F
    # a cell is a pentagon when its base cell is and all its digits are 0
    digit_mask = np.int64((1 << (3 * (hg.MAX_RES - parent_res))) - 1)
    low = cells & np.int64((1 << 45) - 1)
    zero_digits = (low >> (3 * (hg.MAX_RES - parent_res))) == 0
    pent = hg.IS_PENTAGON[bc] & zero_digits
    del digit_mask
    ok = np.ones((len(cells), n), dtype=bool)
    if pent.any():
        ok[pent] = lead[None, :] != hg.K_DIGIT
    return parent[ok], out[ok]


def descendant_counts(cells, res):
    """Number of descendants at `res` of each cell (pentagons have fewer)."""
    cells = np.asarray(cells, dtype=np.int64)
    if len(cells) == 0:
        return np.zeros(0, dtype=np.int64)
    parent_res = int(hg.cell_resolution(cells[:1])[0])
    k = res - parent_res
    bc = (cells >> 45) & 0x7F
    zero_digits = ((cells & np.int64((1 << 45) - 1)) >> (3 * (hg.MAX_RES - parent_res))) == 0
    pent = hg.IS_PENTAGON[bc] & zero_digits
    return np.where(pent, 1 + 5 * (7 ** k - 1) // 6, 7 ** k).astype(np.int64)


def neighbours(cells):
    """Pairs (cell, neighbour) over every shared edge, from an array of cells of one resolution.

    A neighbour is what lies one cell's width away from the centre in the grid of
    the cell's face. A pentagon's five are found by looking in more directions.
    """
    cells = np.asarray(cells, dtype=np.int64)
    if len(cells) == 0:
        return cells, cells
    res_arr, bc, digits = hg._unpack(cells)
    res = int(res_arr[0])
    pentagon = descendant_counts(cells, res + 1) == 6
    face, i, j, k = hg._cells_to_face_ijk(res_arr, bc, digits, res)
    x, y = hg._ijk_to_hex2d(i, j, k)
    found = []
    for some, directions in ((~pentagon, 6), (pentagon, 30)):
        for angle in np.arange(directions) * (math.tau / directions) if some.any() else ():
            other = hg.latlng_to_cell_rad(*hg._hex2d_to_geo(x[some] + math.cos(angle), y[some] + math.sin(angle), face[some], res), res)
            found.append(np.column_stack([cells[some], other]))
    pairs = np.concatenate(found)
    if pentagon.any():
        pairs = np.unique(pairs, axis=0)
    return pairs[:, 0], pairs[:, 1]
