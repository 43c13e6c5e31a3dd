"""H3 hexagonal grid arithmetic on NumPy arrays.

The grid is the public H3 system: an icosahedron whose 20 faces carry an
aperture-7 hexagonal grid, projected to the sphere with a gnomonic projection
centred on each face. A cell id is a 64-bit integer holding the resolution,
one of 122 resolution-0 base cells and one 3-bit digit per finer resolution.

Everything here works on whole NumPy arrays so that it can run inside Arrow
batches of a Spark task; rows whose base cell is one of the 12 pentagons take
a scalar path, since pentagons need digit-by-digit care.

Only the published constants are stated (face centres, face axis azimuths,
base-cell home positions, pentagon offset faces). The larger lookup tables --
which base cell and rotation a position on each face belongs to, and how
adjacent faces unfold onto each other -- are derived from that geometry when
the module is first used.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

# Resolution 0 cell edge length in gnomonic units, sqrt(7) and the Class III
# rotation angle asin(sqrt(3/28)), as defined by the H3 grid.
RES0_U_GNOMONIC = 0.38196601125010500003
SQRT7 = 2.6457513110645905905016157536392604257102
AP7_ROT_RADS = 0.333473172251832115336090755351601070065900389
SQRT3_2 = 0.8660254037844386467637231707529361834714
EPSILON = 0.0000000000000001
TWO_PI = 2.0 * math.pi
MAX_RES = 15

# Icosahedron face centres of the H3 grid as (lat, lng) in radians, faces 0..19.
FACE_CENTER_GEO = np.array([
    [0.803582649718989942, 1.248397419617396099],
    [1.307747883455638156, 2.536945009877921159],
    [1.054751253523952054, -1.347517358900396623],
    [0.600191595538186799, -0.450603909469755746],
    [0.491715428198773866, 0.401988202911306943],
    [0.172745327415618701, 1.678146885280433686],
    [0.605929321571350690, 2.953923329812411617],
    [0.427370518328979641, -1.888876200336285401],
    [-0.079066118549212831, -0.733429513380867741],
    [-0.230961644455383637, 0.506495587332349035],
    [0.079066118549212831, 2.408163140208925497],
    [0.230961644455383637, -2.635097066257444203],
    [-0.172745327415618701, -1.463445768309359553],
    [-0.605929321571350690, -0.187669323777381622],
    [-0.427370518328979641, 1.252716453253507838],
    [-0.600191595538186799, 2.690988744120037492],
    [-0.491715428198773866, -2.739604450678486295],
    [-0.803582649718989942, -1.893195233972397139],
    [-1.307747883455638156, -0.604647643711872080],
    [-1.054751253523952054, 1.794075294689396615],
])

# Azimuth in radians of the Class II i-axis at each face centre, faces 0..19.
FACE_AXIS_AZ = np.array([
    5.619958268523939882, 5.760339081714187279, 0.780213654393430055,
    0.430469363979999913, 6.130269123335111400, 2.692877706530642877,
    2.982963003477243874, 3.532912002790141181, 3.494305004259568154,
    3.003214169499538391, 5.930472956509811562, 0.138378484090254847,
    0.448714947059150361, 0.158629650112549365, 5.891865957979238535,
    2.711123289609793325, 3.294508837434268316, 3.804819692245439833,
    3.664438879055192436, 2.361378999196363184,
])

# Home face and resolution-0 (i, j, k) position of base cells 0..121, in order.
BASE_CELL_HOME = [
    (1, 1, 0, 0), (2, 1, 1, 0), (1, 0, 0, 0), (2, 1, 0, 0), (0, 2, 0, 0),
    (1, 1, 1, 0), (1, 0, 0, 1), (2, 0, 0, 0), (0, 1, 0, 0), (2, 0, 1, 0),
    (1, 0, 1, 0), (1, 0, 1, 1), (3, 1, 0, 0), (3, 1, 1, 0), (11, 2, 0, 0),
    (4, 1, 0, 0), (0, 0, 0, 0), (6, 0, 1, 0), (0, 0, 0, 1), (2, 0, 1, 1),
    (7, 0, 0, 1), (2, 0, 0, 1), (0, 1, 1, 0), (6, 0, 0, 1), (10, 2, 0, 0),
    (6, 0, 0, 0), (3, 0, 0, 0), (11, 1, 0, 0), (4, 1, 1, 0), (3, 0, 1, 0),
    (0, 0, 1, 1), (4, 0, 0, 0), (5, 0, 1, 0), (0, 0, 1, 0), (7, 0, 1, 0),
    (11, 1, 1, 0), (7, 0, 0, 0), (10, 1, 0, 0), (12, 2, 0, 0), (6, 1, 0, 1),
    (7, 1, 0, 1), (4, 0, 0, 1), (3, 0, 0, 1), (3, 0, 1, 1), (4, 0, 1, 0),
    (6, 1, 0, 0), (11, 0, 0, 0), (8, 0, 0, 1), (5, 0, 0, 1), (14, 2, 0, 0),
    (5, 0, 0, 0), (12, 1, 0, 0), (10, 1, 1, 0), (4, 0, 1, 1), (12, 1, 1, 0),
    (7, 1, 0, 0), (11, 0, 1, 0), (10, 0, 0, 0), (13, 2, 0, 0), (10, 0, 0, 1),
    (11, 0, 0, 1), (9, 0, 1, 0), (8, 0, 1, 0), (6, 2, 0, 0), (8, 0, 0, 0),
    (9, 0, 0, 1), (14, 1, 0, 0), (5, 1, 0, 1), (16, 0, 1, 1), (8, 1, 0, 1),
    (5, 1, 0, 0), (12, 0, 0, 0), (7, 2, 0, 0), (12, 0, 1, 0), (10, 0, 1, 0),
    (9, 0, 0, 0), (13, 1, 0, 0), (16, 0, 0, 1), (15, 0, 1, 1), (15, 0, 1, 0),
    (16, 0, 1, 0), (14, 1, 1, 0), (13, 1, 1, 0), (5, 2, 0, 0), (8, 1, 0, 0),
    (14, 0, 0, 0), (9, 1, 0, 1), (14, 0, 0, 1), (17, 0, 0, 1), (12, 0, 0, 1),
    (16, 0, 0, 0), (17, 0, 1, 1), (15, 0, 0, 1), (16, 1, 0, 1), (9, 1, 0, 0),
    (15, 0, 0, 0), (13, 0, 0, 0), (8, 2, 0, 0), (13, 0, 1, 0), (17, 1, 0, 1),
    (19, 0, 1, 0), (14, 0, 1, 0), (19, 0, 1, 1), (17, 0, 1, 0), (13, 0, 0, 1),
    (17, 0, 0, 0), (16, 1, 0, 0), (9, 2, 0, 0), (15, 1, 0, 1), (15, 1, 0, 0),
    (18, 0, 1, 1), (18, 0, 0, 1), (19, 0, 0, 1), (17, 1, 0, 0), (19, 0, 0, 0),
    (18, 0, 1, 0), (18, 1, 0, 1), (19, 2, 0, 0), (19, 1, 0, 0), (18, 0, 0, 0),
    (19, 1, 0, 1), (18, 1, 0, 0),
]

# Pentagon base cells with the two faces on which a leading k-axis digit is
# rotated clockwise rather than counter-clockwise (none for the polar two).
PENTAGON_CW_FACES = {
    4: (), 14: (2, 6), 24: (1, 5), 38: (3, 7), 49: (0, 9), 58: (4, 8),
    63: (11, 15), 72: (12, 16), 83: (10, 19), 97: (13, 17), 107: (14, 18),
    117: (),
}

NUM_BASE_CELLS = 122
IS_PENTAGON = np.zeros(NUM_BASE_CELLS, dtype=bool)
IS_PENTAGON[list(PENTAGON_CW_FACES)] = True

# Digit directions: unit (i, j, k) vector of each digit 0..6.
UNIT_IJK = np.array([
    [0, 0, 0], [0, 0, 1], [0, 1, 0], [0, 1, 1], [1, 0, 0], [1, 0, 1], [1, 1, 0],
], dtype=np.int64)
# Digit after one 60-degree counter-clockwise / clockwise rotation.
ROT_CCW = np.array([0, 5, 3, 1, 6, 4, 2], dtype=np.int64)
ROT_CW = np.array([0, 3, 6, 2, 5, 1, 4], dtype=np.int64)
K_DIGIT = 1
IK_DIGIT = 5
I_DIGIT = 4

CELL_MODE = 1
DIGITS_ALL_SEVEN = (1 << 45) - 1

# Neighbour quadrants of a face, as used by the overage adjustment.
IJ, KI, JK = 1, 2, 3


def _pos_angle(a):
    a = np.where(a < 0.0, a + TWO_PI, a)
    return np.where(a >= TWO_PI, a - TWO_PI, a)


def _face_center_xyz():
    lat, lng = FACE_CENTER_GEO[:, 0], FACE_CENTER_GEO[:, 1]
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)


FACE_CENTER_XYZ = _face_center_xyz()


# ---------------------------------------------------------------------------
# ijk integer coordinates (arrays of shape (n,) each)
# ---------------------------------------------------------------------------

def _normalize(i, j, k):
    m = np.minimum(np.minimum(i, j), k)
    return i - m, j - m, k - m


def _round_half_away(x):
    return np.where(x >= 0, np.floor(x + 0.5), -np.floor(-x + 0.5)).astype(np.int64)


def _up_ap7(i, j, k):
    """Parent position in the Class III (counter-clockwise) aperture-7 step."""
    a = i - k
    b = j - k
    ni = _round_half_away((3 * a - b) / 7.0)
    nj = _round_half_away((a + 2 * b) / 7.0)
    return _normalize(ni, nj, np.zeros_like(ni))


def _up_ap7r(i, j, k):
    """Parent position in the Class II (clockwise) aperture-7 step."""
    a = i - k
    b = j - k
    ni = _round_half_away((2 * a + b) / 7.0)
    nj = _round_half_away((3 * b - a) / 7.0)
    return _normalize(ni, nj, np.zeros_like(ni))


def _down_ap7(i, j, k):
    """Centre child position in the Class III step."""
    return _normalize(3 * i + j, 3 * j + k, i + 3 * k)


def _down_ap7r(i, j, k):
    """Centre child position in the Class II step."""
    return _normalize(3 * i + k, i + 3 * j, j + 3 * k)


def _rotate60ccw(i, j, k):
    return _normalize(i + k, i + j, j + k)


def _rotate60cw(i, j, k):
    return _normalize(i + j, j + k, i + k)


def _ijk_to_hex2d(i, j, k):
    a = (i - k).astype(np.float64)
    b = (j - k).astype(np.float64)
    return a - 0.5 * b, b * SQRT3_2


def _hex2d_to_ijk(x, y):
    """Quantise hex2d points to the containing hexagon's ijk coordinates."""
    a1 = np.abs(x)
    a2 = np.abs(y)
    x2 = a2 / SQRT3_2
    x1 = a1 + x2 / 2.0
    m1 = np.floor(x1).astype(np.int64)
    m2 = np.floor(x2).astype(np.int64)
    r1 = x1 - m1
    r2 = x2 - m2

    i = np.empty_like(m1)
    j = np.empty_like(m2)

    c1 = r1 < 0.5
    c1a = c1 & (r1 < 1.0 / 3.0)
    c1b = c1 & ~(r1 < 1.0 / 3.0)
    c2 = ~c1
    c2a = c2 & (r1 < 2.0 / 3.0)
    c2b = c2 & ~(r1 < 2.0 / 3.0)

    # r1 < 1/3
    sel = c1a & (r2 < (1.0 + r1) / 2.0)
    i[sel], j[sel] = m1[sel], m2[sel]
    sel = c1a & ~(r2 < (1.0 + r1) / 2.0)
    i[sel], j[sel] = m1[sel], m2[sel] + 1
    # 1/3 <= r1 < 1/2
    jj = np.where(r2 < (1.0 - r1), m2, m2 + 1)
    ii = np.where(((1.0 - r1) <= r2) & (r2 < (2.0 * r1)), m1 + 1, m1)
    i[c1b], j[c1b] = ii[c1b], jj[c1b]
    # 1/2 <= r1 < 2/3
    jj = np.where(r2 < (1.0 - r1), m2, m2 + 1)
    ii = np.where(((2.0 * r1 - 1.0) < r2) & (r2 < (1.0 - r1)), m1, m1 + 1)
    i[c2a], j[c2a] = ii[c2a], jj[c2a]
    # r1 >= 2/3
    sel = c2b & (r2 < (r1 / 2.0))
    i[sel], j[sel] = m1[sel] + 1, m2[sel]
    sel = c2b & ~(r2 < (r1 / 2.0))
    i[sel], j[sel] = m1[sel] + 1, m2[sel] + 1

    # fold across the axes
    neg_x = x < 0.0
    even = (j % 2) == 0
    i_even = i - 2 * (i - j // 2)
    i_odd = i - (2 * (i - (j + 1) // 2) + 1)
    i = np.where(neg_x, np.where(even, i_even, i_odd), i)
    neg_y = y < 0.0
    i = np.where(neg_y, i - (2 * j + 1) // 2, i)
    j = np.where(neg_y, -j, j)
    k = np.zeros_like(i)
    # remove negatives then the common minimum
    return _normalize_signed(i, j, k)


def _normalize_signed(i, j, k):
    neg = i < 0
    j = np.where(neg, j - i, j)
    k = np.where(neg, k - i, k)
    i = np.where(neg, 0, i)
    neg = j < 0
    i = np.where(neg, i - j, i)
    k = np.where(neg, k - j, k)
    j = np.where(neg, 0, j)
    neg = k < 0
    i = np.where(neg, i - k, i)
    j = np.where(neg, j - k, j)
    k = np.where(neg, 0, k)
    return _normalize(i, j, k)


def _add(a, b):
    return _normalize_signed(a[0] + b[0], a[1] + b[1], a[2] + b[2])


def _sub(a, b):
    return _normalize_signed(a[0] - b[0], a[1] - b[1], a[2] - b[2])


def _digit_of_unit(i, j, k):
    """Digit of a normalised unit ijk vector (7 when it is not a unit vector)."""
    code = i * 9 + j * 3 + k
    table = np.full(27, 7, dtype=np.int64)
    for d, (a, b, c) in enumerate(UNIT_IJK):
        table[a * 9 + b * 3 + c] = d
    ok = (i <= 2) & (j <= 2) & (k <= 2) & (i >= 0) & (j >= 0) & (k >= 0)
    return np.where(ok, table[np.clip(code, 0, 26)], 7)


# ---------------------------------------------------------------------------
# sphere <-> face hex2d
# ---------------------------------------------------------------------------

def _azimuth(lat1, lng1, lat2, lng2):
    return np.arctan2(
        np.cos(lat2) * np.sin(lng2 - lng1),
        np.cos(lat1) * np.sin(lat2) - np.sin(lat1) * np.cos(lat2) * np.cos(lng2 - lng1),
    )


def _closest_face(lat, lng):
    xyz = np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)
    d = ((xyz[:, None, :] - FACE_CENTER_XYZ[None, :, :]) ** 2).sum(axis=2)
    face = np.argmin(d, axis=1)
    return face, d[np.arange(len(face)), face]


def _geo_to_hex2d_on_face(lat, lng, face, res):
    """Hex2d coordinates of points in the gnomonic plane of the given faces."""
    flat = FACE_CENTER_GEO[face, 0]
    flng = FACE_CENTER_GEO[face, 1]
    xyz = np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)
    sqd = ((xyz - FACE_CENTER_XYZ[face]) ** 2).sum(axis=1)
    return _hex2d_from(lat, lng, face, sqd, res, flat, flng)


def _hex2d_from(lat, lng, face, sqd, res, flat, flng):
    r = np.arccos(np.clip(1.0 - sqd / 2.0, -1.0, 1.0))
    theta = _pos_angle(FACE_AXIS_AZ[face] - _pos_angle(_azimuth(flat, flng, lat, lng)))
    if res % 2 == 1:
        theta = _pos_angle(theta - AP7_ROT_RADS)
    rr = np.tan(r)
    rr = rr / RES0_U_GNOMONIC
    for _ in range(res):
        rr = rr * SQRT7
    x = rr * np.cos(theta)
    y = rr * np.sin(theta)
    tiny = r < EPSILON
    x = np.where(tiny, 0.0, x)
    y = np.where(tiny, 0.0, y)
    return x, y


def _geo_to_hex2d(lat, lng, res):
    face, sqd = _closest_face(lat, lng)
    x, y = _hex2d_from(lat, lng, face, sqd, res, FACE_CENTER_GEO[face, 0], FACE_CENTER_GEO[face, 1])
    return face, x, y


def _az_distance(lat1, lng1, az, dist):
    """Point at a given azimuth and angular distance from a start point."""
    az = _pos_angle(az)
    sinlat = np.clip(np.sin(lat1) * np.cos(dist) + np.cos(lat1) * np.sin(dist) * np.cos(az), -1.0, 1.0)
    lat2 = np.arcsin(sinlat)
    with np.errstate(divide="ignore", invalid="ignore"):
        inv = 1.0 / np.cos(lat2)
        sinlng = np.clip(np.sin(az) * np.sin(dist) * inv, -1.0, 1.0)
        coslng = np.clip((np.cos(dist) - np.sin(lat1) * np.sin(lat2)) / np.cos(lat1) * inv, -1.0, 1.0)
    lng2 = _constrain_lng(lng1 + np.arctan2(sinlng, coslng))
    # due north or south
    north = az < EPSILON
    south = np.abs(az - math.pi) < EPSILON
    ns = north | south
    lat_ns = np.where(north, lat1 + dist, lat1 - dist)
    lat2 = np.where(ns, lat_ns, lat2)
    lng2 = np.where(ns, _constrain_lng(lng1), lng2)
    npole = np.abs(lat2 - math.pi / 2) < EPSILON
    spole = np.abs(lat2 + math.pi / 2) < EPSILON
    lat2 = np.where(npole, math.pi / 2, np.where(spole, -math.pi / 2, lat2))
    lng2 = np.where(npole | spole, 0.0, lng2)
    small = dist < EPSILON
    lat2 = np.where(small, lat1, lat2)
    lng2 = np.where(small, lng1, lng2)
    return lat2, lng2


def _constrain_lng(lng):
    return np.where(np.abs(lng) > math.pi, lng - np.round(lng / TWO_PI) * TWO_PI, lng) if np.ndim(lng) else lng


def _hex2d_to_geo(x, y, face, res, substrate=False):
    r = np.hypot(x, y)
    theta = np.arctan2(y, x)
    for _ in range(res):
        r = r / SQRT7
    if substrate:
        r = r / 3.0
        if res % 2 == 1:
            r = r / SQRT7
    r = r * RES0_U_GNOMONIC
    r = np.arctan(r)
    if not substrate and res % 2 == 1:
        theta = _pos_angle(theta + AP7_ROT_RADS)
    theta = _pos_angle(FACE_AXIS_AZ[face] - theta)
    lat, lng = _az_distance(FACE_CENTER_GEO[face, 0], FACE_CENTER_GEO[face, 1], theta, r)
    at_center = r < EPSILON
    lat = np.where(at_center, FACE_CENTER_GEO[face, 0], lat)
    lng = np.where(at_center, FACE_CENTER_GEO[face, 1], lng)
    return lat, lng


# ---------------------------------------------------------------------------
# derived tables
# ---------------------------------------------------------------------------

def _base_cell_centers():
    face = np.array([b[0] for b in BASE_CELL_HOME])
    i = np.array([b[1] for b in BASE_CELL_HOME], dtype=np.int64)
    j = np.array([b[2] for b in BASE_CELL_HOME], dtype=np.int64)
    k = np.array([b[3] for b in BASE_CELL_HOME], dtype=np.int64)
    x, y = _ijk_to_hex2d(i, j, k)
    return _hex2d_to_geo(x, y, face, 0)


def _xyz(lat, lng):
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=-1)


@lru_cache(maxsize=None)
def face_neighbors():
    """Unfolding of each face onto its three edge neighbours.

    Returns an int array (20, 4, 5): for quadrant q in (IJ, KI, JK) the
    neighbour face, the translation (i, j, k) at resolution 0 and the number
    of 60-degree counter-clockwise rotations, found by matching the two
    vertices of the shared edge.
    """
    verts = {0: (2, 0, 0), 1: (0, 2, 0), 2: (0, 0, 2)}
    out = np.zeros((20, 4, 5), dtype=np.int64)
    vx = np.array([2, 0, 0]), np.array([0, 2, 0]), np.array([0, 0, 2])
    # vertex positions on the sphere, per face
    vgeo = np.zeros((20, 3, 3))
    for f in range(20):
        for n, (a, b, c) in verts.items():
            x, y = _ijk_to_hex2d(np.array([a]), np.array([b]), np.array([c]))
            la, ln = _hex2d_to_geo(x, y, np.array([f]), 0)
            vgeo[f, n] = _xyz(la[0], ln[0])
    quad_verts = {IJ: (0, 1), KI: (2, 0), JK: (1, 2)}
    for f in range(20):
        out[f, 0] = [f, 0, 0, 0, 0]
        for q, (va, vb) in quad_verts.items():
            pa, pb = vgeo[f, va], vgeo[f, vb]
            found = None
            for g in range(20):
                if g == f:
                    continue
                da = np.linalg.norm(vgeo[g] - pa, axis=1)
                db = np.linalg.norm(vgeo[g] - pb, axis=1)
                if da.min() < 1e-9 and db.min() < 1e-9:
                    found = (g, int(da.argmin()), int(db.argmin()))
                    break
            g, wa, wb = found
            src_a, src_b = vx[va], vx[vb]
            dst_a, dst_b = vx[wa], vx[wb]
            for rot in range(6):
                ra = [np.array([src_a[0]]), np.array([src_a[1]]), np.array([src_a[2]])]
                rb = [np.array([src_b[0]]), np.array([src_b[1]]), np.array([src_b[2]])]
                for _ in range(rot):
                    ra = list(_rotate60ccw(*ra))
                    rb = list(_rotate60ccw(*rb))
                t = _sub((np.array([dst_a[0]]), np.array([dst_a[1]]), np.array([dst_a[2]])), ra)
                tb = _add(rb, t)
                if all(int(tb[n][0]) == int(dst_b[n]) for n in range(3)):
                    out[f, q] = [g, int(t[0][0]), int(t[1][0]), int(t[2][0]), rot]
                    break
            else:
                raise RuntimeError("face unfolding not found")
    return out


@lru_cache(maxsize=None)
def face_ijk_base_cells():
    """Base cell and rotation for every resolution-0 position on every face.

    Returns two int arrays indexed [face, i, j, k] for i, j, k in 0..2: the
    base cell whose hexagon holds that position on the face's plane (nearest
    base cell centre), and the number of 60-degree counter-clockwise turns
    that take the face's digit frame to the base cell's home frame. The turn
    is chosen as the one whose cells, decoded through the home face, land back
    on the points that produced them.
    """
    clat, clng = _base_cell_centers()
    cxyz = _xyz(clat, clng)
    base = np.full((20, 3, 3, 3), -1, dtype=np.int64)
    rots = np.zeros((20, 3, 3, 3), dtype=np.int64)
    for f in range(20):
        for i in range(3):
            for j in range(3):
                for k in range(3):
                    if min(i, j, k) != 0:
                        continue
                    x, y = _ijk_to_hex2d(np.array([i]), np.array([j]), np.array([k]))
                    la, ln = _hex2d_to_geo(x, y, np.array([f]), 0)
                    d = np.linalg.norm(cxyz - _xyz(la[0], ln[0]), axis=1)
                    base[f, i, j, k] = int(d.argmin())
    _fill_rotations(base, rots)
    return base, rots


def _fill_rotations(base, rots):
    """Pick each (face, position) rotation by round trips of sample points.

    Points are sampled over each face's triangle; the resolution-0 positions
    they reach are collected at several resolutions, and for each position the
    rotation whose decoded cell centres land back on the sample points wins.
    """
    rng = np.random.default_rng(7)
    ax, ay = _ijk_to_hex2d(np.array([2]), np.array([0]), np.array([0]))
    bx, by = _ijk_to_hex2d(np.array([0]), np.array([2]), np.array([0]))
    cx, cy = _ijk_to_hex2d(np.array([0]), np.array([0]), np.array([2]))
    per_key = 64
    for f in range(20):
        n = 6000
        u = rng.random(n)
        v = rng.random(n)
        flip = u + v > 1
        u = np.where(flip, 1 - u, u)
        v = np.where(flip, 1 - v, v)
        px = (ax + u * (bx - ax) + v * (cx - ax)) * 1.02
        py = (ay + u * (by - ay) + v * (cy - ay)) * 1.02
        lat, lng = _hex2d_to_geo(px, py, np.full(n, f), 0)
        samples = {}
        for res in (1, 2, 3, 4, 6, 9):
            face, x, y = _geo_to_hex2d(lat, lng, res)
            on = np.nonzero(face == f)[0]
            i, j, k = _hex2d_to_ijk(x[on], y[on])
            digits, bi, bj, bk = _digits_from_ijk(i, j, k, res)
            keys = bi * 9 + bj * 3 + bk
            for key in np.unique(keys):
                if key in samples:
                    continue
                take = np.nonzero(keys == key)[0][:per_key]
                samples[key] = (res, on[take], digits[take])
        for key, (res, idx, digits) in samples.items():
            ki, kj, kk = key // 9, (key // 3) % 3, key % 3
            bc = base[f, ki, kj, kk]
            m = len(idx)
            best, best_err = 0, None
            for rot in range(6):
                cells = _assemble(np.full(m, f), digits, np.full(m, bc), np.full(m, rot), res)
                clat, clng = cell_to_latlng_rad(cells)
                err = np.max(np.linalg.norm(_xyz(clat, clng) - _xyz(lat[idx], lng[idx]), axis=-1))
                if best_err is None or err < best_err:
                    best, best_err = rot, err
            rots[f, ki, kj, kk] = best


# ---------------------------------------------------------------------------
# point -> cell
# ---------------------------------------------------------------------------

def _digits_from_ijk(i, j, k, res):
    """Digits 1..res (array (n, 15), unused = 7) and the resolution-0 ijk."""
    n = len(i)
    digits = np.full((n, MAX_RES), 7, dtype=np.int64)
    for r in range(res - 1, -1, -1):
        last = (i, j, k)
        if (r + 1) % 2 == 1:
            i, j, k = _up_ap7(i, j, k)
            center = _down_ap7(i, j, k)
        else:
            i, j, k = _up_ap7r(i, j, k)
            center = _down_ap7r(i, j, k)
        di, dj, dk = _sub(last, center)
        digits[:, r] = _digit_of_unit(di, dj, dk)
    return digits, i, j, k


def _rotate_digits(digits, times, res, table):
    """Rotate all digits of each row `times` steps (0..5) with a rotation table."""
    out = digits.copy()
    t = times % 6
    for step in range(1, 6):
        sel = t >= step
        if not sel.any():
            break
        part = out[sel, :res]
        out[sel, :res] = table[part]
    return out


def _leading_digit(digits, res):
    lead = np.zeros(len(digits), dtype=np.int64)
    found = np.zeros(len(digits), dtype=bool)
    for r in range(res):
        d = digits[:, r]
        take = (~found) & (d != 0)
        lead = np.where(take, d, lead)
        found |= take
    return lead


def _pent_rotate_ccw(digits, res):
    """Rotate a pentagon cell's digits ccw, skipping the deleted k sub-sequence."""
    out = digits.copy()
    for row in range(len(out)):
        found = False
        for r in range(res):
            out[row, r] = ROT_CCW[out[row, r]]
            if not found and out[row, r] != 0:
                found = True
                if out[row, r] == K_DIGIT:
                    out[row, :res] = ROT_CCW[out[row, :res]]
    return out


def _pack(bc, digits, res):
    cell = np.full(len(bc), (CELL_MODE << 59) | (res << 52), dtype=np.int64)
    cell |= (bc.astype(np.int64) << 45)
    for r in range(MAX_RES):
        d = digits[:, r] if r < res else np.full(len(bc), 7, dtype=np.int64)
        cell |= d.astype(np.int64) << ((MAX_RES - 1 - r) * 3)
    return cell


def _assemble(face, digits, bc, rot, res):
    """Turn face-frame digits into cell ids in the base cells' home frames."""
    digits = digits.copy()
    pent = IS_PENTAGON[bc]
    hexa = ~pent
    if hexa.any():
        digits[hexa] = _rotate_digits(digits[hexa], rot[hexa], res, ROT_CCW)
    if pent.any():
        idx = np.nonzero(pent)[0]
        pd_ = digits[idx]
        lead = _leading_digit(pd_, res)
        for row, bcell, fc in zip(range(len(idx)), bc[idx], face[idx]):
            if lead[row] == K_DIGIT:
                table = ROT_CW if fc in PENTAGON_CW_FACES[int(bcell)] else ROT_CCW
                pd_[row, :res] = table[pd_[row, :res]]
        for row in range(len(idx)):
            for _ in range(int(rot[idx[row]])):
                pd_[row:row + 1] = _pent_rotate_ccw(pd_[row:row + 1], res)
        digits[idx] = pd_
    return _pack(bc, digits, res)


def latlng_to_cell_rad(lat, lng, res):
    """Cell ids at one resolution for arrays of latitude/longitude in radians."""
    lat = np.asarray(lat, dtype=np.float64)
    lng = np.asarray(lng, dtype=np.float64)
    face, x, y = _geo_to_hex2d(lat, lng, res)
    i, j, k = _hex2d_to_ijk(x, y)
    digits, bi, bj, bk = _digits_from_ijk(i, j, k, res)
    base, rots = face_ijk_base_cells()
    bc = base[face, bi, bj, bk]
    rot = rots[face, bi, bj, bk]
    return _assemble(face, digits, bc, rot, res)


def latlng_to_cell(lat_deg, lng_deg, res):
    """Cell ids at one resolution for arrays of latitude/longitude in degrees."""
    lat = np.radians(np.asarray(lat_deg, dtype=np.float64))
    lng = np.radians(np.asarray(lng_deg, dtype=np.float64))
    return latlng_to_cell_rad(lat, lng, res)


# ---------------------------------------------------------------------------
# cell -> centre
# ---------------------------------------------------------------------------

def _unpack(cells):
    cells = np.asarray(cells, dtype=np.int64)
    res = (cells >> 52) & 0xF
    bc = (cells >> 45) & 0x7F
    digits = np.empty((len(cells), MAX_RES), dtype=np.int64)
    for r in range(MAX_RES):
        digits[:, r] = (cells >> ((MAX_RES - 1 - r) * 3)) & 0x7
    return res, bc, digits


def _max_dim(res):
    return 2 * 7 ** (res // 2)


def _unit_scale(res):
    return 7 ** (res // 2)


def _adjust_overage(face, i, j, k, res, pent_leading4):
    """One Class II overage step: move positions past the face edge onto the neighbour face."""
    nb = face_neighbors()
    maxd = _max_dim(res)
    over = (i + j + k) > maxd
    quad = np.where(k > 0, np.where(j > 0, JK, KI), IJ)
    if pent_leading4 is not None:
        adj = over & (quad == KI) & pent_leading4
        if adj.any():
            ti, tj, tk = _normalize_signed(i - maxd, j, k)
            ti, tj, tk = _rotate60cw(ti, tj, tk)
            ai, aj, ak = _normalize_signed(ti + maxd, tj, tk)
            i = np.where(adj, ai, i)
            j = np.where(adj, aj, j)
            k = np.where(adj, ak, k)
    info = nb[face, quad]
    nface = np.where(over, info[:, 0], face)
    rot = np.where(over, info[:, 4], 0)
    for step in range(1, 6):
        sel = rot >= step
        if not sel.any():
            break
        ri, rj, rk = _rotate60ccw(i, j, k)
        i = np.where(sel, ri, i)
        j = np.where(sel, rj, j)
        k = np.where(sel, rk, k)
    scale = _unit_scale(res)
    ti = np.where(over, info[:, 1] * scale, 0)
    tj = np.where(over, info[:, 2] * scale, 0)
    tk = np.where(over, info[:, 3] * scale, 0)
    i, j, k = _normalize_signed(i + ti, j + tj, k + tk)
    return over, nface, i, j, k


def _cells_to_face_ijk(res_arr, bc, digits, res):
    """Face and ijk coordinates of cells (all of one resolution)."""
    n = len(bc)
    home = np.array(BASE_CELL_HOME, dtype=np.int64)
    pent = IS_PENTAGON[bc]
    lead = _leading_digit(digits, res)
    # pentagons: a leading 5 digit is rotated clockwise first
    rot5 = pent & (lead == IK_DIGIT)
    if rot5.any():
        digits = digits.copy()
        digits[rot5, :res] = ROT_CW[digits[rot5, :res]]
        lead = _leading_digit(digits, res)
    face = home[bc, 0]
    i, j, k = home[bc, 1], home[bc, 2], home[bc, 3]
    possible = pent | ~((res == 0) | ((i == 0) & (j == 0) & (k == 0)))
    for r in range(1, res + 1):
        if r % 2 == 1:
            i, j, k = _down_ap7(i, j, k)
        else:
            i, j, k = _down_ap7r(i, j, k)
        d = digits[:, r - 1]
        i, j, k = _add((i, j, k), (UNIT_IJK[d, 0], UNIT_IJK[d, 1], UNIT_IJK[d, 2]))
    if not possible.any():
        return face, i, j, k
    oi, oj, ok = i, j, k
    r2 = res
    if res % 2 == 1:
        i, j, k = _down_ap7r(i, j, k)
        r2 = res + 1
    pent_l4 = pent & (lead == I_DIGIT)
    over, nface, ni, nj, nk = _adjust_overage(face, i, j, k, r2, pent_l4)
    over &= possible
    # pentagons may need further steps
    again = over & pent
    while again.any():
        o2, f2, i2, j2, k2 = _adjust_overage(nface, ni, nj, nk, r2, None)
        o2 &= again
        nface = np.where(o2, f2, nface)
        ni = np.where(o2, i2, ni)
        nj = np.where(o2, j2, nj)
        nk = np.where(o2, k2, nk)
        again = o2
    if r2 != res:
        ui, uj, uk = _up_ap7r(ni, nj, nk)
        ni = np.where(over, ui, oi)
        nj = np.where(over, uj, oj)
        nk = np.where(over, uk, ok)
    else:
        ni = np.where(over, ni, oi)
        nj = np.where(over, nj, oj)
        nk = np.where(over, nk, ok)
    face = np.where(over, nface, face)
    return face, ni, nj, nk


def cell_to_latlng_rad(cells):
    """Centres (lat, lng in radians) of an array of cell ids."""
    cells = np.asarray(cells, dtype=np.int64)
    res_arr, bc, digits = _unpack(cells)
    lat = np.empty(len(cells))
    lng = np.empty(len(cells))
    for res in np.unique(res_arr):
        sel = res_arr == res
        face, i, j, k = _cells_to_face_ijk(res_arr[sel], bc[sel], digits[sel], int(res))
        x, y = _ijk_to_hex2d(i, j, k)
        la, ln = _hex2d_to_geo(x, y, face, int(res))
        lat[sel] = la
        lng[sel] = ln
    return lat, lng


def cell_to_latlng(cells):
    """Centres (lat, lng in degrees) of an array of cell ids."""
    lat, lng = cell_to_latlng_rad(cells)
    return np.degrees(lat), np.degrees(lng)


# ---------------------------------------------------------------------------
# hierarchy on integer ids
# ---------------------------------------------------------------------------

def cell_resolution(cells):
    return (np.asarray(cells, dtype=np.int64) >> 52) & 0xF


def cell_to_parent(cells, res):
    """Parent ids at a coarser resolution (bit arithmetic; no geometry)."""
    cells = np.asarray(cells, dtype=np.int64)
    low = np.int64((1 << (3 * (MAX_RES - res))) - 1)
    out = (cells & ~np.int64(0xF << 52)) | np.int64(res << 52)
    return out | low


def is_valid_cell(cells):
    """True for well-formed cell ids (mode, resolution, base cell and digits)."""
    cells = np.asarray(cells, dtype=np.int64)
    res, bc, digits = _unpack(cells)
    ok = ((cells >> 59) & 0xF) == CELL_MODE
    ok &= (cells >> 63) == 0
    ok &= ((cells >> 56) & 0x7) == 0
    ok &= bc < NUM_BASE_CELLS
    for r in range(MAX_RES):
        used = r < res
        d = digits[:, r]
        ok &= np.where(used, d < 7, d == 7)
    # pentagons have no leading k digit
    lead = np.zeros(len(cells), dtype=np.int64)
    found = np.zeros(len(cells), dtype=bool)
    for r in range(MAX_RES):
        d = digits[:, r]
        take = (~found) & (r < res) & (d != 0)
        lead = np.where(take, d, lead)
        found |= take
    ok &= ~(IS_PENTAGON[np.clip(bc, 0, NUM_BASE_CELLS - 1)] & (lead == K_DIGIT))
    return ok
