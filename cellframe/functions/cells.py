"""Cell-id column expressions for Spark DataFrames.

Hierarchy, resolution, base cell, validity and text encodings are pure bit
arithmetic on ``bigint`` columns, so they stay inside whole-stage codegen.
Only indexing coordinates needs the grid geometry; that runs as an Arrow
batch UDF over NumPy (``point_cells``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_RES = 15
_RES_MASK = 0xF << 52
_LOW45 = (1 << 45) - 1
# Base cells that are pentagons in the H3 grid.
PENTAGON_BASE_CELLS = [4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def resolution(col) -> Column:
    """Resolution field (bits 52-55) of a cell id."""
    return F.shiftright(_c(col), 52).bitwiseAND(F.lit(0xF))


def base_cell(col) -> Column:
    """Base cell number (bits 45-51) of a cell id."""
    return F.shiftright(_c(col), 45).bitwiseAND(F.lit(0x7F))


def parent(col, res: int) -> Column:
    """Ancestor at resolution `res`: set the resolution field, fill finer digits with 7.

    Null when the cell is coarser than `res` (no such ancestor).
    """
    c = _c(col)
    low = (1 << (3 * (MAX_RES - res))) - 1
    value = c.bitwiseAND(F.lit(~_RES_MASK)).bitwiseOR(F.lit((res << 52) | low))
    return F.when(resolution(c) >= F.lit(res), value)


def with_descendants(rows: DataFrame, cell: str, res: str, levels: int) -> DataFrame:
    """The rows with `cell` replaced by each of its descendants at the resolution in column `res`, up to `levels` finer.

    Cells may have different resolutions, but none finer than `res` and no pentagon that is coarser.
    """
    # a descendant's new digits, written in octal; the ancestor has sevens in their place
    steps = rows.sparkSession.range(0, 7**levels, 1, 1).select("id", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("__levels")).where("id < pow(7, __levels)")
    steps = steps.select("__levels", (F.expr("shiftleft(1L, 3 * __levels) - 1") - F.conv(F.conv("id", 10, 7), 8, 10).cast("bigint")).alias("__below_sevens"))
    levels_down = F.col(res) - resolution(cell)
    moved = F.expr(f"{cell} + shiftleft(cast(__levels AS bigint), 52) - shiftleft(__below_sevens, 3 * ({MAX_RES} - {res}))")
    return rows.withColumn("__levels", levels_down.cast("int")).join(F.broadcast(steps), "__levels").withColumn(cell, moved).select(rows.columns)


def digit(col, r: int) -> Column:
    """Digit r (1..15) of a cell id."""
    return F.shiftright(_c(col), 3 * (MAX_RES - r)).bitwiseAND(F.lit(7))


def is_valid_cell(col) -> Column:
    """True for well-formed H3 cell ids (mode 1, digits, base cell, pentagon rule).

    Digits are checked with octal bit tricks on the 45-bit digit field: every
    digit finer than the resolution must be 7, no used digit may be 7, and a
    pentagon's first non-zero digit may not be 1.
    """
    c = _c(col)
    res = resolution(c)
    digits = c.bitwiseAND(F.lit(_LOW45))
    # 2^(3 * unused digits) is exact in a double: the digit field has 45 bits
    unused_pow = F.pow(F.lit(2.0), F.lit(3) * (F.lit(MAX_RES) - res)).cast("bigint")
    unused_mask = unused_pow - F.lit(1)
    sevens = digits.bitwiseAND(F.shiftright(digits, 1)).bitwiseAND(F.shiftright(digits, 2)) \
        .bitwiseAND(F.lit(int("111111111111111", 8)))
    used = F.floor(digits / unused_pow).cast("bigint")
    top_bit = F.length(F.bin(used)) - F.lit(1)
    leading_one = (used != F.lit(0)) & ((top_bit % F.lit(3)) == F.lit(0))
    ok = (
        c.isNotNull() & (c > F.lit(0))
        & (F.shiftright(c, 59).bitwiseAND(F.lit(0xF)) == F.lit(1))
        & (F.shiftright(c, 56).bitwiseAND(F.lit(7)) == F.lit(0))
        & (base_cell(c) < F.lit(122))
        & (digits.bitwiseAND(unused_mask) == unused_mask)
        & (sevens < unused_pow)
        & ~(base_cell(c).isin(PENTAGON_BASE_CELLS) & leading_one)
    )
    return F.coalesce(ok, F.lit(False))


def parse_cell_text(col) -> Column:
    """Read a text cell id: 15 hex characters (any case) or else decimal digits.

    Surrounding spaces are ignored; text that is not a valid cell gives null.
    """
    s = F.trim(_c(col))
    as_hex = F.when(
        (F.length(s) == 15) & s.rlike("^[0-9A-Fa-f]{15}$"),
        F.conv(s, 16, 10).try_cast("bigint"),
    )
    as_dec = F.when((F.length(s) != 15) & s.rlike("^[0-9]{1,19}$"), s.try_cast("bigint"))
    value = F.coalesce(as_hex, as_dec)
    return F.when(is_valid_cell(value), value)


def cell_to_hex(col) -> Column:
    """Lower-case hexadecimal text of a cell id."""
    return F.lower(F.hex(_c(col)))


def valid_coordinates(lat, lon) -> Column:
    """Non-null, non-NaN latitude in [-90, 90] and longitude in [-180, 180]."""
    la, lo = _c(lat), _c(lon)
    return (
        la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
        & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)
    )


def _cells_frame(lat: pd.Series, lon: pd.Series, resolutions) -> pd.DataFrame:
    from cellframe.functions import hexgrid as hg

    la = lat.to_numpy(dtype=np.float64, na_value=np.nan)
    lo = lon.to_numpy(dtype=np.float64, na_value=np.nan)
    ok = np.isfinite(la) & np.isfinite(lo) & (np.abs(la) <= 90.0) & (np.abs(lo) <= 180.0)
    out = {}
    idx = np.nonzero(ok)[0]
    for r in resolutions:
        col = pd.array([None] * len(la), dtype="Int64")
        if len(idx):
            col[idx] = hg.latlng_to_cell(la[idx], lo[idx], r)
        out[f"h{r}"] = col
    return pd.DataFrame(out)


def point_cells(lat, lon, resolutions) -> Column:
    """Struct of cell ids h{r} for each resolution, each computed from the coordinates.

    Null fields for invalid coordinates. Runs as an Arrow batch UDF, which counts as
    nondeterministic so that a later filter on a cell doesn't make Spark run it again.
    """
    resolutions = list(resolutions)
    schema = T.StructType([T.StructField(f"h{r}", T.LongType()) for r in resolutions])

    @F.pandas_udf(schema)
    def _cells(la: pd.Series, lo: pd.Series) -> pd.DataFrame:
        return _cells_frame(la, lo, resolutions)

    return _cells.asNondeterministic()(_c(lat).cast("double"), _c(lon).cast("double"))


def point_cell(lat, lon, res: int) -> Column:
    """Cell id at one resolution for coordinate columns (null when invalid)."""
    return point_cells(lat, lon, [res])[f"h{res}"]


def with_point_cells(df, lat, lon, resolutions, prefix="h"):
    """Add one column per resolution, each computed from the coordinates."""
    resolutions = list(resolutions)
    tmp = "__cells"
    out = df.withColumn(tmp, point_cells(lat, lon, resolutions))
    out = out.withColumns({f"{prefix}{r}": F.col(f"{tmp}.h{r}") for r in resolutions})
    return out.drop(tmp)
