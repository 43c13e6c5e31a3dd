"""Pixels of tiled GeoTIFF rasters."""

from __future__ import annotations

import json
import struct
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# TIFF tags, as the format numbers them.
WIDTH, HEIGHT, BITS, COMPRESSION, BANDS, PREDICTOR = 256, 257, 258, 259, 277, 317
TILE_WIDTH, TILE_HEIGHT, TILE_OFFSETS, TILE_BYTES, SAMPLE_FORMAT = 322, 323, 324, 325, 339
PIXEL_SCALE, TIE_POINT, NODATA = 33550, 33922, 42113
# NumPy codes of the field types and of the sample formats.
FIELD_TYPES = {1: "u1", 2: "S1", 3: "u2", 4: "u4", 11: "f4", 12: "f8", 16: "u8"}
SAMPLE_KINDS = {1: "u", 2: "i", 3: "f"}
UNCOMPRESSED, DEFLATE, ZSTD = 1, (8, 32946), 50000
# Predictors: none, differences of whole numbers, differences of the bytes of floats.
PLAIN, DIFFERENCES, FLOAT_DIFFERENCES = 1, 2, 3
DAMAGED = (struct.error, zlib.error, pa.ArrowException, KeyError, ValueError, IndexError, OSError)


def read_tags(content: bytes) -> dict[int, np.ndarray]:
    """Values of the first image's tags."""
    if content[:4] != b"II*\0":
        raise ValueError("not a little-endian TIFF file")
    at = struct.unpack_from("<I", content, 4)[0]
    tags = {}
    for k in range(struct.unpack_from("<H", content, at)[0]):
        tag, kind, count = struct.unpack_from("<HHI", content, at + 2 + 12 * k)
        if kind in FIELD_TYPES:
            form = np.dtype("<" + FIELD_TYPES[kind])
            place = at + 10 + 12 * k
            start = place if form.itemsize * count <= 4 else struct.unpack_from("<I", content, place)[0]
            tags[tag] = np.frombuffer(content, form, count, start)
    return tags


def layout(content: bytes) -> dict:
    """What is needed to decode any tile of a raster by itself; raises an error where the file can't be decoded."""
    tags = read_tags(content)
    one = lambda tag, default=None: tags[tag][0].item() if tag in tags or default is None else default
    found = dict(width=one(WIDTH), height=one(HEIGHT), across=one(TILE_WIDTH), down=one(TILE_HEIGHT), bands=one(BANDS, 1),
                 compression=one(COMPRESSION, UNCOMPRESSED), predictor=one(PREDICTOR, PLAIN), form=f"{SAMPLE_KINDS[one(SAMPLE_FORMAT, 1)]}{one(BITS) // 8}",
                 nodata=float(tags[NODATA].tobytes().rstrip(b"\0 ")) if NODATA in tags else None,
                 scale=tags[PIXEL_SCALE][:2].tolist(), tie=tags[TIE_POINT][:5].tolist(),
                 tiles=list(zip(tags[TILE_OFFSETS].tolist(), tags[TILE_BYTES].tolist())))
    if found["compression"] not in (UNCOMPRESSED, ZSTD, *DEFLATE):
        raise ValueError(f"TIFF compression {found['compression']} is not supported")
    if found["predictor"] not in (PLAIN, DIFFERENCES, FLOAT_DIFFERENCES) or (found["predictor"] == FLOAT_DIFFERENCES) > (found["form"][0] == "f"):
        raise ValueError(f"TIFF predictor {found['predictor']} is not supported for {found['form']}")
    if any(start + size > len(content) for start, size in found["tiles"]):
        raise ValueError("the file is cut short")
    return found


def samples(data: bytes, compression: int, predictor: int, form: str, shape: tuple[int, int, int]) -> np.ndarray:
    """The values of one tile, shaped (rows, columns, bands)."""
    down, across, bands = shape
    size = down * across * bands * int(form[1:])
    if compression == ZSTD:
        data = pa.Codec("zstd").decompress(data, size).to_pybytes()
    elif compression != UNCOMPRESSED:
        data = zlib.decompress(data)
    if predictor == FLOAT_DIFFERENCES:  # a row holds the first bytes of all its values, then the second ones, and so on
        steps = np.frombuffer(data, np.uint8).reshape(down, -1, bands)
        planes = np.cumsum(steps, axis=1, dtype=np.uint8).reshape(down, int(form[1:]), across * bands)
        return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(f">{form}").reshape(shape)
    values = np.frombuffer(data, f"<{form}").reshape(shape)
    return np.cumsum(values, axis=1, dtype=values.dtype) if predictor == DIFFERENCES else values


def tile_pixels(data: bytes, tile: int, head: dict, band: int) -> pd.DataFrame:
    """Place, centre and value of the pixels of one tile; nodata and NaN give null."""
    width, height, across, down = (head[k] for k in ("width", "height", "across", "down"))
    values = samples(data, head["compression"], head["predictor"], head["form"], (down, across, head["bands"]))[..., band - 1]
    r, c = np.divmod(tile, -(-width // across)) * np.array([down, across])
    values = values[: height - r, : width - c].astype(float)
    rows, columns = np.indices(values.shape)
    (dx, dy), (column, row, _, west, north) = head["scale"], head["tie"]
    return pd.DataFrame({"column": (c + columns).ravel(), "row": (r + rows).ravel(),
                         "x": (west + (c + columns + 0.5 - column) * dx).ravel(), "y": (north - (r + rows + 0.5 - row) * dy).ravel(),
                         "value": np.where(values == head["nodata"], np.nan, values).ravel()})


def raster_pixels(files: DataFrame, band: int = 1) -> DataFrame:
    """(path, column, row, x, y, value, error) of every pixel of one band of all rasters (path, content).

    A raster that lacks the band has no rows. One that can't be decoded gives a
    row with only path and error; if only a tile of it is damaged, the others
    still give theirs. Files are cut into their packed tiles first, and tasks
    share these, so a large raster is decoded by many.
    """
    def cut(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                content = bytes(content)
                try:
                    head = layout(content)
                    tiles = head.pop("tiles") if band <= head["bands"] else []
                    for k, (start, size) in enumerate(tiles):
                        yield pd.DataFrame({"path": [path], "tile": [k], "head": [json.dumps(head)], "data": [content[start : start + size]], "error": [None]})
                except DAMAGED as error:
                    yield pd.DataFrame({"path": [path], "tile": [None], "head": [None], "data": [None], "error": [repr(error)]})

    def decode(batches):
        for batch in batches:
            for path, tile, head, data, error in batch.itertuples(index=False):
                if error is None:
                    try:
                        yield tile_pixels(bytes(data), int(tile), json.loads(head), band).assign(path=path, error=None)
                        continue
                    except DAMAGED as damage:
                        error = repr(damage)
                yield pd.DataFrame({"path": [path], "column": [None], "row": [None], "x": [None], "y": [None], "value": [None], "error": [error]})

    # tiles are small but give many rows, so the number of tasks must not follow their size
    session = files.sparkSession
    tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), 4 * session.sparkContext.defaultParallelism)
    tiles = files.select("path", "content").mapInPandas(cut, "path string, tile int, head string, data binary, error string")
    pixels = tiles.repartition(tasks, "path", "tile").mapInPandas(decode, "path string, column int, row int, x double, y double, value double, error string")
    return pixels.withColumn("value", F.nanvl("value", F.lit(None).cast("double")))
