"""Feature layers of GeoPackage containers, which are SQLite files."""

from __future__ import annotations

import sqlite3
from contextlib import closing

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of the envelope in a geometry header, by the envelope code in its flags.
ENVELOPE_BYTES = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}


def plain_wkb(value: bytes | None) -> bytes | None:
    """The WKB behind a GeoPackage geometry header."""
    return value[8 + ENVELOPE_BYTES[value[3] >> 1 & 7]:] if value else None


def layer_rows(content: bytes, layer: str, columns: list[str]) -> list[tuple]:
    """Geometry (WKB) and columns of a container's layer; none where it lacks the layer or is damaged."""
    with closing(sqlite3.connect(":memory:")) as container:
        try:
            container.deserialize(content)
            geometry = container.execute("SELECT column_name FROM gpkg_geometry_columns WHERE table_name = ?", [layer]).fetchone()
            if geometry is None:
                return []
            names = ", ".join('"' + name.replace('"', '""') + '"' for name in [geometry[0], *columns, layer])
            fields, table = names.rsplit(", ", 1)
            return [(plain_wkb(row[0]), *row[1:]) for row in container.execute(f"SELECT {fields} FROM {table}")]
        except (sqlite3.DatabaseError, OverflowError):
            return []


def layer_features(containers: DataFrame, layer: str, schema: str) -> DataFrame:
    """Features of one layer over all containers (path, content): `geometry` as WKB and the columns of `schema`.

    Each container is opened in the memory of one task. One that can't be read
    gives no rows.
    """
    columns = StructType.fromDDL(schema).names

    def read(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = layer_rows(bytes(content), layer, columns)
                yield pd.DataFrame(rows, columns=["geometry", *columns], dtype=object)

    return containers.select("content").where("length(content) > 0").mapInPandas(read, f"geometry binary, {schema}")
