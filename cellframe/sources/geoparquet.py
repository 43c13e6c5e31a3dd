"""Feature tables as GeoParquet, whose footers say what the geometry column holds.

Spark's own Parquet writer can't add entries to the footer, so each task writes
its file through Arrow, in any store that Arrow reaches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

# The coordinate system of longitudes and latitudes on WGS 84, as GeoParquet describes it.
WGS84 = {
    "$schema": "https://proj.org/schemas/v0.7/projjson.schema.json", "type": "GeographicCRS", "name": "WGS 84",
    "datum": {"type": "GeodeticReferenceFrame", "name": "World Geodetic System 1984",
              "ellipsoid": {"name": "WGS 84", "semi_major_axis": 6378137, "inverse_flattening": 298.257223563}},
    "coordinate_system": {"subtype": "ellipsoidal", "axis": [
        {"name": "Geodetic latitude", "abbreviation": "Lat", "direction": "north", "unit": "degree"},
        {"name": "Geodetic longitude", "abbreviation": "Lon", "direction": "east", "unit": "degree"}]},
    "id": {"authority": "EPSG", "code": 4326},
}


def geo_metadata(geometry: str, types: list[str], bbox: str | None) -> str:
    """The `geo` entry for a WKB column; `bbox` names a struct column (xmin, ymin, xmax, ymax) with the box of each row."""
    column = {"encoding": "WKB", "geometry_types": types, "crs": WGS84}
    if bbox:
        column["covering"] = {"bbox": {side: [bbox, side] for side in ("xmin", "ymin", "xmax", "ymax")}}
    return json.dumps({"version": "1.1.0", "primary_column": geometry, "columns": {geometry: column}})


def write_geoparquet(features: DataFrame, folder: str, geometry: str, types: list[str], bbox: str | None = None,
                     rows_per_group: int = 100_000, level: int = 15) -> str:
    """Write features to a new folder below `folder`, ZSTD-compressed, and return its path.

    A task holds one row group at a time. A task that runs again replaces its
    own file. An empty table gives a file without rows.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    location = path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path
    entry = {"geo": geo_metadata(geometry, types, bbox)}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(location)
        store.create_dir(root)
        held, rows, writer = [], 0, None

        def flush() -> None:
            nonlocal held, rows, writer
            table = pa.Table.from_batches(held)
            schema = table.schema.with_metadata(entry)
            writer = writer or pq.ParquetWriter(f"{root}/part-{TaskContext.get().partitionId():05}.parquet", schema, filesystem=store, compression="zstd", compression_level=level)
            whole = table.num_rows - table.num_rows % rows_per_group or table.num_rows  # full groups, or the last one
            writer.write_table(table.slice(0, whole).cast(schema), row_group_size=rows_per_group)
            held = table.slice(whole).to_batches() if whole < table.num_rows else []
            rows = table.num_rows - whole

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= rows_per_group:
                flush()
        while held:
            flush()
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"folder": [root]})

    if not features.mapInArrow(write, "folder string").collect():  # one row for each file
        features.sparkSession.createDataFrame([], features.schema).repartition(1).write.parquet(path)
    return path
