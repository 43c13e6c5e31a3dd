"""State wetland maps as cells."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.functions import albers
from cellframe.functions import cells as C
from cellframe.operators.polyfill import fill_parts, polygon_parts
from cellframe.plans.protection import source_files
from cellframe.sources.hexstore import read_partitioned, write_partitioned
from cellframe.sources.packed import parquet_rows
from cellframe.sources.tables import output_path

WETLAND = "wetland_id bigint, attribute string, wetland_type string, geometry binary"


def from_albers(ring: np.ndarray) -> np.ndarray:
    """A ring in EPSG:5070, in metres, with every vertex turned into longitude and latitude."""
    return np.column_stack(albers.inverse(ring[:, 0], ring[:, 1]))


def wetland_map_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wetlands of all state maps as resolution-8 cells for each polygon part, written by h0.

    The state comes from the file's name; a file that names none gives an empty code.
    """
    wetlands = parquet_rows(source_files(spark, tables_dir, "inventory"), WETLAND)
    wetlands = wetlands.withColumn("state_code", F.regexp_extract("path", r"([A-Z]{2})_Wetlands\.parquet$", 1))
    attributes = ["wetland_id", "attribute", "wetland_type", "state_code"]
    cells = fill_parts(polygon_parts(wetlands, attributes, "geometry", from_albers), 8, attributes)
    table = cells.select(*attributes, F.col("cell").alias("h8"), C.parent("cell", 0).alias("h0"))
    path = output_path(spark, "wetland_map_index", tables_dir)
    write_partitioned(table, path, ["h0"])
    return read_partitioned(spark, path, table.schema)
