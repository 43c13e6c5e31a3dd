"""Reading point and pixel text files."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.functions import cells as C
from cellframe.functions import geom as G


def read_csv_points(spark: SparkSession, path: str, lat: str, lon: str, **options) -> DataFrame:
    """CSV rows with a header as point features: their text columns and a WKB point `geometry`.

    Rows whose coordinates do not parse, or lie off the globe, are dropped.
    """
    rows = spark.read.options(header=True, multiLine=True, escape='"', **options).csv(path)
    y, x = F.col(lat).try_cast("double"), F.col(lon).try_cast("double")
    return rows.where(C.valid_coordinates(y, x)).withColumn("geometry", point_geometry(x, y))


def point_geometry(x, y):
    """Little-endian WKB point of two double columns."""
    @F.pandas_udf("binary")
    def encode(xs, ys):
        return xs.combine(ys, G.point_wkb)

    return encode(x, y)


def read_xyz(spark: SparkSession, folder: str) -> DataFrame:
    """Pixels (source, x, y, z) of the space-delimited XYZ files anywhere below `folder`.

    `source` is the file's path below the folder. The word nan gives null; zeros
    and nodata codes stay as they are.
    """
    rows = spark.read.options(sep=" ", nanValue="nan", recursiveFileLookup=True).schema("x float, y float, z float").csv(folder)
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.lit(urlsplit(folder).path.rstrip("/") + "/")
    source = F.substr(file, F.instr(file, below) + F.length(below))
    return rows.select(source.alias("source"), "x", "y", F.when(~F.isnan("z"), F.col("z")).alias("z"))
