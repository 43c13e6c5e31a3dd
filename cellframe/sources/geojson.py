"""Reading and writing GeoJSON.

Writers give one feature or one FeatureCollection a line, which readers can split.
Documents of other programs come in any layout: their features are cut apart
first and parsed after that. Properties stay Spark columns: ``to_json`` writes them,
and readers get them back as JSON text for ``from_json``. Only coordinates pass
through Python, between WKB and GeoJSON. They keep every digit of a double.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.functions import geom as G

GEOMETRY_TYPES = {G.WKB_POINT: "Point", G.WKB_POLYGON: "Polygon", G.WKB_MULTIPOLYGON: "MultiPolygon"}
FEATURE = "type string, properties string, geometry string"
FEATURES_AT_ONCE = 1000


def geometry_to_json(wkb: Column) -> Column:
    """GeoJSON text of a WKB point, polygon or multipolygon; null for null."""
    def text(value) -> str | None:
        gtype, parts = G.parse_wkb(value)
        if gtype is None:
            return None
        coordinates = [[ring.tolist() for ring in rings] for rings in parts]
        if gtype == G.WKB_POINT:
            coordinates = coordinates[0][0][0]
        elif gtype == G.WKB_POLYGON:
            coordinates = coordinates[0] if parts else []
        return json.dumps({"type": GEOMETRY_TYPES[gtype], "coordinates": coordinates}, separators=(",", ":"))

    @F.pandas_udf("string")
    def convert(values: pd.Series) -> pd.Series:
        return values.map(text, na_action="ignore")

    return convert(wkb)


def geometry_from_json(text: Column) -> Column:
    """WKB of a GeoJSON point, polygon or multipolygon; null for null and for other geometry types."""
    codes = {name: code for code, name in GEOMETRY_TYPES.items()}

    def wkb(value) -> bytes | None:
        geometry = json.loads(value) or {}
        gtype, coordinates = codes.get(geometry.get("type")), geometry.get("coordinates")
        if gtype is None:
            return None
        if gtype == G.WKB_POINT:
            return G.point_wkb(*coordinates[:2]) if coordinates else None
        polygons = [coordinates] if gtype == G.WKB_POLYGON else coordinates
        return G.geometry_wkb(gtype, [[np.array(ring, float).reshape(len(ring), -1)[:, :2] for ring in rings] for rings in polygons])

    @F.pandas_udf("binary")
    def convert(values: pd.Series) -> pd.Series:
        return values.map(wkb, na_action="ignore")

    return convert(text)


def feature_json(geometry: str, properties: list[str], **extra: Column) -> Column:
    """A row as GeoJSON feature text; `extra` members, given as JSON text, stand beside the properties."""
    members = [F.lit('{"type":"Feature","properties":'), F.to_json(F.struct(*properties), {"ignoreNullFields": "false"})]
    for name, column in extra.items():
        members += [F.lit(f',"{name}":'), column]
    return F.concat(*members, F.lit(',"geometry":'), F.coalesce(geometry_to_json(F.col(geometry)), F.lit("null")), F.lit("}"))


def write_features(rows: DataFrame, path: str, geometry: str, properties: list[str], **extra: Column) -> None:
    """Write one feature a line, as map tile builders read them."""
    rows.select(feature_json(geometry, properties, **extra)).write.mode("overwrite").text(path)


def write_collections(rows: DataFrame, path: str, geometry: str, properties: list[str], bbox: bool = False) -> None:
    """Write FeatureCollections, one a file, each of one Arrow batch of rows.

    `spark.sql.execution.arrow.maxRecordsPerBatch` bounds their size. With `bbox`
    each collection carries the bounding box of its geometries.
    """
    def collect(batches):
        for batch in batches:
            box = ""
            if bbox:
                boxes = [b for b in (G.bbox_of(G.parse_wkb(g)[1]) for g in batch["wkb"]) if b]
                if boxes:
                    low, high = np.min(boxes, axis=0)[:2], np.max(boxes, axis=0)[2:]
                    box = f'"bbox":{json.dumps([*low.tolist(), *high.tolist()])},'
            yield pd.DataFrame({"value": [f'{{"type":"FeatureCollection",{box}"features":[{",".join(batch["value"])}]}}']})

    rows.select(feature_json(geometry, properties).alias("value"), F.col(geometry).alias("wkb")).mapInPandas(collect, "value string") \
        .write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)


def feature_borders(content: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of each feature in a GeoJSON document of any layout, or of documents one after the other.

    These are the objects in a collection's own `features` array, and each
    document that has no such array. Brackets count only outside strings. A
    document that broke off gives the features that are complete.
    """
    data = np.frombuffer(content, np.uint8)
    quotes = np.flatnonzero(data == ord('"'))
    behind = np.flatnonzero(data[quotes - 1] == ord("\\")) if len(quotes) else quotes
    escapes = [len(head := content[max(0, q - 64) : q]) - len(head.rstrip(b"\\")) for q in quotes[behind]]
    quotes = np.delete(quotes, behind[np.array(escapes, int) % 2 == 1])
    at = np.flatnonzero(np.isin(data, np.frombuffer(b"{}[]", np.uint8)))
    at = at[np.searchsorted(quotes, at) % 2 == 0]
    kind = data[at]
    depth = np.cumsum(np.where((kind == ord("{")) | (kind == ord("[")), 1, -1))
    opens, closes = kind == ord("{"), kind == ord("}")

    arrays = []
    for k in np.flatnonzero((kind == ord("[")) & (depth == 2)):
        q = np.searchsorted(quotes, at[k])
        if q > 1 and content[quotes[q - 2] : at[k]].replace(b" ", b"").split() == [b'"features":']:
            ends = np.flatnonzero((kind == ord("]")) & (depth == 1) & (at > at[k]))
            arrays.append((at[k], at[ends[0]] if len(ends) else len(content)))
    for a, b in zip(at[opens & (depth == 1)], at[closes & (depth == 0)]):
        if not any(a < start < b for start, _ in arrays):
            yield a, b + 1
    objects = list(zip(at[opens & (depth == 3)], at[closes & (depth == 2)]))
    for start, end in arrays:
        yield from ((a, b + 1) for a, b in objects if start < a < end)


def document_features(files: DataFrame, properties: str | None = None) -> DataFrame:
    """(path, properties, geometry) of all features in GeoJSON documents (path, content), whatever their layout.

    A document is cut into features in one task, and the features are parsed in many.
    `properties` and `geometry` are as in ``read_features``.
    """
    def cut(batches):
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
                found = [content[a:b].decode("utf-8", "replace") for a, b in feature_borders(content)]
                for k in range(0, len(found), FEATURES_AT_ONCE):
                    some = found[k : k + FEATURES_AT_ONCE]
                    yield pa.RecordBatch.from_pydict({"path": [path] * len(some), "feature": some})

    session = files.sparkSession
    tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), session.sparkContext.defaultParallelism)
    features = files.select("path", "content").mapInArrow(cut, "path string, feature string").repartition(tasks)
    parsed = features.select("path", F.from_json("feature", FEATURE).alias("f")).where("f.type = 'Feature'")
    values = F.from_json("f.properties", properties) if properties else F.col("f.properties")
    return parsed.select("path", values.alias("properties"), geometry_from_json(F.col("f.geometry")).alias("geometry"))


def read_features(spark: SparkSession, path: str, properties: str | None = None) -> DataFrame:
    """Features of GeoJSON files of any layout as (properties, geometry).

    `properties` is a schema in DDL form to parse the properties with; without it
    they stay JSON text. `geometry` is WKB. Each file is cut apart in one task;
    ``read_feature_lines`` also splits large files, if they have a line for each feature.
    """
    return document_features(spark.read.format("binaryFile").load(path), properties).drop("path")


def read_feature_lines(spark: SparkSession, path: str, properties: str | None = None) -> DataFrame:
    """Features of files that hold a feature or a whole collection in each line; blank and broken lines give no rows."""
    lines = spark.read.schema(f"{FEATURE}, features array<struct<{FEATURE.replace(' string', ':string')}>>").json(path)
    one = F.struct("type", "properties", "geometry")
    each = lines.select(F.explode(F.when(F.col("type") == "FeatureCollection", F.col("features")).otherwise(F.array(one))).alias("f"))
    found = each.select("f.*").where(F.col("type") == "Feature")
    values = F.from_json("properties", properties) if properties else F.col("properties")
    return found.select(values.alias("properties"), geometry_from_json(F.col("geometry")).alias("geometry"))


def tag_features(lines: Column, **properties) -> Column:
    """GeoJSON feature text with fixed properties added or replaced, written compactly."""
    def tag(text: str) -> str:
        feature = json.loads(text)
        feature["properties"] = {**(feature.get("properties") or {}), **properties}
        return json.dumps(feature, separators=(",", ":"), ensure_ascii=False)

    @F.pandas_udf("string")
    def convert(values: pd.Series) -> pd.Series:
        return values.map(tag, na_action="ignore")

    return convert(lines)
