"""River network files: GeoJSON features in, links table out.

Accepts both a ``FeatureCollection`` per file and line-delimited features
(one ``Feature`` per line), plain or compressed, across any number of files.
Line-delimited input splits into many tasks; a whole collection in one
(gzipped) file is necessarily read by one task and is repartitioned before
any further work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverclimate.functions.text import nan_to_null
from riverclimate.operators.network import LINK_COLUMNS

#: Feature property name -> links column.
PROPERTY_NAMES = {
    "id": "id", "watercourseName": "watercourse_name",
    "watercourseNameAlternative": "watercourse_name_alternative", "form": "form",
    "flowDirection": "flow_direction", "fictitious": "fictitious", "length": "length",
    "startNode": "start_node", "endNode": "end_node",
}


def _prop(v: Column, camel: str, snake: str, typ: str = "string") -> Column:
    return F.coalesce(F.try_variant_get(v, f"$.properties.{camel}", typ),
                      F.try_variant_get(v, f"$.properties.{snake}", typ))


def _features(spark: SparkSession, paths: str | list[str], collections: bool) -> DataFrame:
    if collections:
        docs = spark.read.text(paths, wholetext=True).select(F.try_parse_json("value").alias("d"))
        return docs.select(F.explode(F.try_variant_get("d", "$.features", "array<variant>")).alias("v"))
    lines = spark.read.text(paths).where(F.length(F.trim("value")) > 0)
    return lines.select(F.try_parse_json("value").alias("v"))


def read_river_features(spark: SparkSession, paths: str | list[str], collections: bool = True,
                        partitions: int | None = None) -> DataFrame:
    """GeoJSON ``LineString`` features -> links rows (NaN lengths as NULL, lines as lon/lat)."""
    v = F.col("v")
    feats = _features(spark, paths, collections)
    if partitions:
        feats = feats.repartition(partitions)
    coords = F.try_variant_get(v, "$.geometry.coordinates", "array<array<double>>")
    line = F.transform(coords, lambda p: F.struct(p[0].alias("lon"), p[1].alias("lat")))
    cols = []
    for camel, snake in PROPERTY_NAMES.items():
        if snake == "length":
            cols.append(nan_to_null(_prop(v, camel, snake, "double")).alias(snake))
        else:
            cols.append(F.coalesce(_prop(v, camel, snake), F.try_variant_get(v, "$.id", "string") if snake == "id"
                                   else F.lit(None).cast("string")).alias(snake))
    cols.append(line.alias("geometry"))
    return feats.select(*cols).select(*LINK_COLUMNS)
