"""Declaring stored tables and loading exported Parquet into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Declared schema of the current measures table.
MEASURES_DDL = ("id string, label string, parameter string, parameter_name string, period int, "
                "period_name string, value_type string, unit_name string, station_id string")


def declare_table(spark: SparkSession, name: str, ddl: str, location: str) -> None:
    """Create a Parquet table at ``location`` unless the catalog already has ``name``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{location}'")


def load_by_column_name(source: DataFrame, schema: StructType | str) -> DataFrame:
    """Shape ``source`` to a declared schema, matching column names regardless of case.

    Each target column takes the source column of the same name ignoring
    case (NULL when there is none) cast to its declared type; a value that
    does not cast becomes NULL and the row stays.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    by_lower = {c.lower(): c for c in source.columns}
    cols = []
    for field in target.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return source.select(*cols)


def fill_declared_table(source: DataFrame, name: str, ddl: str, location: str) -> DataFrame:
    """Add the rows of ``source`` to a table, declared first if it is missing, and return the table."""
    spark = source.sparkSession
    declare_table(spark, name, ddl, location)
    load_by_column_name(source, ddl).write.insertInto(name)
    return spark.table(name)
