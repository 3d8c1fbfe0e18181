"""Scans of the operational tables and the fact log under declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.sources.schemas import schema


def table_path(base: str, name: str) -> str:
    """Location of a table stored as Parquet under a folder of tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table from Parquet under its declared schema.

    The declared schema is applied at the scan, so Catalyst prunes columns
    and pushes filters into the Parquet reader; no type is inferred.
    """
    return spark.read.schema(schema(name)).parquet(table_path(base, name))


def text_bounds(keys: DataFrame, parts: int) -> list[str]:
    """Keys that cut a text key column into about ``parts`` equal ranges.

    The column may come from an earlier copy of the table.  A sample of 200 keys
    for each range, drawn by their hash, is all that reaches the driver.
    """
    key = F.col(keys.columns[0])
    drawn = keys.where(key.isNotNull()).select(key.alias("key")).orderBy(F.xxhash64(key), key).limit(200 * parts)
    found = sorted(r.key for r in drawn.collect())
    return sorted({found[len(found) * k // parts] for k in range(1, parts)}) if found else []


def range_predicates(column: str, bounds: list[str]) -> list[str]:
    """SQL conditions of which every row, null keys included, meets exactly one.

    ``bounds`` must ascend in the database's own order of texts.
    """
    quoted = ["'" + bound.replace("'", "''") + "'" for bound in bounds]
    if not quoted:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(quoted, quoted[1:])]
    return [f"{column} < {quoted[0]} OR {column} IS NULL", *between, f"{column} >= {quoted[-1]}"]


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    key: str = "id",
    bounds: list[str] | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Scan an operational table straight from the database.

    The read is split into range queries on ``key`` that run in parallel; see
    :func:`text_bounds`.  Columns are cast to the declared schema so the result
    equals a Parquet scan.
    """
    raw = spark.read.jdbc(url, name, predicates=range_predicates(key, bounds or []), properties=properties)
    declared = schema(name)
    lowered = {c.lower(): c for c in raw.columns}
    return raw.select(
        [F.col(lowered[f.name.lower()]).cast(f.dataType).alias(f.name) for f in declared.fields]
    )


def scan_shop_orders(spark: SparkSession, base: str) -> DataFrame:
    """The operational orders table, all eight columns as declared."""
    return read_table(spark, base, "shop_orders")
