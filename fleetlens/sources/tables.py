"""Readers for the logical tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, base_dir: str, name: str, alias: str | None = None) -> DataFrame:
    """Read a logical table with its declared schema; optionally alias it."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(base_dir, name))
    return df.alias(alias) if alias else df


def scan_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Several tables at once, in the order named."""
    return [scan_table(spark, base_dir, n) for n in names]


def scan_json(spark: SparkSession, path: str, schema: str, multi_line: bool = False) -> DataFrame:
    """Read exported JSON records (one per line, or whole documents) with a declared schema."""
    return (spark.read.schema(schema)
            .option("multiLine", multi_line)
            .option("mode", "PERMISSIVE")
            .json(path))


def scan_external(spark: SparkSession, fmt: str, options: dict[str, str],
                  schema: str | None = None) -> DataFrame:
    """Read a table from any Spark data source, for example ``jdbc`` or ``orc``."""
    reader = spark.read.format(fmt).options(**options)
    if schema:
        reader = reader.schema(schema)
    return reader.load()


def run_sql(spark: SparkSession, text: str, views: dict[str, DataFrame] | None = None,
            args: dict | None = None) -> DataFrame:
    """Ad hoc SQL over DataFrames registered as temporary views, with bound parameters."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args) if args else spark.sql(text)
