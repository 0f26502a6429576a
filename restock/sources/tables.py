"""Reading landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock import schemas
from restock.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` (a folder of `<name>.parquet`) with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_first_available(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """Read the first of `paths` that exists; later paths are fallbacks for a moved share."""
    last_error = None
    for p in paths:
        try:
            df = spark.read.schema(schema).parquet(p)
            df.inputFiles()
            return df
        except Exception as err:  # missing path: try the next location
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            last_error = err
    raise FileNotFoundError(f"none of {paths} exists") from last_error
