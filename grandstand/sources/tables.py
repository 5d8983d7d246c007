"""Batch and streaming readers for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from grandstand.folders import Folder
from grandstand.schemas import TABLE_SCHEMAS


def table_path(folder: str, table_name: str) -> str:
    """Return the path of ``table_name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the declared schema of ``table_name``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``table_name`` from ``folder`` using its declared schema."""
    return read_with_schema(spark, table_path(folder, table_name), table_name)


def read_tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read multiple tables from ``folder``, in the order of ``table_names``."""
    return [read_table(spark, folder, table_name) for table_name in table_names]


def stream_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``table_name`` from ``folder`` as a stream using its declared schema."""
    return stream_parquet(
        spark, table_path(folder, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Read a single Parquet file, or a directory of incoming files, as a stream.

    ``max_files`` limits the files read per trigger; the rest are deferred to later triggers.
    """
    location = Folder(spark, path)
    if location.is_file():
        # The streaming file source rejects a plain file path but accepts a glob matching only that file.
        path = f"{location.path.removesuffix(location.name)}{{{location.name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
