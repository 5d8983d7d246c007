"""Reader for exported multiline JSON files, each containing one event or an array of events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.folders import Folder
from grandstand.schemas import TABLE_SCHEMAS
from grandstand.session import create_local_df


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row of ``file_name`` and ``file_text`` for each file under ``path``.

    Files are read whole so that a truncated file can be quarantined as a unit. Spark skips empty files and
    names starting with ``_`` or ``.``. These are included with null text so that none is silently dropped.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    skipped_files = [(name, None) for name in Folder(spark, path).skipped_files()]
    contents = files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("file_text"),
    )
    return contents.union(
        create_local_df(spark, skipped_files, TABLE_SCHEMAS["event_files"])
    )
