"""Replay a recorded table through a streaming job, one delivery at a time."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from grandstand.folders import Folder
from grandstand.sources.tables import stream_parquet


def replay(
    df: DataFrame, num_deliveries: int, landing_path: str
) -> Iterator[DataFrame]:
    """Yield a stream of ``df`` once per delivery, adding the next delivery to the source each time.

    The ``delivery`` column numbers deliveries from 1. Draining a job after each one shows how it behaves across
    triggers and restarts. ``landing_path`` must be a new directory on shared storage.
    """
    spark = df.sparkSession
    landing_dir = Folder(spark, landing_path)
    staging_dir = landing_dir / "_waiting"
    df.write.partitionBy("delivery").parquet(staging_dir.path)
    df = df.drop("delivery")
    for delivery in range(1, num_deliveries + 1):
        staged_partition = staging_dir / f"delivery={delivery}"
        target_dir = landing_dir / f"delivery-{delivery}"
        if staged_partition.exists():
            staged_partition.move_to(target_dir)
        else:
            df.limit(0).write.parquet(target_dir.path)
        yield stream_parquet(spark, landing_dir.path, df.schema.toDDL())
