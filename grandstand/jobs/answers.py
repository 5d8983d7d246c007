"""Write the gateway's response to each recorded submission to a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.operators.gateway import (
    REFUSED,
    field_text_columns,
    validate_submissions,
    with_response,
)
from grandstand.schemas import EVENT_COLUMNS
from grandstand.sinks.tables import SnapshotTable


def write_submission_responses(
    submissions: DataFrame, responses: SnapshotTable, rejects: SnapshotTable
) -> DataFrame:
    """Overwrite ``responses`` with each submission's status and event, and ``rejects`` with the rejected bodies.

    Each body is parsed once. Responses are partitioned by status, so filtering for rejects is cheap.
    """
    accepted = F.col("accepted")
    validated = with_response(validate_submissions(submissions)).withColumn(
        "body", F.when(~accepted, F.col("body"))
    )
    stored = responses.replace(
        validated.select(
            *submissions.columns, "status", "message", *field_text_columns(accepted)
        ),
        partition_by=["status"],
    )
    rejected_rows = stored.filter(F.col("status") == REFUSED).drop(*EVENT_COLUMNS)
    rejects.replace(rejected_rows.withColumnRenamed("message", "reason"))
    return stored.select("seq", "status", "message", *EVENT_COLUMNS)
