"""Shared DataFrame helpers for the corpus operators: word counts, passthrough columns and materialization."""

from collections.abc import Callable, Iterable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.folders import Folder, OwnFolder
from grandstand.session import session_settings, get_shared_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A materialized table no longer needs its upstream shuffle files, so clean them up as soon as it is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20

_intermediate_folders: ContextVar[list[OwnFolder]] = ContextVar("stored steps")


def named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast column ``name`` to string, replacing nulls with the empty string."""
    return F.coalesce(named(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if an array function in ``func`` reads it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def pack_passthrough_columns(
    columns: Iterable[str], added_columns: Iterable[str]
) -> Column:
    """Pack ``columns`` into a struct named ``row``, excluding any that ``added_columns`` will replace.

    Nesting them avoids name collisions with an operator's intermediate columns. Select ``row.*`` to unpack them.
    """
    replaced = {name.lower() for name in added_columns}
    return F.struct(
        *[named(name) for name in columns if name.lower() not in replaced]
    ).alias("row")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES`` for the rest of the session, unless a limit is already configured.

    At Spark's default of 64 MB, text batches and their results use more Python worker memory than processing them does.
    """
    if not spark.conf.get(_BATCH_BYTES_CONF_KEY, None):
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it back, so it survives executor loss."""
    spark = df.sparkSession
    folder = OwnFolder(Folder(spark, get_shared_folder(spark)) / "grandstand", name)
    _intermediate_folders.get([]).append(folder)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.mode("append").parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


def materialize_result[**P](
    name: str,
) -> Callable[[Callable[P, DataFrame]], Callable[P, DataFrame]]:
    """Return a decorator that materializes a function's result and deletes its intermediate tables."""

    def decorator(func: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
        @wraps(func)
        def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
            outer_folders = _intermediate_folders.get([])
            folders = []
            token = _intermediate_folders.set(folders)
            try:
                result = materialize(func(*args, **kwargs), name)
                outer_folders.append(folders.pop())
                return result
            finally:
                _intermediate_folders.reset(token)
                for folder in folders:
                    folder.discard()

        return wrapper

    return decorator
