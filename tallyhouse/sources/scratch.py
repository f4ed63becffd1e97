"""Scratch storage that is shared by all executors and survives executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import HadoopFileSystem, write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temp_checkpoints: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "pins", default=None
)
_local_dir_lock = Lock()


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    with _local_dir_lock:
        return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/tallyhouse-{app_id}/{prefix}-{uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the checkpoint directory and read it back.

    This truncates lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "pin")
    if (checkpoints := _temp_checkpoints.get()) is not None:
        checkpoints.append((spark, path))
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_pins() -> Iterator[None]:
    """On exit, delete what ``checkpoint_df`` wrote in the block. For jobs that persist results elsewhere."""
    checkpoints: list[tuple[SparkSession, str]] = []
    token = _temp_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _temp_checkpoints.reset(token)
        for spark, path in checkpoints:
            HadoopFileSystem(spark, path).remove(path)
