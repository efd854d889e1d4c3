"""Intermediate results, kept in the cluster's shared checkpoint folder.

A written table outlives any executor, cuts the lineage of iterative jobs, and tells Spark the
true size of a result, from which it decides whether that result may be broadcast.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.session import Result, changed_setting
from aislewise.sources import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)

_app_scratch_dirs: dict[tuple[str, str | None], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_app_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``, removed when it ends.

    The context also gets it as its checkpoint directory if it has none, as MLlib needs one.
    Only a local session may leave the setting out, and then uses the system's temporary folder.
    """
    context = spark.sparkContext
    setting = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    key = (context.applicationId, setting)
    if key not in _app_scratch_dirs:
        shared = (
            setting or context.getCheckpointDir() or get_local_temp_dir(context.master)
        )
        _app_scratch_dirs[key] = storage.make_temp_dir(spark, shared)
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(_app_scratch_dirs[key])
    return _app_scratch_dirs[key]


def get_local_temp_dir(master: str) -> str:
    """The machine's temporary folder, which executors share only in local mode."""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """An unused location for something that is needed only while the application runs."""
    folder = _scoped_scratch_dir.get() or get_app_scratch_dir(spark)
    return f"{folder}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Remove this thread's scratch tables at the end of the block, as endless streams must."""
    with storage.working_folder(spark, get_app_scratch_dir(spark), "batch") as folder:
        token = _scoped_scratch_dir.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the length of a block. Lost partitions are recomputed from the source."""
    with changed_setting(rows.sparkSession, _CACHED_PLAN_PARTITIONING_KEY, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` now, into a scratch table, and return that table."""
    location = new_scratch_location(rows.sparkSession, label)
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def releasing_scratch(job: Callable[..., Result]) -> Callable[..., Result]:
    """Make a job remove its scratch tables when it ends; what it returns must not read them.

    The job's first argument must be the session.
    """

    @wraps(job)
    def run(spark: SparkSession, *arguments, **options) -> Result:
        with short_lived_scratch(spark):
            return job(spark, *arguments, **options)

    return run


def keeping_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step store its result, and then remove the scratch tables that it made on the way.

    The step's first argument must be a DataFrame.
    """

    @wraps(step)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        location = new_scratch_location(spark, step.__name__.strip("_"))
        with short_lived_scratch(spark):
            result = step(rows, *arguments, **options)
            result.write.parquet(location)
        return spark.read.schema(result.schema).parquet(location)

    return run


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """A few Python rows as a local relation, which needs no Python worker to be read."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
