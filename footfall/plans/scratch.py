"""Intermediate tables in the cluster's shared checkpoint folder.

Iterative jobs truncate their lineage by writing Parquet. A materialized table survives executor
loss, supports column pruning, and gives the planner accurate size statistics.

All tables of a run are stored in one uniquely named folder that this module creates and deletes
no later than process exit. It never deletes anything else.
"""

import atexit
import re
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from copy import copy
from functools import cache, reduce
from pathlib import Path
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from footfall.sources.files import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_PROMPT_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WORD_BYTES = 8

# Maps each shared folder in use to the run folder that this process created inside it.
_run_folders: dict[str, str] = {}


class _Scope(threading.local):
    """Thread-local state holding the subfolder of the active ``scratch_scope``."""

    folder: str | None = None

    def __reduce__(self) -> tuple:
        # This object gets pickled with any task closure that references a module of this library.
        return type(self), ()


_scope = _Scope()


@cache
def _create_private_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="footfall-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{Path(folder).as_posix()}"


def _remove_at_exit(folder: HadoopPath) -> None:
    # The session may have been stopped by now; only its JVM is needed.
    with suppress(Py4JError, ConnectionError):
        folder.delete()


def _get_run_folder(spark: SparkSession) -> str:
    configured_root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not configured_root and not re.fullmatch(
        r"local(\[.*\])?", spark.sparkContext.master
    ):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    root = (
        configured_root.rstrip("/")
        if configured_root
        else _create_private_temp_folder()
    )
    if root not in _run_folders:
        _run_folders[root] = f"{root}/footfall-{uuid4().hex}"
        if configured_root:
            atexit.register(_remove_at_exit, HadoopPath(spark, _run_folders[root]))
    return _run_folders[root]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under this run's scratch folder."""
    return f"{_scope.folder or _get_run_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch tables that this thread created inside the ``with`` block."""
    folder = scratch_path(spark, "scope")
    outer_folder, _scope.folder = _scope.folder, folder
    try:
        yield
    finally:
        _scope.folder = outer_folder
        HadoopPath(spark, folder).delete()


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch data. DataFrames that read it cannot be used afterwards."""
    while _run_folders:
        _, run_folder = _run_folders.popitem()
        HadoopPath(spark, run_folder).delete()


@contextmanager
def dropping_finished_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends instead of at garbage collection."""
    previous_value = spark.conf.get(_PROMPT_CLEANUP)
    spark.conf.set(_PROMPT_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_PROMPT_CLEANUP, previous_value)


def _value_size_sql(value: str, kind: DataType) -> str:
    """Build SQL estimating a value's in-memory size: a word plus its bytes, fields or elements."""
    word_size = f"{_WORD_BYTES}L"
    if isinstance(kind, (StringType, BinaryType)):
        return f"{word_size} + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        field_sizes = (
            _value_size_sql(f"{value}.`{field.name}`", field.dataType) for field in kind
        )
        return " + ".join([word_size, *field_sizes])
    if isinstance(kind, ArrayType):
        item_size = _value_size_sql("item", kind.elementType)
        if item_size == word_size:
            return f"{word_size} + {word_size} * greatest(size({value}), 0)"
        return f"{word_size} + coalesce(aggregate({value}, 0L, (total, item) -> total + {item_size}), 0)"
    return word_size


def _estimate_row_bytes(schema: StructType) -> Column:
    return F.expr(
        " + ".join(
            _value_size_sql(f"`{field.name}`", field.dataType) for field in schema
        )
    )


def _written(rows: DataFrame, path: str) -> DataFrame:
    # IDs rarely repeat, so only a codec with entropy coding compresses them.
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Checkpoint:
    """Writes ``rows`` to the scratch folder, collecting metrics in the same pass.

    In a loop, pass the previous checkpoint as ``replacing`` to delete it once the write completes.

    Attributes:
        rows: the materialized DataFrame.
        count: its row count.
        size_bytes: its estimated uncompressed size.
        metrics: the values of the aggregate expressions passed as keyword arguments.
    """

    def __init__(
        self, rows: DataFrame, replacing: "Checkpoint | None" = None, **metrics: Column
    ) -> None:
        spark = rows.sparkSession
        self._path = scratch_path(spark, "table")
        observation = Observation()
        observed_df = rows.observe(
            observation,
            F.count("*").alias("_count"),
            F.sum(_estimate_row_bytes(rows.schema)).alias("_bytes"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        self.rows: DataFrame = _written(observed_df, self._path)
        self.metrics: dict[str, Any] = dict(observation.get)
        self.count: int = self.metrics.pop("_count")
        self.size_bytes: int = self.metrics.pop("_bytes") or 0
        if replacing is not None:
            replacing.discard()

    def discard(self) -> None:
        """Delete the checkpoint files. Call only when nothing will read them again."""
        HadoopPath(self.rows.sparkSession, self._path).delete()

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> "Checkpoint":
        """Return a view with ``transform`` applied.

        The transform must not grow the data, so that the recorded statistics remain upper bounds.
        """
        view = copy(self)
        view.rows = transform(self.rows)
        return view

    def select(self, *names: str, **renames: str) -> "Checkpoint":
        """Return a view of the selected columns; ``new="old"`` renames a column."""
        aliases = [F.col(old).alias(new) for new, old in renames.items()]
        return self.view(lambda rows: rows.select(*names, *aliases))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the scratch folder and read them back, so reuse does not recompute them."""
    return _written(rows, scratch_path(rows.sparkSession, "table"))


class IncrementalUnion:
    """A growing union of DataFrames, checkpointed periodically to keep its plan small."""

    def __init__(self, initial_df: DataFrame, max_parts: int = 16) -> None:
        self._parts = [initial_df]
        self._max_parts = max_parts
        self._written: Checkpoint | None = None

    @property
    def rows(self) -> DataFrame:
        """All rows added so far."""
        return reduce(DataFrame.unionByName, self._parts)

    def add(self, part: DataFrame) -> None:
        """Append ``part``, which should be cheap to reread. Invalidates earlier ``rows`` values."""
        self._parts.append(part)
        if len(self._parts) > self._max_parts:
            self._written = Checkpoint(self.rows, replacing=self._written)
            self._parts = [self._written.rows]


@contextmanager
def temporary(rows: DataFrame) -> Iterator[Checkpoint]:
    """Yield a checkpoint and delete it on exit, so long-running streams do not leak files."""
    checkpoint = Checkpoint(rows)
    try:
        yield checkpoint
    finally:
        checkpoint.discard()


def repeat(
    step: Callable[[DataFrame], DataFrame],
    start: DataFrame,
    iterations: int,
    checkpoint_interval: int = 5,
) -> Checkpoint:
    """Apply ``step`` repeatedly, truncating the lineage every ``checkpoint_interval`` iterations.

    ``step`` must read its input only once, or the plan would double with each iteration.
    """
    df, checkpoint = start, None
    for iteration in range(iterations):
        if iteration and iteration % checkpoint_interval == 0:
            checkpoint = Checkpoint(df, replacing=checkpoint)
            df = checkpoint.rows
        df = step(df)
    return Checkpoint(df, replacing=checkpoint)
