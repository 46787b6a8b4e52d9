"""Materialize intermediate results in the cluster's shared checkpoint folder.

Results go to shared storage rather than the executors, so losing an executor never triggers
another scan of the log.
"""

from __future__ import annotations

import atexit
import itertools
import shutil
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickledger.sources import files

Store = Callable[[DataFrame], DataFrame]

_MATERIALIZED: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one. It gets a temporary folder until the program ends.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="clickledger-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, destination: str | None) -> str:
    """Return ``destination`` if given, otherwise a unique path under the checkpoint folder."""
    return (
        destination or f"{get_checkpoint_folder(spark)}/clickledger-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that several downstream steps can reuse it.

    An already materialized DataFrame is returned unchanged, so operators can be nested freely.
    """
    if df not in _MATERIALIZED:
        get_checkpoint_folder(df.sparkSession)
        # toDF assigns new expression IDs, so the result can be joined to its own input.
        df = df.toDF(*df.columns).checkpoint()
        _MATERIALIZED.add(df)
    return df


def is_materialized(df: DataFrame) -> bool:
    return df in _MATERIALIZED


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    Unlike a checkpoint, the table supports column pruning and gives the planner size statistics.
    The tables are deleted on exit, so ``materialize`` any result that must outlive the block.
    """
    table_ids = itertools.count()
    with files.temporary_folder(spark, get_checkpoint_folder(spark)) as folder:

        def write_scratch_table(df: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            df.write.parquet(path)
            stored = spark.read.schema(df.schema).parquet(path)
            _MATERIALIZED.add(stored)
            return stored

        yield write_scratch_table
