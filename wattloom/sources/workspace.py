"""Shared storage for intermediate results, so that they survive executor loss."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wattloom.sources import files
from wattloom.sources.tables import save_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which all executors can access.

    It may be unset only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattloom-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block, even after an error.

    Lazy DataFrames still depend on those folders, so write or collect them inside the block.
    Scopes can be nested, and each deletes only its own folders.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder scoped to the active :func:`scratch_scope`, or the application."""
    if (stack := _scope.get()) is None:
        return files.create_temporary_folder(spark, shared_folder(spark), label)
    return stack.enter_context(
        files.temporary_folder(spark, shared_folder(spark), label)
    )


def resolve_output_folder(spark: SparkSession, chosen: str | None, label: str) -> str:
    """Return ``chosen`` if set, otherwise a unique, persistent path under the shared folder."""
    if chosen:
        return chosen
    folder = files.make_unique_path(shared_folder(spark), label)
    log.warning("No output folder was given; writing to %s", folder)
    return folder


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_with_metric(rows: DataFrame, amount: Column) -> tuple[DataFrame, int]:
    """Return the :func:`checkpointed` rows and an aggregate observed in the same pass (0 if null).

    Task retries may double-count, so use the metric only to choose a plan, never in results.
    """
    observation = Observation()
    rows = checkpointed(rows.observe(observation, amount.alias("amount")))
    return rows, observation.get["amount"] or 0


def materialise_to_scratch(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame to a scratch table. Use instead of :func:`checkpointed` in loops.

    A checkpoint retains Spark's size estimate, which multiplies with every join until the planner
    spends minutes on big-integer arithmetic. A written table reports its actual size.
    """
    return save_table(rows, f"{create_scratch_folder(rows.sparkSession, 'step')}/rows")
