"""User functions with a per-task lifecycle, run with ``mapInPandas``.

A :class:`TaskFunction` gets ``setup`` once per task before its first row, ``start``
before processing, ``process`` for each Arrow batch of rows, ``finish`` after the last
row (it may emit trailing rows) and ``teardown`` always - also when processing fails.
Output must not depend on how rows are grouped into tasks, because tasks are retried
and partitions differ between runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class TaskFunction:
    def setup(self) -> None:
        """Acquire resources (models, compiled patterns, connections) once per task."""

    def start(self) -> None:
        """Reset per-task state before the first batch."""

    def process(self, batch: pd.DataFrame) -> pd.DataFrame | None:
        raise NotImplementedError

    def finish(self) -> pd.DataFrame | None:
        """Emit anything held back after the task's last row."""
        return None

    def teardown(self) -> None:
        """Release resources; runs after success and after failure."""


def apply_task_function(df: DataFrame, factory: Callable[[], TaskFunction], schema: T.StructType) -> DataFrame:
    """Run a fresh ``factory()`` instance in every task over that task's rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = factory()
        fn.setup()
        try:
            fn.start()
            for batch in batches:
                out = fn.process(batch)
                if out is not None and len(out):
                    yield out
            tail = fn.finish()
            if tail is not None and len(tail):
                yield tail
        finally:
            fn.teardown()

    return df.mapInPandas(run, schema)
