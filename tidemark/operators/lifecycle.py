"""User predicates with a per-task lifecycle.

A predicate object is set up once per task before its first row and torn down
once after its last row, also when the task fails.  Rows are handed over in
Arrow batches, so the per-row cost stays vectorised.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame


class TaskPredicate:
    """Override ``setup``, ``keep`` and ``teardown``.  ``report`` receives
    ``(event, task_index)`` for ``"setup"`` and ``"teardown"``."""

    def __init__(self, report: Callable[[str, int], None] | None = None):
        self.report = report

    def setup(self, task_index: int) -> None:
        self._emit("setup", task_index)

    def keep(self, batch: pd.DataFrame) -> pd.Series:
        raise NotImplementedError

    def teardown(self, task_index: int) -> None:
        self._emit("teardown", task_index)

    def _emit(self, event: str, task_index: int) -> None:
        if self.report is not None:
            self.report(event, task_index)
        else:
            print(f"{event} task {task_index}", file=sys.stderr)


class ColumnEquals(TaskPredicate):
    def __init__(self, column: str, value: object, report: Callable[[str, int], None] | None = None):
        super().__init__(report)
        self.column = column
        self.value = value

    def keep(self, batch: pd.DataFrame) -> pd.Series:
        return batch[self.column] == self.value


def id_equals(value: str, report: Callable[[str, int], None] | None = None) -> ColumnEquals:
    return ColumnEquals("id", value, report)


def filter_with_lifecycle(df: DataFrame, predicate: TaskPredicate) -> DataFrame:
    """Rows for which ``predicate.keep`` is true, unchanged."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        task_index = ctx.partitionId() if ctx is not None else -1
        predicate.setup(task_index)
        try:
            for batch in batches:
                mask = predicate.keep(batch).fillna(False).astype(bool)
                yield batch[mask.to_numpy()]
        finally:
            predicate.teardown(task_index)

    return df.mapInPandas(run, df.schema)
