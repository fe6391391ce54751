"""Finding the tasks that break a job which many tenants share, so that only those fail."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, percentile_approx, when

from stowage.plans.loading.cycle_parts import AGENCY_ID, TASK, Cycle


def store_with_failure_isolation(
    cycle: Cycle,
    step: str,
    tasks: DataFrame,
    rows_of: Callable[[Column], DataFrame],
    partition_by: str | None = None,
) -> Column:
    """Store the rows of as many tasks as can be computed, and return each task's problem, or null.

    `rows_of` gives the rows of the tasks that meet a condition on `AGENCY_ID` and `TASK`. If that
    fails for all together, they are halved again and again until the broken ones stand alone.
    A broken task among n takes about 2 log n trials, and all of them together fewer than 2 n.
    """
    problems = []

    def problem() -> Column:
        return coalesce(*problems, lit(None).cast("string"))

    def failure(chosen: Column) -> Exception | None:
        try:
            rows_of(chosen).write.format("noop").mode("append").save()
        except Exception as error:
            return error
        return None

    try:
        cycle.store(step, rows_of(lit(True)), partition_by)
        return problem()
    except Exception as error:
        suspects = deque([(lit(True), error)])

    # A job that fails even without any task would fail for every half.
    if failure(lit(False)) is not None:
        return lit(cycle.describe(suspects[0][1]))
    while suspects:
        chosen, error = suspects.popleft()
        halves = _bisect_tasks(tasks.filter(chosen))
        if not halves:
            problems.append(when(chosen, cycle.describe(error)))
        for half in halves:
            if (narrowed := failure(half)) is not None:
                suspects.append((half, narrowed))
    try:
        cycle.store(step, rows_of(problem().isNull()), partition_by)
    except Exception as error:
        problems.append(lit(cycle.describe(error)))
    return problem()


def _bisect_tasks(tasks: DataFrame) -> list[Column]:
    """Two ranges of agencies that part the tasks, or of one agency's tasks; none for one task."""
    columns = (col(AGENCY_ID), col(TASK))
    spreads = (
        array(F.min(ids), percentile_approx(ids, 0.5), F.max(ids)) for ids in columns
    )
    within = lit(True)
    for column, (least, middle, greatest) in zip(columns, tasks.agg(*spreads).first()):
        if least != greatest:
            cut = max(least, min(middle, greatest - 1))
            return [
                within & column.between(least, cut),
                within & column.between(cut + 1, greatest),
            ]
        within = column == least
    return []
