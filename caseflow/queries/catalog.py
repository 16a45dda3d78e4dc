"""Registry of the standard reports, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caseflow.queries import (
    activities,
    cases,
    cutover,
    extracts,
    history,
    logs,
    modules,
    quality,
    replica,
    roles,
    sessions,
)

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    name: report
    for module in (
        activities,
        cases,
        modules,
        history,
        extracts,
        cutover,
        replica,
        quality,
        roles,
        logs,
        sessions,
    )
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}
