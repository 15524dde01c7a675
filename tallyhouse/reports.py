"""Registry of all reports that run on a directory of raw tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

SUBJECTS = (
    "ingestion",
    "deliveries",
    "quality",
    "efficiency",
    "players",
    "corrections",
    "costs",
    "storage",
)


def all_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each subject's ``queries`` module, keyed by name, e.g. ``costs.tag_coverage``."""
    reports = {}
    for subject in SUBJECTS:
        module = import_module(f"tallyhouse.plans.{subject}.queries")
        for name, report in vars(module).items():
            if (
                inspect.isfunction(report)
                and report.__module__ == module.__name__
                and not name.startswith("_")
            ):
                reports[f"{subject}.{name}"] = report
    return reports
