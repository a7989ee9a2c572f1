"""Registry of plans by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "ingest",
    "logs",
    "alerting",
    "windowing",
    "archiving",
    "dashboards",
    "storage",
    "signals",
    "reports",
    "on_call",
    "models",
)


class Plan(NamedTuple):
    """A plan function and the area it belongs to."""

    area: str
    run: Callable[[SparkSession, str], DataFrame]

    @property
    def sql(self) -> str | None:
        """The equivalent SQL, if any, looked up by upper-cased plan name in the area's ``_sql`` module."""
        return vars(import_module(f"{self.run.__module__}_sql")).get(
            self.run.__name__.upper()
        )


def all_plans() -> dict[str, Plan]:
    """Return a plan for every public function defined in the area modules, keyed by name."""
    plans = {}
    for area in AREAS:
        module = import_module(f"{__package__}.{area}")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                plans[name] = Plan(area, member)
    return plans
