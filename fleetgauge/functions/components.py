"""Host components measured by agents. Name matching is case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column

# Component names and unit, as reported by agents.
CPU_TOTAL = "CPU_TOTAL"
CORE_PREFIX = "CPU_"
RAM = "RAM"
DISK = "DISK"
PERCENT = "%"

GAUGES = (RAM, DISK)

# Components that occur exactly once per host, keyed by snapshot column name.
HOST_LEVEL_COMPONENTS = {"cpu_total": CPU_TOTAL, "ram": RAM, "disk": DISK}


def is_cpu_total(name: ColumnOrName) -> Column:
    """Check whether the component is the host's total CPU load."""
    return as_column(name) == CPU_TOTAL


def is_core(name: ColumnOrName) -> Column:
    """Check whether the component is a core, meaning any CPU series other than the total."""
    name = as_column(name)
    return name.startswith(CORE_PREFIX) & (name != CPU_TOTAL)


def is_ram(name: ColumnOrName) -> Column:
    """Check whether the component is memory usage."""
    return as_column(name) == RAM


def get_resource_type(name: ColumnOrName) -> Column:
    """Return the resource type: ``cpu``, ``core``, ``ram``, ``disk`` or ``other``."""
    return (
        F.when(is_cpu_total(name), "cpu")
        .when(is_core(name), "core")
        .when(is_ram(name), "ram")
        .when(as_column(name) == DISK, "disk")
        .otherwise("other")
    )
