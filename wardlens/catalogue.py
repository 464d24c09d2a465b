"""Job discovery."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wardlens.plans import (
    access,
    audits,
    availability,
    beds,
    boundaries,
    cleansing,
    corrections,
    deliveries,
    geocoding,
    history,
    indicator,
    layers,
    predictions,
    regions,
    warehouse,
)
from wardlens.streaming import beds as bed_streams
from wardlens.streaming import registry as registry_streams

JOB_MODULES = (
    warehouse,
    corrections,
    deliveries,
    history,
    cleansing,
    geocoding,
    audits,
    regions,
    beds,
    availability,
    access,
    indicator,
    boundaries,
    layers,
    predictions,
    registry_streams,
    bed_streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``spark`` and ``source``, by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }
