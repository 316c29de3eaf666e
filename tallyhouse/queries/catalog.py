"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

from inspect import getmembers, isfunction

from tallyhouse.queries import (
    estimates,
    graphs,
    ledger,
    models,
    payouts,
    quality,
    reports,
    rewards,
    stages,
    upkeep,
)

QUERIES = {
    name: function
    for module in (
        stages,
        ledger,
        rewards,
        payouts,
        upkeep,
        quality,
        reports,
        graphs,
        estimates,
        models,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
