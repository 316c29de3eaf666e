"""The base of all plans: objects whose attributes are tables, built on first use and then kept."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import wraps

from pyspark.sql import DataFrame

from tallyhouse.concurrency import Lazy, once
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stages import StageStore


class Plan(Lazy):
    """The stages named in `stored_stages` are kept in `store`, and everything after them reads them from there."""

    def __init__(
        self, store: StageStore | None = None, stored_stages: Collection[str] = ()
    ) -> None:
        super().__init__()
        self.store = store
        self.stored_stages = stored_stages


def stage(build: Callable[..., DataFrame], shared: bool = False) -> once:
    """Mark a table of a plan as one that can be stored under its name."""
    name = build.__name__

    @wraps(build)
    def table(plan: Plan) -> DataFrame:
        if name not in plan.stored_stages:
            return materialize(build(plan)) if shared else build(plan)
        if plan.store.is_complete(name):
            return plan.store.read(name)
        return plan.store.write(name, build(plan))

    return once(table)


def shared_stage(build: Callable[..., DataFrame]) -> once:
    """Mark a stage with several readers, which is materialized even where it is not stored."""
    return stage(build, shared=True)
