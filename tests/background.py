"""Run slow parametrized test cases concurrently, since a small Spark job uses only one core."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run `check` on the `name` parameter of every selected test that uses the requesting fixture."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as executor:
        return {name: executor.submit(check, name) for name in names}
