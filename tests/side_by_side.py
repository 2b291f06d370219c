"""Run parametrized test cases concurrently. Small Spark jobs spend most of their time idle, so this saves minutes."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases(request: pytest.FixtureRequest, case_fn: Callable) -> dict[str, Future]:
    """Run `case_fn` with the parameters of each selected test using the calling fixture; return futures by node ID."""
    items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            item.nodeid: pool.submit(case_fn, **item.callspec.params) for item in items
        }
