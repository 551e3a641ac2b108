"""Run independent Spark jobs side by side.

Spark schedules jobs submitted from different driver threads concurrently, so
independent steps (four tables, four reports) share the executors instead of
waiting for each other's last straggling tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_concurrently(steps: Sequence[Callable[[], T]], max_workers: int = 4) -> list[T]:
    """Run each step in its own driver thread; results in step order; the first error is raised."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
