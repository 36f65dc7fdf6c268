"""Iteration tracking for algorithms that run until convergence."""

from __future__ import annotations

import logging
from collections.abc import Iterator

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 10_000


def passes(description: str, limit: int = MAX_ITERATIONS) -> Iterator[int]:
    """Yield and log iteration numbers for a loop that the caller exits on convergence.

    Raises ``RuntimeError`` after ``limit`` iterations, so a loop that cannot converge because of
    rounding errors neither occupies the cluster indefinitely nor returns an unconverged result.
    """
    for iteration in range(1, limit + 1):
        logger.info("%s: pass %d", description, iteration)
        yield iteration
    raise RuntimeError(f"{description} did not converge in {limit} passes")
