"""Content-based load IDs, so that each load gets its own quarantine partition."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, md5, xxhash64

from skyledger.workspace import checkpoint


def extract_rejects(
    df: DataFrame, reject_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, str]:
    """Return the rows selected by ``reject_fn`` and a load ID, computed in a single pass.

    The ID is an order-independent hash of the input rows, so a repeated load gets the same ID.
    """
    observation = Observation()
    checksum = coalesce(F.sum(xxhash64(*df.columns).cast("decimal(38)")), lit(0))
    rejected = checkpoint(
        reject_fn(df.observe(observation, md5(checksum.cast("string")).alias("digest")))
    )
    return rejected, f"load-{observation.get['digest'][:16]}"
