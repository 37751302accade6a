"""Job results and completion logging."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's main output table and its count metrics."""

    table: DataFrame
    counts: dict[str, int]


def finish_job(target: str, df: DataFrame, **counts: int) -> JobResult:
    """Log the write to `target` with its counts, and return the job result."""
    log.info(
        "wrote %s: %s",
        target,
        ", ".join(f"{name}={count:,}" for name, count in counts.items()),
    )
    return JobResult(df, counts)
