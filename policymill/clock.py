"""Run timestamp handling. Each run uses a single timestamp so that its results are reproducible."""

from datetime import datetime, timezone


def to_utc(run_time: datetime | None = None) -> datetime:
    """Convert `run_time` to UTC, defaulting to the current time. Naive datetimes are treated as UTC."""
    if run_time is None:
        return datetime.now(timezone.utc).replace(microsecond=0)
    if run_time.tzinfo is None:
        return run_time.replace(tzinfo=timezone.utc)
    return run_time.astimezone(timezone.utc)
