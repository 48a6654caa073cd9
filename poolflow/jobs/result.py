"""The result type shared by all jobs."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger("poolflow")


@dataclass(frozen=True)
class JobResult:
    """A job's output rows and report. `stopped` holds the reason if it had no data to process."""

    rows: DataFrame
    report: dict[str, Any]
    stopped: str | None = None


def finish_job(job_name: str, rows: DataFrame, /, **report: Any) -> JobResult:
    """Log a job's report and return its result."""
    log.info("%s finished: %s", job_name, report)
    return JobResult(rows, report)


def stopped(job_name: str, reason: str, rows: DataFrame, /, **report: Any) -> JobResult:
    """Log why a job exited without writing output and return an empty result."""
    log.warning("%s stopped: %s", job_name, reason)
    return JobResult(rows.limit(0), report, reason)
