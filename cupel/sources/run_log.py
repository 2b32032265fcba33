"""A log of each job run's step results, for monitoring and notifications."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from cupel.schemas import INT, LONG, TEXT, TIME, schema_of
from cupel.sources.files import FileSystemClient
from cupel.sources.frames import create_empty_df
from cupel.sources.quarantine import RejectedRowsError
from cupel.sources.scratch import temporary_results
from cupel.sources.tables import Written

RUN_LOG_SCHEMA = schema_of(
    run_id=TEXT,
    job=TEXT,
    attempt_no=INT,
    step_no=INT,
    step=TEXT,
    status=TEXT,
    rows=LONG,
    rejected=LONG,
    error=TEXT,
    finished_at=TIME,
)
GATE_STEP = "gate"

_logger = logging.getLogger(__name__)


class JobRun:
    """A single job run, with steps numbered sequentially from `step_no`.

    Each log entry is a small JSON file written without a Spark job, so failures can be recorded
    even when the executors are down.
    """

    def __init__(
        self, spark: SparkSession, log_dir: str, job: str, attempt_no: int, step_no: int
    ):
        self.run_id = uuid.uuid4().hex
        self.has_failed = False
        self._spark = spark
        self._job = job
        self._attempt_no = attempt_no
        self._step_numbers = count(step_no)
        self._folder = log_dir
        self._files = FileSystemClient(spark, log_dir)

    def step(self, name: str, action: Callable[..., Written], *args: object) -> Written:
        """Run `action` and log its outcome. Exceptions are logged and re-raised."""
        with self._recording_failure(name):
            result = action(*args)
        self.record(name, "succeeded", result)
        return result

    def gate(self, check_pending: Callable[..., bool | int], *args: object) -> bool:
        """Log and return whether `check_pending` finds work. If it returns a row count, log that too."""
        with self._recording_failure(GATE_STEP):
            pending = check_pending(*args)
        result = Written() if isinstance(pending, bool) else Written(pending)
        self.record(GATE_STEP, "open" if pending else "closed", result)
        return bool(pending)

    def record(
        self,
        step: str,
        status: str,
        result: Written = Written(),
        error: str | None = None,
    ) -> None:
        entry = {
            "run_id": self.run_id,
            "job": self._job,
            "attempt_no": self._attempt_no,
            "step_no": next(self._step_numbers),
            "step": step,
            "status": status,
            "rows": result.rows,
            "rejected": result.set_aside,
            "error": error,
            "finished_at": datetime.now(timezone.utc).replace(tzinfo=None).isoformat(),
        }
        _logger.info(
            "%(job)s, %(step)s: %(status)s; wrote %(rows)d, rejected %(rejected)d",
            entry,
        )
        self._files.create(
            f"{self._folder}/{uuid.uuid4().hex}.json", json.dumps(entry) + "\n"
        )

    @contextmanager
    def _recording_failure(self, step: str) -> Iterator[None]:
        try:
            with temporary_results(self._spark):
                yield
        except Exception as error:
            rejected_count = error.count if isinstance(error, RejectedRowsError) else 0
            self.record(
                step,
                "failed",
                Written(0, rejected_count),
                f"{type(error).__name__}: {error}",
            )
            self.has_failed = True
            raise


def read_run_log(spark: SparkSession, log_dir: str) -> DataFrame:
    if not FileSystemClient(spark, log_dir).exists(log_dir):
        return create_empty_df(spark, RUN_LOG_SCHEMA)
    return (
        spark.read.schema(RUN_LOG_SCHEMA).option("mode", "DROPMALFORMED").json(log_dir)
    )
