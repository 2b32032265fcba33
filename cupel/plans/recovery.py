"""Strict daily run that fails on invalid data and resumes from the failed step on retry.

A failed load quarantines its invalid rows and appends nothing, so the failure is surfaced before
any customer is excluded. Each attempt reads its resume point from the run log.
"""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from cupel.plans.bronze import count_pending, load_bronze
from cupel.plans.export import export_and_read_back
from cupel.plans.gold import load_gold
from cupel.plans.silver import load_silver
from cupel.sources.lake import LAYER_TABLES, Lake, create_scratch_lake
from cupel.sources.quarantine import RejectedRowsError
from cupel.sources.run_log import GATE_STEP
from cupel.sources.tables import Written

_JOB_NAME = "strict"
_STEP_ACTIONS = {
    "bronze": partial(load_bronze, strict=True),
    "silver": partial(load_silver, strict=True),
    "gold": load_gold,
    "export": export_and_read_back,
}
_STEPS = (GATE_STEP, *_STEP_ACTIONS)


def attempt_strict_run(lake: Lake) -> dict[str, Written]:
    """Attempt a daily run, failing on invalid rows. The next attempt resumes from the failed step."""
    attempt_no, step_no = _get_resume_point(lake)
    run = lake.start_run(_JOB_NAME, attempt_no, step_no)
    remaining_steps = iter(_STEPS[step_no - 1 :])
    results = {}
    try:
        for step in remaining_steps:
            if step != GATE_STEP:
                results[step] = run.step(step, _STEP_ACTIONS[step], lake)
            elif not run.gate(_count_pending_rows, lake):
                break
    finally:
        for step in remaining_steps:
            run.record(step, "skipped")
    return results


def recover_strict_run(lake: Lake) -> None:
    """Retry the strict run until it no longer fails on invalid rows. Other errors propagate."""
    while True:
        with suppress(RejectedRowsError):
            attempt_strict_run(lake)
            return


def report_attempts(lake: Lake) -> DataFrame:
    """Return every step of every strict run attempt from the run log."""
    status = col("status")
    return (
        lake.run_log()
        .where(col("job") == _JOB_NAME)
        .select(
            "attempt_no",
            "step_no",
            col("step").alias("step_name"),
            when(status == "open", "succeeded").otherwise(status).alias("step_status"),
            col("rows").alias("row_count"),
            col("rejected").alias("bad_rows"),
            col("error").alias("error_text"),
        )
    )


def _count_pending_rows(lake: Lake) -> int:
    return count_pending(lake.stage.read(), lake.bronze.read()).first().pending_rows


def _get_resume_point(lake: Lake) -> tuple[int, int]:
    """Return the next attempt number and the step number to start from."""
    executed_steps_df = lake.run_log().where(
        (col("job") == _JOB_NAME) & (col("status") != "skipped")
    )
    last_step = executed_steps_df.orderBy(desc("finished_at")).first()
    if last_step and last_step.status == "failed":
        return last_step.attempt_no + 1, last_step.step_no
    if last_step and last_step.status != "closed" and last_step.step_no < len(_STEPS):
        return last_step.attempt_no + 1, last_step.step_no + 1
    return 1, 1


def failed_run_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry a strict daily run to completion and return the steps of every attempt."""
    lake = create_scratch_lake(spark, data_dir, "stage_records", *LAYER_TABLES)
    recover_strict_run(lake)
    return report_attempts(lake)
