"""Forwards published messages to a Kafka cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cupel.plans.publish import get_published_messages
from cupel.sources.lake import Lake
from cupel.sources.tables import Written
from cupel.sources.topic import write_kafka
from cupel.streaming.runner import run_stream


def forward_messages(lake: Lake, servers: str) -> Written:
    """Send the published messages to Kafka with at-least-once delivery."""

    def send_batch(batch: DataFrame, _label: str) -> Written:
        write_kafka(batch, servers)
        return Written(batch.count())

    messages = get_published_messages(lake.topic.stream())
    return lake.start_run("forward").step(
        "forward", run_stream, lake, "forward", messages, send_batch
    )
