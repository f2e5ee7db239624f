"""Continuous loads with Structured Streaming.

Every stream keeps its progress in a checkpoint folder, so a restarted
query resumes after the last committed micro-batch. Sinks are written in
``foreachBatch`` with idempotent merges: replaying a micro-batch after a
failure writes the same result again, so nothing is lost or doubled.
"""

from starhouse.streaming.loads import (
    start_fact_stream,
    start_latest_record_stream,
    start_port_day_count_stream,
)

__all__ = ["start_fact_stream", "start_latest_record_stream", "start_port_day_count_stream"]
