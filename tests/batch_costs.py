"""Counts the rows that small micro-batches read, and prints them as JSON.

It runs as a program, because the counts come from the event log of a session of its own.
"""

import json
import sys
import time
from pathlib import Path


def rows_read_by_tasks(event_log: Path):
    """When each task began, and how many rows it took from files and shuffles."""
    for event in map(json.loads, event_log.read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            rows = (
                metrics["Input Metrics"]["Records Read"]
                + metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
            yield event["Task Info"]["Launch Time"] / 1000, rows
