"""Structured Streaming versions of the operators: restartable jobs and incrementally maintained tables and joins."""

from changefold.streaming.jobs import StreamJob
from changefold.streaming.pace import DRAIN, IN_STEPS, Pace

__all__ = ["DRAIN", "IN_STEPS", "Pace", "StreamJob"]
