"""Trigger and rate-limit settings for streaming jobs. None of them changes a job's result for a complete backlog."""

from __future__ import annotations

from dataclasses import dataclass, replace

_DEFAULT_LAG_SECONDS = 60.0


@dataclass(frozen=True)
class Pace:
    """Trigger and rate-limit settings for a streaming job.

    ``every`` is the trigger interval, such as ``"30 seconds"``. If set, the job runs until stopped; otherwise it
    processes the available data and returns. ``max_files`` limits the files per topic in one micro-batch.

    Two more settings apply to jobs that preserve arrival order. A record is buffered for up to ``max_lag`` seconds
    waiting for lagging topics, which are then treated as idle. The default is 60 for a long-running job and 0
    otherwise, so set it for all but the last of a series of scheduled runs. Each run also splits its backlog into
    at least ``min_batches`` ranges of ``seq``, so that less work is repeated after a failure.
    """

    every: str | None = None
    max_files: int | None = None
    max_lag: float | None = None
    min_batches: int = 1

    def __post_init__(self) -> None:
        if self.min_batches < 1:
            raise ValueError("min_batches must be at least 1")

    @property
    def patience(self) -> float:
        """The maximum time, in seconds, that a record waits for lagging topics."""
        if self.max_lag is not None:
            return self.max_lag
        return _DEFAULT_LAG_SECONDS if self.every else 0.0

    def draining(self) -> Pace:
        """Return a copy with the same batch limits, for a run that processes all available data and stops."""
        return replace(self, every=None, max_lag=None)

    @property
    def source_options(self) -> dict[str, str]:
        """File source options. Overrides ``maxFileAge``, whose default skips files a week older than the newest."""
        rate_limit = (
            {}
            if self.max_files is None
            else {"maxFilesPerTrigger": str(self.max_files)}
        )
        return {"maxFileAge": "36500d", **rate_limit}


DRAIN = Pace()
IN_STEPS = Pace(min_batches=3)
