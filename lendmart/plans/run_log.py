"""Run log that records the stage events and final outcome of each run."""

import fnmatch
from datetime import UTC, datetime

from lendmart.sources import files
from lendmart.sources.warehouse import Warehouse

RUN_LOG = "run_log"

# Stage outcomes. REUSED means the output of an earlier run is still valid.
SUCCEEDED = "succeeded"
FAILED = "failed"
REUSED = "kept"

# The stage name used for run-level events, and their outcomes in addition to FAILED.
RUN_STAGE = "run"
STARTED = "started"
COMPLETED = "completed"


def read_last_run(warehouse: Warehouse) -> list[files.Record]:
    """Return the latest run's events in order, or an empty list if the warehouse has no runs."""
    return files.read_records(
        warehouse.spark, _log_path(warehouse, _last_run_number(warehouse))
    )


class RunLog:
    """Event log for one run, written to a new, numbered JSON Lines file in the warehouse."""

    def __init__(self, warehouse: Warehouse, run_time: datetime):
        self._warehouse = warehouse
        self._run_time = run_time.isoformat(" ")
        self._number = _last_run_number(warehouse) + 1
        self._before = read_last_run(warehouse)
        self._events: list[files.Record] = []

    def finished_before(self) -> set[str]:
        """Return the stages that the previous run completed or reused for this run time."""
        return {
            event["stage"]
            for event in self._before
            if event["run_time"] == self._run_time
            and event["outcome"] in (SUCCEEDED, REUSED)
        }

    def keep(self, stage: str) -> None:
        """Mark a stage as reused and carry over its metrics from the previous run."""
        *_, last_event = (event for event in self._before if event["stage"] == stage)
        self.record(stage, REUSED, figures=last_event["figures"])

    def record(self, stage: str, outcome: str, **details: object) -> None:
        """Append an event and write the log immediately so that it survives a crash."""
        self._events.append(
            {
                "run": self._number,
                "run_time": self._run_time,
                "recorded_at": datetime.now(UTC).isoformat(),
                "stage": stage,
                "outcome": outcome,
                **details,
            }
        )
        path = _log_path(self._warehouse, self._number)
        files.write_records(self._warehouse.spark, path, self._events)


def _last_run_number(warehouse: Warehouse) -> int:
    file_names = files.list_names(warehouse.spark, warehouse.path(RUN_LOG))
    log_files = fnmatch.filter(file_names, "[0-9]*.json")
    return int(log_files[-1].removesuffix(".json")) if log_files else 0


def _log_path(warehouse: Warehouse, run_number: int) -> str:
    return warehouse.path(f"{RUN_LOG}/{run_number:08d}.json")
