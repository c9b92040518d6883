"""Status of the latest daily refresh, formatted for scheduler emails and alerts."""

from dataclasses import dataclass

from lendmart.errors import MissingTableError
from lendmart.plans.daily import STAGES
from lendmart.plans.run_log import REUSED, SUCCEEDED, RUN_STAGE, read_last_run
from lendmart.sources.files import Record
from lendmart.sources.warehouse import Warehouse

_UNFINISHED: Record = {"outcome": "unfinished"}


@dataclass(frozen=True)
class RefreshStatus:
    """A human-readable status message (``notice``) and a health flag.

    ``is_sound`` is true if every stage succeeded or was reused and no table failed validation.
    """

    notice: str
    is_sound: bool


def get_refresh_status(mart: Warehouse) -> RefreshStatus:
    """Return the status of the mart's latest run, using only the run log."""
    events = read_last_run(mart)
    if not events:
        raise MissingTableError(f"No refresh is recorded in {mart.root}")
    latest_events = {event["stage"]: event for event in events}
    stage_events = {stage: latest_events.get(stage, _UNFINISHED) for stage in STAGES}
    metrics = stage_events["reports"].get("figures", {})
    validations = metrics.get("validation", [])
    summary = metrics.get("summary", {})

    run_outcome = latest_events.get(RUN_STAGE, _UNFINISHED)["outcome"]
    lines = [
        f"Refresh {events[0]['run']} for {events[0]['run_time']}: {run_outcome}",
        *(
            f"  stage {stage}: {_outcome(event)}"
            for stage, event in stage_events.items()
        ),
        *(
            f"  table {result['table_name']}: {_format_verdict(result)}"
            for result in validations
        ),
        *(f"  {name}: {value}" for name, value in summary.items()),
    ]
    all_completed = all(
        event["outcome"] in (SUCCEEDED, REUSED) for event in stage_events.values()
    )
    return RefreshStatus(
        "\n".join(lines),
        all_completed and all(result["passed"] for result in validations),
    )


def _outcome(event: Record) -> str:
    # Show only the first line. The run log has the full reason, which may include a stack trace.
    reason, _, _ = event.get("reason", "").partition("\n")
    return f"{event['outcome']} ({reason})" if reason else event["outcome"]


def _format_verdict(result: Record) -> str:
    return (
        f"{result['row_count']} rows, {'passed' if result['passed'] else 'not passed'}"
    )
