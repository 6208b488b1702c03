"""Incremental pipeline update: process newly landed files through bronze, silver and gold."""

from collections import Counter
from collections.abc import Callable, Sequence

from skyledger.operators.flow_log import DROPPING_EXPECTATION
from skyledger.plans.lake import Lake
from skyledger.sources import storage
from skyledger.sources.update_log import UpdateLog
from skyledger.streaming.bronze import EXPECTATIONS
from skyledger.streaming.silver import CLEAN, REJECTED

BRONZE_FLOW = "lake.bronze.flights"

Step = Callable[[Lake, UpdateLog], None]


def update_bronze(lake: Lake, log: UpdateLog) -> None:
    """Load new and replaced files. Rows written by an interrupted load are also logged."""

    def log_metrics(counts: Counter, idempotency_key: str) -> None:
        expectation_results = {
            name: (counts[name], counts["lines"] - counts[name])
            for name in EXPECTATIONS
        }
        log.flush(lake.flow_events_path)
        log.wrote(BRONZE_FLOW, counts[DROPPING_EXPECTATION], expectation_results)
        if counts["unreadable"]:
            log.failed_in_part(
                BRONZE_FLOW, f"could not read {counts['unreadable']} file(s)"
            )
        log.flush(lake.flow_events_path, idempotency_key)

    with log.flow(BRONZE_FLOW):
        lake.bronze.load(lake.landing, report=log_metrics)


def update_silver(lake: Lake, log: UpdateLog) -> None:
    """Validate and split new bronze rows. Rows written by an interrupted run are also logged."""
    flows = {table: f"lake.silver.{table}" for table in (CLEAN, REJECTED)}

    def log_metrics(counts: Counter, idempotency_key: str) -> None:
        log.flush(lake.flow_events_path)
        for table, flow in flows.items():
            log.wrote(flow, counts[table])
        log.flush(lake.flow_events_path, idempotency_key)

    with log.flow(flows[CLEAN]), log.flow(flows[REJECTED]):
        lake.silver.catch_up(lake.bronze.stream(), log_metrics)


def update_gold(lake: Lake, log: UpdateLog) -> None:
    """Refresh the months that have new silver rows since the last successful gold refresh.

    The checkpoint advances only after every table succeeds, so after an interruption the next
    update reprocesses the same months. Rebuilding silver triggers a full refresh of gold.
    """
    checkpoint_path = f"{lake.root}/gold/_caught_up.json"
    checkpoint = storage.read_job_state(checkpoint_path)
    generation = lake.silver.generation
    can_resume = checkpoint.get("generation") == generation
    last_batch = checkpoint["batch"] if can_resume else -1
    changed_months = lake.silver.months_changed(after_batch=last_batch)
    lake.gold.refresh(
        lake.silver.clean(), list(changed_months) if can_resume else None, log
    )
    last_batch = max(changed_months.values(), default=last_batch)
    storage.write_note(checkpoint_path, {"generation": generation, "batch": last_batch})


def run_update(
    lake: Lake, steps: Sequence[Step] = (update_bronze, update_silver, update_gold)
) -> str:
    """Run the steps in order, logging flow events even on failure, and return the update ID."""
    log = UpdateLog()
    for step in steps:
        try:
            step(lake, log)
        finally:
            log.flush(lake.flow_events_path)
    return log.update_id
