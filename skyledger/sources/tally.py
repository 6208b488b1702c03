"""Persistent tracking of the batches a stream has started and committed since its last report."""

import uuid
from collections import Counter
from collections.abc import Callable

from skyledger.sources import storage

# Receives the total counts and a report ID. The ID stays the same until a report succeeds, so a
# callback that uses it as an idempotency key overwrites, not duplicates, an interrupted run's output.
ReportCallback = Callable[[Counter, str], None]


class BatchCountStore:
    """Per-batch counts, stored in a JSON state file that survives restarts."""

    def __init__(self, location: str):
        self._location = location

    def has_finished(self, batch_id: str) -> bool:
        return self._batches().get(batch_id) is not None

    def unfinished(self) -> list[str]:
        return [
            batch_id for batch_id, counts in self._batches().items() if counts is None
        ]

    def begin(self, batch_id: str) -> None:
        self._set(batch_id, None)

    def finish(self, batch_id: str, counts: dict) -> None:
        """Commit a batch. A batch committed again after a replay is only counted once."""
        self._set(batch_id, counts)

    def close(self, report: ReportCallback | None = None) -> Counter:
        """Sum and report all batch counts, including interrupted runs, then reset the state."""
        state = storage.read_job_state(self._location)
        totals = Counter()
        for counts in state.get("batches", {}).values():
            totals += Counter(counts)
        if report:
            report(totals, state.get("receipt") or uuid.uuid4().hex)
        storage.write_note(self._location, {})
        return totals

    def _batches(self) -> dict[str, dict | None]:
        return storage.read_job_state(self._location).get("batches", {})

    def _set(self, batch_id: str, counts: dict | None) -> None:
        state = storage.read_job_state(self._location) or {
            "receipt": uuid.uuid4().hex,
            "batches": {},
        }
        state["batches"][batch_id] = counts
        storage.write_note(self._location, state)
