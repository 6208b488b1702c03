"""Writer for the flow event log, in the format that `operators.flow_log` reads."""

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from io import BytesIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.functions.severity import ERROR, INFO
from skyledger.operators.flow_log import PLANNING, PROGRESS, TECHNIQUE_MARKER
from skyledger.schemas import FLOW_EVENTS
from skyledger.sources import storage


class UpdateLog:
    """Buffers the events of one update, a few per flow, until `flush` appends them to a table."""

    def __init__(self):
        self.update_id = str(uuid.uuid4())
        self._events = []
        self._last_event_id = 0
        self._lock = threading.Lock()

    @contextmanager
    def flow(self, name: str) -> Iterator[None]:
        """Log the start of a flow, followed by its completion or failure."""
        self._progress(name, INFO, "has started", status="STARTING")
        try:
            yield
        except Exception as error:
            self._progress(name, ERROR, f"has failed: {error}", status="FAILED")
            raise
        self._progress(name, INFO, "has completed", status="COMPLETED")

    def planned(self, name: str, technique: str) -> None:
        """Log the technique a flow will use to refresh its table."""
        self._add(name, PLANNING, INFO, f"will be {TECHNIQUE_MARKER}{technique}.", {})

    def wrote(
        self, name: str, row_count: int, expectations: dict[str, tuple] | None = None
    ) -> None:
        """Log a flow's output row count and the (passed, failed) counts per expectation."""
        details = {"status": "RUNNING", "metrics": {"num_output_rows": row_count}}
        if expectations:
            results = [
                {
                    "name": expectation,
                    "dataset": name,
                    "passed_records": passed,
                    "failed_records": failed,
                }
                for expectation, (passed, failed) in expectations.items()
            ]
            details["data_quality"] = {"expectations": results}
        self._progress(name, "METRICS", f"wrote {row_count} rows", **details)

    def failed_in_part(self, name: str, message: str) -> None:
        """Log a non-fatal error for a flow that keeps running."""
        self._progress(name, ERROR, message, status="RUNNING")

    def flush(self, path: str, idempotency_key: str | None = None) -> None:
        """Append the buffered events to the log table at `path` as a single file.

        Events previously flushed with the same `idempotency_key` are overwritten.
        """
        with self._lock:
            events, self._events = self._events, []
        if events:
            buffer = BytesIO()
            file_stem = idempotency_key or uuid.uuid4().hex
            pq.write_table(
                pa.Table.from_pylist(events, to_arrow_schema(FLOW_EVENTS)), buffer
            )
            storage.write_file(f"{path}/{file_stem}.parquet", [buffer.getvalue()])

    def _progress(self, name: str, level: str, message: str, **details) -> None:
        self._add(name, PROGRESS, level, message, details)

    def _add(
        self, name: str, event_type: str, level: str, message: str, details: dict
    ) -> None:
        with self._lock:
            now = datetime.now(UTC)
            # Timestamp-based IDs increase across updates without having to read the stored log.
            self._last_event_id = max(
                self._last_event_id + 1, int(now.timestamp() * 1e6)
            )
            self._events.append(
                {
                    "event_id": self._last_event_id,
                    "event_time": now,
                    "origin": {"update_id": self.update_id, "flow_name": name},
                    "event_type": event_type,
                    "level": level,
                    "message": f"Flow '{name}' {message}",
                    "details": json.dumps({event_type: details}),
                }
            )
