"""Utilities for merging and removing half-open text spans, [`start`, `end`)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    lit,
    octet_length,
    substring,
    zip_with,
)

from skyledger.llm.arrays import to_list_array
from skyledger.llm.frames import let

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the row index of each element of a list column, treating null lists as empty."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes)


@dataclass(frozen=True)
class Spans:
    """Spans over a batch of texts, stored as row indices and row-relative start and end offsets."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Spans":
        starts, ends = (
            field.to_numpy().astype(np.int64) for field in lists.flatten().flatten()
        )
        return cls(list_parent_indices(lists), starts, ends)

    def to_lists(self, row_count: int) -> pa.Array:
        """Convert to a column of type `SPANS_SCHEMA`. The spans must be sorted by row."""
        bounds = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        return to_list_array(self.rows, bounds, row_count)

    def plus(self, other: "Spans") -> "Spans":
        return Spans(
            np.append(self.rows, other.rows),
            np.append(self.starts, other.starts),
            np.append(self.ends, other.ends),
        )

    def merged(self) -> "Spans":
        """Merge overlapping or adjacent spans and return them sorted by row and start."""
        stride = self.ends.max(initial=0) + 1
        starts = np.sort(self.rows * stride + self.starts)
        ends = np.sort(self.rows * stride + self.ends)
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = starts[1:] > ends[:-1]
        rows, starts = np.divmod(starts[is_gap[:-1]], stride)
        return Spans(rows, starts, ends[is_gap[1:]] % stride)


def total_length(spans: Column | str) -> Column:
    """Return the total length covered by `spans`, which must already be merged."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Remove byte `spans`, which must already be merged, from the binary column `text`."""
    starts = array_prepend(spans.end, lit(0).cast("long"))
    ends = array_append(spans.start, octet_length(text).cast("long"))

    def slice_remaining(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return array_join(let(text, slice_remaining), "").cast("binary")
