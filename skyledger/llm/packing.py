"""Pack training examples into sequences under multiple limits using vector bin packing.

Each piece of an example has a demand vector: tokens, one segment and loss tokens. A sequence is
filled greedily: of the pieces that fit, take the one whose demand has the largest dot product with
the remaining capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). Each task
packs its own partition in pools of bounded size, so no shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from skyledger.llm import frames
from skyledger.llm.encoding import ID_TYPE, Encoder

# A sequence id uses this many low bits for a per-partition counter, and the rest for the partition.
_SEQUENCE_BITS = 32
_ENCODE_BATCH_BYTES = 12 << 20

_PIECES_SCHEMA = """doc_id long, start long, length long, loss_tokens long, doc_tokens long,
             sequence_id long, offset long, ids binary"""


@dataclass(frozen=True)
class SequenceCapacity:
    """Upper limits for a single packed sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    prompt_column: str | None = None,
    pool_pieces: int = 2048,
) -> DataFrame:
    """Tokenize each row, split it into pieces that fit, and assign each a sequence and offset.

    An example is its prompt (if `prompt_column` is set), its `text`, then `end_id`. Prompt tokens
    are excluded from the loss. An example is split only if it exceeds a limit on its own. Each
    piece has `doc_id`, `start` and `length` within the example's `doc_tokens`, `ids` (little-endian
    32-bit integers, of which the last `loss_tokens` contribute to the loss), `sequence_id` and
    `offset`.

    A null text or prompt is treated as empty, so every row yields at least `end_id`. Duplicate rows
    and null ids are packed like any other. Ties between pieces are broken by input order.
    """
    if min(astuple(capacity)) < 1:
        raise ValueError("every limit must be at least 1")
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize
    limits = np.array(astuple(capacity))

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = Encoder(tokenizer_definition)
        for batch in frames.iter_text_slices(
            batches, _ENCODE_BATCH_BYTES, max_rows=_ENCODE_BATCH_BYTES
        ):
            encoded = encoder.encode(pa.concat_arrays([batch["prompt"], batch["text"]]))
            columns = (
                batch["doc_id"].to_pylist(),
                encoded[: len(batch)],
                encoded[len(batch) :],
            )
            for doc_id, prompt_ids, text_ids in zip(*columns, strict=True):
                ids = prompt_ids + text_ids + end_bytes
                n_tokens = len(ids) // id_size
                loss_start = len(prompt_ids) // id_size
                for start, stop in _iter_piece_bounds(n_tokens, loss_start, capacity):
                    loss_tokens = max(stop - max(start, loss_start), 0)
                    piece_ids = ids[start * id_size : stop * id_size]
                    yield doc_id, start, stop - start, loss_tokens, n_tokens, piece_ids

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        next_id = first_batch["partition"][0].as_py() << _SEQUENCE_BITS
        for pool in batched(iter_pieces(chain([first_batch], batches)), pool_pieces):
            names = ("doc_id", "start", "length", "loss_tokens", "doc_tokens", "ids")
            columns = dict(zip(names, map(list, zip(*pool, strict=True)), strict=True))
            demands = np.array(
                [columns["length"], [1] * len(pool), columns["loss_tokens"]]
            )
            sequences, offsets = pack_by_dot_product(demands, limits)
            yield columns | {"sequence_id": next_id + sequences, "offset": offsets}
            next_id += int(sequences.max()) + 1

    def as_bytes(column_name: str | None) -> Column:
        text = col(column_name).cast("string") if column_name else lit(None)
        return coalesce(text, lit("")).cast("binary")

    rows = examples.select(
        spark_partition_id().alias("partition"),
        col("doc_id").cast("long"),
        as_bytes(prompt_column).alias("prompt"),
        as_bytes("text").alias("text"),
    )
    return frames.map_batches(rows, pack_partition, _PIECES_SCHEMA)


def _iter_piece_bounds(
    n_tokens: int, loss_start: int, capacity: SequenceCapacity
) -> Iterator[tuple[int, int]]:
    start = 0
    while start < n_tokens:
        stop = min(
            n_tokens,
            start + capacity.tokens,
            max(start, loss_start) + capacity.loss_tokens,
        )
        yield start, stop
        start = stop


def pack_by_dot_product(
    demands: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin and first-dimension offset of each item in `demands[dimension, item]`.

    Every item must fit in an empty bin. Demands and remaining capacity are normalized by `limits`,
    and each dimension is weighted by its total demand, so the most constrained one dominates.
    """
    normalized = demands / limits[:, None]
    weighted = normalized * (normalized.mean(axis=1) / limits)[:, None]
    bins, offsets = np.empty((2, demands.shape[1]), np.int64)
    unassigned = np.ones(demands.shape[1], bool)
    bin_id = 0
    while unassigned.any():
        remaining = limits.copy()
        feasible = unassigned.copy()
        while feasible.any():
            item = np.argmax(remaining @ weighted * feasible)
            bins[item], offsets[item] = bin_id, limits[0] - remaining[0]
            unassigned[item] = feasible[item] = False
            remaining -= demands[:, item]
            feasible &= (demands <= remaining[:, None]).all(axis=0)
        bin_id += 1
    return bins, offsets


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and per-piece `lengths` and `loss_tokens`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "loss_tokens", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.length").alias("lengths"),
            col("parts.loss_tokens").alias("loss_tokens"),
        )
    )
