"""Validate staged downloads from the publisher and extract the valid archives.

An unpublished month shows up as a 404, a server error, a placeholder page or a corrupt archive.
These conditions are expected and transient, so they are classified separately from failures.
"""

import zipfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from itertools import chain, islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, pandas_udf, struct, when

from skyledger.functions.months import month_key
from skyledger.schemas import LONG, TEXT, build_schema
from skyledger.session import with_cloned_session, capped_size_settings
from skyledger.sources.landing import month_file_path

LANDED = "landed"
NOT_PUBLISHED = "not_published"
FAILED = "failed"

# Minimum size of a valid monthly file, compressed or uncompressed.
MIN_BYTES = 500_000

_CHUNK_BYTES = 1 << 20
_ARCHIVE_SCHEMA = build_schema(
    status=TEXT, reason=TEXT, member=TEXT, csv_bytes=LONG, csv_lines=LONG
)

# Cap the Arrow batch size because a Python worker holds several copies of each batch. This is a
# soft limit: a full batch accepts no more archives, but an oversized archive is never split.
_ARCHIVE_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20}

# Writes byte chunks to a path in the landing folder. Raises OSError on failure.
LandingWriter = Callable[[str, Iterable[bytes]], None]


class _CorruptArchiveError(Exception):
    """Wraps extraction errors, since corrupt data can raise almost anything depending on the codec."""


def _extract_csv_chunks(payload: bytes, metadata: dict) -> Iterator[bytes]:
    """Yield chunks of the archive's first CSV member, recording its name and size in `metadata`."""
    try:
        archive = zipfile.ZipFile(BytesIO(payload))
        member = next(
            (m for m in archive.infolist() if m.filename.lower().endswith(".csv")), None
        )
        if member is None:
            return
        metadata.update(member=member.filename, csv_bytes=0, csv_lines=0)
        with archive.open(member) as csv_file:
            while chunk := csv_file.read(_CHUNK_BYTES):
                metadata["csv_bytes"] += len(chunk)
                metadata["csv_lines"] += chunk.count(b"\n")
                yield chunk
    except Exception as error:
        raise _CorruptArchiveError from error


def _validate_and_land_archive(
    payload: bytes, path: str, writer: LandingWriter | None, min_bytes: int
) -> dict:
    """Validate an archive's first CSV member and optionally write it, in one decompression pass.

    Writing starts once the member has reached `min_bytes`. Corruption found later aborts the write.
    """
    metadata = {}
    outcome = {"status": LANDED, "reason": "ok"}
    chunks = _extract_csv_chunks(payload, metadata)
    try:
        initial_chunks = list(islice(chunks, min_bytes // _CHUNK_BYTES + 1))
        if not metadata:
            return {"status": FAILED, "reason": "no_csv"}
        if metadata["csv_bytes"] < min_bytes:
            outcome = {"status": NOT_PUBLISHED, "reason": "csv_too_small"}
        elif writer:
            try:
                writer(path, chain(initial_chunks, chunks))
            except OSError:
                outcome = {"status": FAILED, "reason": "write_error"}
        deque(chunks, maxlen=0)
    except _CorruptArchiveError:
        return {"status": NOT_PUBLISHED, "reason": "corrupt_zip"}
    return outcome | metadata


def _outcome(status: str, reason: str) -> Column:
    return struct(lit(status).alias("status"), lit(reason).alias("reason"))


def _precheck_outcome(min_bytes: int) -> Column:
    """Return the outcome of a download that fails the prechecks, or null if it passes."""
    error_kind = col("error_kind")
    http_status = col("http_status")
    too_small = coalesce(length("payload"), lit(-1)) < min_bytes
    return (
        when(error_kind == "unreachable", _outcome(NOT_PUBLISHED, "unreachable"))
        .when(error_kind.isNotNull(), _outcome(FAILED, "error"))
        .when(
            (http_status == 404) | http_status.between(500, 599),
            _outcome(NOT_PUBLISHED, "http"),
        )
        .when(
            http_status.isNull() | ~http_status.between(200, 299),
            _outcome(FAILED, "http"),
        )
        .when(too_small, _outcome(NOT_PUBLISHED, "zip_too_small"))
    )


def validate_downloads(
    downloads_df: DataFrame,
    writer: LandingWriter | None = None,
    min_bytes: int = MIN_BYTES,
) -> DataFrame:
    """Return the status, reason and CSV member metadata for each download.

    Only archives that pass the prechecks are sent to Python workers, in small batches, and are
    extracted in chunks. If `writer` is given, evaluating the result also writes each valid CSV to
    the landing folder. A write error marks that download as failed without affecting the others.
    """

    def process_archives(payloads: pd.Series, paths: pd.Series) -> pd.DataFrame:
        results = [
            (
                {}
                if payload is None
                else _validate_and_land_archive(payload, path, writer, min_bytes)
            )
            for payload, path in zip(payloads, paths, strict=True)
        ]
        return pd.DataFrame(
            {
                name: [result.get(name) for result in results]
                for name in _ARCHIVE_SCHEMA.names
            },
            dtype=object,
        )

    archive_udf = pandas_udf(process_archives, _ARCHIVE_SCHEMA).asNondeterministic()
    payload_to_open = when(col("unopened").isNull(), col("payload"))
    outcomes_df = (
        downloads_df.withColumn("unopened", _precheck_outcome(min_bytes))
        .withColumn("archive", archive_udf(payload_to_open, month_file_path()))
        .select(
            "download_id",
            "feed",
            month_key(),
            coalesce("unopened.status", "archive.status").alias("status"),
            coalesce("unopened.reason", "archive.reason").alias("reason"),
            "archive.member",
            "archive.csv_bytes",
            "archive.csv_lines",
            when(col("archive.status") == LANDED, month_file_path()).alias("path"),
        )
    )
    return with_cloned_session(
        outcomes_df,
        capped_size_settings(downloads_df.sparkSession, _ARCHIVE_BATCH_SETTINGS),
    )
