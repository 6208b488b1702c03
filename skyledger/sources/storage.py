"""File operations on shared storage that Spark's readers and writers do not provide.

These functions take locations from `qualify_path`. Those that need no session also run on executors.
"""

import io
import json
import posixpath
import re
import uuid
from collections.abc import Iterable
from contextlib import suppress

from pyarrow import fs
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with the scheme and authority that Spark would resolve it to."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def literally(location: str) -> str:
    """Escape glob characters in `location` so Spark's readers do not treat them as wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match a glob pattern, escaped for Spark's readers."""
    filesystem, glob_path = _get_hadoop_fs_and_path(
        spark, f"{literally(folder)}/{pattern}"
    )
    return [
        literally(status.getPath().toString())
        for status in filesystem.globStatus(glob_path) or ()
    ]


def rename_folder(spark: SparkSession, folder: str, new_location: str) -> None:
    """Rename a directory. `new_location` must not exist yet."""
    filesystem, source_path = _get_hadoop_fs_and_path(spark, folder)
    if not filesystem.rename(
        source_path, _get_hadoop_fs_and_path(spark, new_location)[1]
    ):
        raise OSError(f"could not rename {folder} to {new_location}")


def _get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem for a qualified location and the path within it."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return filesystem, posixpath.join(base_path, path)


def exists(location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    return get_file_info(location).type != fs.FileType.NotFound


def get_file_info(location: str) -> fs.FileInfo:
    """Return the type, size and modification time of the entry at `location`."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path)


def make_folder(location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = resolve_filesystem(location)
    filesystem.create_dir(path)


def write_file(location: str, content: Iterable[bytes]) -> None:
    """Write a file atomically by writing to a hidden temporary file and renaming it.

    Readers never see a partial file, and writes from retried or speculative tasks are idempotent.
    If writing or iterating over `content` fails, the temporary file is deleted.
    """
    filesystem, path = resolve_filesystem(location)
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None
        ) as output_stream:
            for chunk in content:
                output_stream.write(chunk)
        filesystem.move(temp_path, path)
    except Exception:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def open_file(location: str) -> io.BufferedReader:
    """Open a file for binary reading, without decompressing it based on its extension."""
    filesystem, path = resolve_filesystem(location)
    return io.BufferedReader(filesystem.open_input_file(path))


def read_text(location: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = resolve_filesystem(location)
    with filesystem.open_input_stream(path, compression=None) as input_stream:
        return input_stream.read().decode()


def write_text(location: str, text: str) -> None:
    """Atomically write `text` to a UTF-8 file."""
    write_file(location, [text.encode()])


def read_job_state(location: str) -> dict:
    """Read a job's JSON state file, or return an empty dict if it does not exist yet."""
    return json.loads(read_text(location)) if exists(location) else {}


def write_note(location: str, state: dict) -> None:
    """Atomically write a job's JSON state file."""
    write_text(location, json.dumps(state))


def list_folder(location: str, recursive: bool = False) -> dict[str, fs.FileInfo]:
    """Return a directory's entries keyed by relative path, or an empty dict if it is missing."""
    filesystem, path = resolve_filesystem(location)
    path = path.rstrip("/")
    selector = fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    return {
        entry.path[len(path) + 1 :]: entry
        for entry in filesystem.get_file_info(selector)
    }
