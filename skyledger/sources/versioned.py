"""A Parquet table with atomic commits: write to a new directory, then swap the manifest."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources import storage

_WRITE_DIR_PREFIX = "write="


class VersionedTable:
    """A table under `root` whose manifest maps each partition to its write directory.

    Data files are immutable, so a failed write leaves the table unchanged, readers keep a
    consistent snapshot, and new rows can be derived from the partitions they replace.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = storage.qualify_path(spark, root)
        self._pointer = f"{self._root}/_current.json"

    def exists(self) -> bool:
        return storage.exists(self._pointer)

    @property
    def label(self) -> str | None:
        """The label of the latest write."""
        return storage.read_job_state(self._pointer).get("label")

    def read(self) -> DataFrame:
        """Read the current snapshot. Raises if nothing has been published."""
        manifest = storage.read_job_state(self._pointer)
        if not manifest:
            raise FileNotFoundError(f"no table is stored in {self._root}")
        schema = StructType.fromJson(manifest["schema"])
        # An empty table has no partitions, so read its latest (empty) write directory instead.
        partition_dirs = self._folders(
            manifest["partitions"] or {"": manifest["write"]}
        )
        reader = self.spark.read.schema(schema).option("basePath", self._root)
        return reader.parquet(*map(storage.literally, partition_dirs)).select(
            *schema.names
        )

    def publish(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        keep_others: bool = False,
        label: str | None = None,
    ) -> None:
        """Replace the table with `df`, or only the partitions in `df` if `keep_others` is set."""
        write_dir = f"{_WRITE_DIR_PREFIX}w{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self._root}/{write_dir}")
        existing_partitions = (
            storage.read_job_state(self._pointer).get("partitions", {})
            if keep_others
            else {}
        )
        manifest = {
            "schema": df.schema.jsonValue(),
            "label": label,
            "write": write_dir,
            "partitions": existing_partitions | self._partitions_of(write_dir),
        }
        storage.write_note(self._pointer, manifest)

    def obsolete_folders(self) -> list[str]:
        """List partition directories of superseded or failed writes, safe to delete once unused."""
        current_dirs = self._folders(
            storage.read_job_state(self._pointer).get("partitions", {})
        )
        write_dirs = [
            name
            for name in storage.list_folder(self._root)
            if name.startswith(_WRITE_DIR_PREFIX)
        ]
        all_dirs = (
            path
            for write_dir in write_dirs
            for path in self._folders(self._partitions_of(write_dir))
        )
        return sorted(set(all_dirs) - set(current_dirs))

    def _folders(self, partitions: dict[str, str]) -> list[str]:
        return [
            f"{self._root}/{write_dir}{partition}"
            for partition, write_dir in partitions.items()
        ]

    def _partitions_of(self, write_dir: str, subpath: str = "") -> dict[str, str]:
        """Map each partition path with data, such as /year=2025/month=1, to its `write_dir`."""
        partitions = {}
        for name, entry in storage.list_folder(
            f"{self._root}/{write_dir}{subpath}"
        ).items():
            if name.endswith(".parquet") and entry.is_file:
                return {subpath: write_dir}
            if "=" in name:
                partitions |= self._partitions_of(write_dir, f"{subpath}/{name}")
        return partitions
