"""Write-ahead journal for partition overwrites."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidepeg.scratch import list_directory, resolve_hadoop_path, path_exists

_COMPLETE, _REPLAYED = "_complete", "_replayed"


@dataclass(frozen=True)
class Journal:
    """A directory of journal entries. A successful run deletes its own entry; replayed entries are only marked."""

    spark: SparkSession
    path: str
    schema: str

    @contextmanager
    def holding(self, df: DataFrame) -> Iterator[DataFrame]:
        """Journal the rows and yield the persisted copy. If the block fails, the entry is retained for ``replay``."""
        entry_path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(entry_path)
        self._mark(entry_path, _COMPLETE)
        yield self._read(entry_path)
        for cleanup_path in (f"{entry_path}/{_COMPLETE}", entry_path):
            file_system, hadoop_path = resolve_hadoop_path(self.spark, cleanup_path)
            file_system.delete(hadoop_path, True)

    def replay(self, apply_entry: Callable[[DataFrame], object]) -> None:
        """Apply any entry left by an interrupted run. Call this before every change so that at most one is pending."""
        for name in (
            list_directory(self.spark, self.path)
            if path_exists(self.spark, self.path)
            else ()
        ):
            entry_path = f"{self.path}/{name}"
            file_names = list_directory(self.spark, entry_path)
            if _COMPLETE in file_names and _REPLAYED not in file_names:
                apply_entry(self._read(entry_path))
                self._mark(entry_path, _REPLAYED)

    def _read(self, entry_path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(entry_path)

    def _mark(self, entry_path: str, marker: str) -> None:
        file_system, marker_path = resolve_hadoop_path(
            self.spark, f"{entry_path}/{marker}"
        )
        file_system.createNewFile(marker_path)
