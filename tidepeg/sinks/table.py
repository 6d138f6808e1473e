"""File-based tables with a declared schema."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidepeg.operators.joins import lookup_join
from tidepeg.scratch import Staged, path_exists
from tidepeg.session import (
    MAX_PARALLELISM_CONFIG,
    ADVISORY_PARTITION_SIZE,
    override_config,
)
from tidepeg.sinks.journal import Journal
from tidepeg.sources.inputs import conform_to_schema

# Maps each write mode to Spark's (save mode, partition overwrite mode).
WRITE_MODES = {
    "append": ("append", "static"),
    "fail": ("errorifexists", "static"),
    "replace": ("overwrite", "static"),
    "replace_partitions": ("overwrite", "dynamic"),
}

_TARGET_FILE_SIZE = "128m"
_PARTITION_SLOTS = 8192


class WriteRefused(RuntimeError):
    """Raised when a write is rejected before any data is modified."""


@dataclass(frozen=True)
class Table:
    """A single-writer table. Spark's commit protocol prevents task retries from duplicating rows."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    read_only: bool = False

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist."""
        struct_type = StructType.fromDDL(self.schema)
        if self.exists():
            return self.spark.read.load(self.path, self.format, struct_type).to(
                struct_type
            )
        return (
            self.spark.range(1)
            .select(*[lit(None).cast(f.dataType).alias(f.name) for f in struct_type])
            .limit(0)
        )

    def write(
        self, df: DataFrame, mode: str = "append", *, clustered: bool = False
    ) -> int:
        """Write a DataFrame using the declared schema and return the number of rows written.

        ``append`` adds rows, ``replace`` overwrites the whole table, ``replace_partitions`` overwrites only the
        partitions present in ``df``, and ``fail`` raises if the table exists.

        Rows are rebalanced by the partition columns, splitting large partitions across tasks. Pass
        ``clustered=True`` to skip this if the input is already distributed that way.
        """
        if mode not in WRITE_MODES:
            raise ValueError(
                f"Unknown write mode {mode!r}; use one of {', '.join(WRITE_MODES)}."
            )
        self._check_writable()
        if mode == "fail" and self.exists():
            raise WriteRefused(f"Table {self.name} already exists.")
        output_df = conform_to_schema(df, self.schema)
        sizing_config = {}
        if self.partition_by and not clustered:
            output_df = output_df.hint("rebalance", *self.partition_by)
            sizing_config = {
                ADVISORY_PARTITION_SIZE: _TARGET_FILE_SIZE,
                **MAX_PARALLELISM_CONFIG,
            }
        observation = Observation()
        save_mode, overwrite_mode = WRITE_MODES[mode]
        writer = output_df.observe(
            observation, count("*").alias("rows")
        ).write.partitionBy(list(self.partition_by))
        with override_config(self.spark, sizing_config):
            writer.save(
                self.path, self.format, save_mode, partitionOverwriteMode=overwrite_mode
            )
        return observation.get["rows"]

    def partitions_of(self, batch_df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions affected by the batch.

        Partitions are pruned by a hash bucket of their values. The bucket count is fixed regardless of how many
        partitions the batch affects. A semi join then removes the few false positives from hash collisions.
        """
        bucket = pmod(
            xxhash64(concat_ws("/", *self.partition_by)), lit(_PARTITION_SLOTS)
        )
        affected_buckets = batch_df.agg(collect_set(bucket)).first()[0]
        partitions_df = batch_df.select(*self.partition_by).distinct()
        return (
            self.read()
            .filter(bucket.isin(affected_buckets))
            .join(partitions_df, list(self.partition_by), "left_semi")
        )

    def merge(
        self, batch_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Upsert a batch, rewriting only the affected partitions, and return their new row count.

        ``merge_fn`` receives the union of existing and new rows and returns the rows to keep. If it is idempotent,
        so is the merge. The batch is read more than once, so stage it first if it is expensive to compute.
        """
        self.recover()
        updates_df = conform_to_schema(batch_df, self.schema)
        if not self.exists():
            return self.write(merge_fn(updates_df), "replace_partitions")
        return self._swap(
            merge_fn(self.partitions_of(updates_df).unionByName(updates_df))
        )

    def replace_rows(self, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Delete existing rows that match ``keys_df`` on all of its columns, and insert ``updates_df``.

        Only partitions with deletes or inserts are rewritten. Both DataFrames are read more than once.
        """
        self.recover()
        updates_df = conform_to_schema(updates_df, self.schema)
        if not self.exists():
            self.write(updates_df, "replace_partitions")
            return
        candidates_df = (
            self.partitions_of(keys_df)
            if set(self.partition_by) <= set(keys_df.columns)
            else self.read()
        )
        stale_df = lookup_join(candidates_df, keys_df, keys_df.columns, "left_semi")
        with Staged(
            stale_df.unionByName(updates_df).select(*self.partition_by).distinct()
        ) as affected_partitions:
            if affected_partitions.rows:
                retained_df = lookup_join(
                    self.partitions_of(affected_partitions.frame),
                    keys_df,
                    keys_df.columns,
                    "left_anti",
                )
                self._swap(
                    retained_df.unionByName(updates_df), affected_partitions.frame
                )

    def _swap(self, df: DataFrame, partitions_to_clear: DataFrame | None = None) -> int:
        """Overwrite the partitions in ``df``, and empty any in ``partitions_to_clear`` that receive no rows.

        Spark deletes a partition before moving its replacement into place, so the rows are journaled first.
        """
        entries_df = conform_to_schema(df, self.schema).withColumn(
            "_clears", lit(False)
        )
        if partitions_to_clear is not None:
            entries_df = entries_df.unionByName(
                partitions_to_clear.withColumn("_clears", lit(True)),
                allowMissingColumns=True,
            )
        with self._journal.holding(entries_df) as journaled_df:
            return (
                self._apply(journaled_df)
                if partitions_to_clear is not None
                else self.write(journaled_df, "replace_partitions")
            )

    def _apply(self, entries_df: DataFrame) -> int:
        partitions_df = entries_df.groupBy(*self.partition_by).agg(
            bool_and("_clears").alias("vacated")
        )
        for partition in partitions_df.filter("vacated").collect():
            self.empty_partition(partition.asDict())
        return self.write(entries_df.filter(~col("_clears")), "replace_partitions")

    def recover(self) -> None:
        """Replay the journal to complete an interrupted write. Called before every in-place update."""
        if not self.partition_by:
            raise ValueError(
                f"Table {self.name} needs partitions to be changed in place."
            )
        self._check_writable()
        self._journal.replay(self._apply)

    @property
    def _journal(self) -> Journal:
        return Journal(
            self.spark, f"{self.path}/_journal", f"{self.schema}, _clears boolean"
        )

    def empty_partition(self, partition_spec: Mapping[str, object]) -> None:
        """Truncate one partition. Its values must be dates, numbers or strings that need no path escaping."""
        self._check_writable()
        partition_dir = "/".join(
            f"{column}={partition_spec[column]}" for column in self.partition_by
        )
        self.read().drop(*self.partition_by).limit(0).write.save(
            f"{self.path}/{partition_dir}", self.format, "overwrite"
        )

    def publish(self, catalog_name: str) -> None:
        """Register the table in the session catalog for SQL access. Call again after each load to refresh it."""
        catalog = self.spark.catalog
        if not catalog.tableExists(catalog_name):
            partition_cols = ", ".join(self.partition_by)
            partition_clause = (
                f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
            )
            statement = f"CREATE TABLE IDENTIFIER(:name) ({self.schema}) USING {self.format} {partition_clause}"
            self.spark.sql(
                f"{statement} LOCATION :path",
                args={"name": catalog_name, "path": self.path},
            )
        if self.partition_by:
            catalog.recoverPartitions(catalog_name)
        catalog.refreshTable(catalog_name)

    def _check_writable(self) -> None:
        if self.read_only:
            raise WriteRefused(f"Table {self.name} is read-only.")
