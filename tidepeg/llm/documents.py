"""Document keys and helpers for joining operator results back to their input.

Operators work on a narrow projection of their input with internal column names to avoid name collisions. A
document is keyed by its integer id and a hash of its text. Rows with a null or duplicate id are therefore still
distinguished by their text, and rows with the same id and text get the same result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    nullif,
    xxhash64,
)

from tidepeg.operators.joins import lookup_join
from tidepeg.operators.ordering import top_n_per_group
from tidepeg.scratch import Staged
from tidepeg.session import override_config

DOCUMENT_KEY = ["id", "digest"]

# Null ids use the maximum long as a sentinel, so they rank last when breaking ties.
_NULL_ID = 2**63 - 1


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, quoting it to allow special characters."""
    return col("`" + name.replace("`", "``") + "`")


def to_internal_id(doc_id: Column) -> Column:
    """Cast an id to long, replacing null with a sentinel."""
    return coalesce(doc_id.cast("long"), lit(_NULL_ID))


def from_internal_id(internal_id: Column | str) -> Column:
    """Reverse ``to_internal_id`` by converting the sentinel back to null."""
    return nullif(internal_id, lit(_NULL_ID))


def stage_and_release_shuffle(df: DataFrame, **metrics: Column) -> Staged:
    """Stage a DataFrame and clean up its shuffle files immediately, since they may be as large as the corpus."""
    with override_config(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return Staged(df, **metrics)


def join_to_texts(
    texts: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join text rows to one narrow result row per document, hinting a shuffle hash join to avoid sorting the text."""
    return lookup_join(texts, results.hint("shuffle_hash"), DOCUMENT_KEY, how)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once. They replace columns of the same names."""
    temp_col = "_" + max(df.columns, key=len)
    # The generator stops the optimiser from inlining the struct into downstream filters and re-evaluating it.
    with_struct = df.withColumn(temp_col, explode_outer(array(struct)))
    return with_struct.withColumns(
        {
            name: quoted_col(temp_col)[name]
            for name in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


@dataclass(frozen=True)
class DocumentColumns:
    """The id and text column names of a document table."""

    id: str = "doc_id"
    text: str = "text"

    def content(self) -> Column:
        """Return the text column with nulls replaced by empty strings."""
        return coalesce(quoted_col(self.text), lit(""))

    def key(self) -> list[Column]:
        """Return the ``id`` and ``digest`` columns that form the document key."""
        return [
            to_internal_id(quoted_col(self.id)).alias("id"),
            xxhash64(self.content()).alias("digest"),
        ]

    def keyed(self, docs: DataFrame) -> DataFrame:
        """Select the ``id``, ``digest`` and ``text`` of every row."""
        return docs.select(*self.key(), self.content().alias("text"))

    def annotated(self, docs: DataFrame, results: DataFrame) -> DataFrame:
        """Left join ``results`` onto ``docs`` by document key. Result columns replace input columns of the same name."""
        result_cols = [name for name in results.columns if name not in DOCUMENT_KEY]
        alias_to_name = {
            f"_input_{i}": name
            for i, name in enumerate(docs.columns)
            if name.lower() not in result_cols
        }
        keyed_docs = docs.select(
            *self.key(),
            *[quoted_col(name).alias(alias) for alias, name in alias_to_name.items()],
        )
        return join_to_texts(keyed_docs, results, "left").select(
            *[col(a).alias(name) for a, name in alias_to_name.items()], *result_cols
        )

    def thinned(self, docs: DataFrame, groups: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, retaining rows whose key is not in ``groups`` and one row per key marked ``kept``."""
        joined_docs = join_to_texts(
            docs.select(*self.key(), F.struct("*").alias("row")),
            groups.select(*DOCUMENT_KEY, "kept"),
            "left",
        )
        deduped_docs = top_n_per_group(
            joined_docs.filter("kept"), DOCUMENT_KEY, [col("row").cast("string")], 1
        )
        return (
            joined_docs.filter("kept is null")
            .select("row.*")
            .union(deduped_docs.select("row.*"))
        )


DEFAULT_COLUMNS = DocumentColumns()
