"""Small synthetic test corpora and a DuckDB runner for the corpus queries' reference SQL."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame
from tidepeg.llm.inputs import SCHEMAS

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "id digest row count rank block lot part shard slot spans n_words kept keep_id group_size node component score"
    " ids fingerprint _digest _input_0 component_id n_links host a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark: SparkSession, rows) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", rows)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate ids, and exact duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, generate_text(4, 60_000)),
        (5, "x" * 100_000),
        (6, "naïve café 東京\x00 \U0001f600\x0b\x0cend"),
        (None, generate_text(7, 70)),
        (None, generate_text(8, 70)),
        (9, generate_text(9, 70)),
        (9, generate_text(10, 70)),
        (11, generate_text(11, 70)),
        (11, generate_text(11, 70)),
        (-12, generate_text(7, 70)),
    ]


def run_corpus_sql(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{input_dir}/{table}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def find_reference_components(node_ids, edges) -> dict:
    """Map each node id to the lowest id in its connected component."""
    components = {node_id: node_id for node_id in node_ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components
