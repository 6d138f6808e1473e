"""Read the corpus tables with explicit schemas and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from tidepeg.session import configure

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from ``<data_dir>/<table>.parquet``."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[table])
        .parquet(f"{data_dir}/{table}.parquet")
    )


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
