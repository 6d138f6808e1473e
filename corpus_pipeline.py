"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except the
last preserves the input columns. See the operator each stage calls for how it handles null, empty and duplicate
rows.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tidepeg import build_session
from tidepeg.llm.documents import stage_and_release_shuffle
from tidepeg.llm.exact_dedup import drop_exact_duplicates
from tidepeg.llm.inputs import read_table, get_tokenizer_path
from tidepeg.llm.minhash import MinHash, drop_near_duplicates
from tidepeg.llm.packing import pack_documents
from tidepeg.llm.queries import toxicity_model
from tidepeg.llm.relative_lz import remove_duplicate_spans
from tidepeg.llm.toxicity import drop_toxic


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled input. Documents without text are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, including null and empty text, keeping one row with the lowest id."""
    return drop_exact_duplicates(docs)


def deduplicate_minhash(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep one lowest-id row per cluster."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all copies of duplicate 35-word spans, update ``n_chars``, and drop documents that lose every word."""
    cleaned_df = remove_duplicate_spans(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row")), 35
    )
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(col("n_removed") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    retained_df = cleaned_df.filter("n_removed = 0 or n_removed < n_words")
    return retained_df.select(*[column.alias(name) for name, column in columns.items()])


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, pack into sequences of up to 4096 tokens, and return the pieces with their token ids."""
    return pack_documents(docs, get_tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("exact_dedup", deduplicate_exact),
    ("minhash_near_dedup", deduplicate_minhash),
    ("substring_dedup", remove_repeated_passages),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents. Each stage's output is written to Parquet and read back by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    staged = None
    for _, stage_fn in STAGES:
        previous = staged
        staged = stage_and_release_shuffle(stage_fn(spark, docs, sf_dir))
        docs = staged.frame
        if previous:
            previous.discard()
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Filter, deduplicate and pack a corpus.")
    parser.add_argument(
        "inputs", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
