"""Predefined corpus queries. Each takes a session and an input directory and applies one operator to a whole table.

Queries that can be expressed in plain SQL are followed by a DuckDB equivalent, and the tests compare the results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    trim,
)

from tidepeg.llm.exact_dedup import mark_exact_duplicates
from tidepeg.llm.inputs import read_table, get_tokenizer_path
from tidepeg.llm.merge_dropout import PieceModel, decode_ids, encode_documents
from tidepeg.llm.minhash import MinHash, mark_near_duplicates
from tidepeg.llm.packing import pack_documents
from tidepeg.llm.relative_lz import remove_duplicate_spans
from tidepeg.llm.sharding import shard_rows
from tidepeg.llm.sorted_projections import SortedProjections, mark_near_vectors
from tidepeg.llm.sparse_suffixes import remove_later_repeats
from tidepeg.llm.style_tree import extract_main_text
from tidepeg.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tidepeg.llm.words import collapse_whitespace


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards whose row counts differ by at most one."""
    text = coalesce("text", lit(""))
    return shard_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 40
    ).select(
        "doc_id",
        (octet_length(text).cast("long") + 16).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate spans of at least 50 words, and its text with only first occurrences kept."""
    deduped_df = remove_later_repeats(
        read_table(spark, data_dir, "documents"), min_words=50
    )
    n_repeated = aggregate(
        "repeated_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        n_repeated.alias("n_repeated"),
        "n_removed",
        "repeated_spans",
        "source_ids",
        "text",
    )


def duplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 35-word spans and return each document's word counts and a hash of the remaining words."""
    deduped_df = remove_duplicate_spans(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    remaining_text = trim(collapse_whitespace(coalesce("text", lit(""))))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


DUPLICATE_SUBSTRINGS_SQL = r"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
        AS passage
    FROM words),
judged AS (SELECT *, place + 35 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS recurs FROM windows),
covered AS (SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def dropout_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with 10% BPE dropout and check that the token ids decode to the original text."""
    model = PieceModel(get_tokenizer_path("piece_bpe_32k.model"))
    encoded_df = encode_documents(
        read_table(spark, data_dir, "documents"), model, dropout=0.1
    )
    is_lossless = decode_ids("ids", model).eqNullSafe(col("text"))
    return encoded_df.select(
        "doc_id",
        "ids",
        array_size("ids").alias("n_tokens"),
        is_lossless.alias("lossless"),
    )


def held_out() -> Column:
    """Return a predicate selecting the 20% of documents held out for model evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents outside the holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens and return each piece's position and token checksum."""
    pieces_df = pack_documents(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=2,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step",
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.93 and return link counts and connected components."""
    marked_df = mark_near_vectors(
        read_table(spark, data_dir, "embeddings"), SortedProjections(threshold=0.93)
    )
    return marked_df.select("vec_id", "n_links", "component_id", "kept")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation and mark the document to keep in each group."""
    digest = sha2(collapse_whitespace(coalesce("text", lit(""))), 256)
    marked_df = mark_exact_duplicates(
        read_table(spark, data_dir, "documents").withColumn("text_sha256", digest)
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
    sha256(spaced) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced FROM documents)
WINDOW same AS (PARTITION BY spaced)
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by linking those whose word bigrams have Jaccard similarity >= 0.8."""
    marked_df = mark_near_duplicates(
        read_table(spark, data_dir, "documents"),
        MinHash(shingle_words=2, threshold=0.8),
    )
    return marked_df.select("doc_id", "n_shingles", "component_id", "kept")
