"""Toxicity scoring using a sentence-level SVM with a subsequence kernel and Nystroem landmarks.

The sentence kernel sums the subsequence kernel over the distinct words of two sentences. This detects insults
obfuscated with extra letters or punctuation, and stops weak matches from accumulating through repetition. The
landmarks are the words and stems that best discriminate between toxic and clean examples.

Training accepts labelled sentences, or longer texts via multiple-instance learning (Andrews, Tsochantaridis and
Hofmann, 2002): the top-scoring sentences of a toxic text are positives, and those of a clean text are hard
negatives. Logistic regression converts the aggregated sentence evidence into a document score.
"""

import random
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    log,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from tidepeg.llm.arrays import counts_to_run_ids
from tidepeg.llm.documents import (
    DEFAULT_COLUMNS,
    DocumentColumns,
    quoted_col,
    stage_and_release_shuffle,
)
from tidepeg.llm.linear import fit_logistic, fit_svm, sigmoid
from tidepeg.llm.sentences import Sentences, bare
from tidepeg.llm.string_kernel import OPEN_END, Landmarks, SubsequenceKernel
from tidepeg.llm.tasks import map_slices, sliced_udf
from tidepeg.llm.words import WordCache
from tidepeg.operators.joins import lookup_join

# Words are scored together with their stems of these lengths, so rare variants of an insult share evidence.
_STEM_LENGTHS = range(3, 9)
# Top-ranked landmarks are always kept. The rest need a stem with a highly significant log-likelihood ratio.
_SURE_LANDMARKS, _STEM_CONTRAST = 64, 10
# Maximum training sentences per text, and the one-in-N selection rate that further limits toxic texts.
_SENTENCES_PER_TEXT, _SENTENCES_PER_TOXIC = 4, 8
# Sentence evidence increases linearly from 0 at this margin to 1 at this margin + 1.
_CANDIDATE_MARGIN = -0.7
# Pseudo-count added to the word count when normalising evidence, to stabilise scores for very short texts.
_PRIOR_WORDS = 50
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``examples_per_class`` texts are sampled per label, by id hash.

    Features are collected for at most five sentences per text, regardless of its length.
    """

    examples_per_class: int = 3000
    landmarks: int = 256
    cost: float = 2.0
    passes: int = 2
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. A sentence's margin is ``bias`` plus the weighted sum of its word-landmark similarities."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    calibration: np.ndarray | None = None

    def margins(self, sentences: Sentences) -> np.ndarray:
        """Return the decision value for each sentence. Positive values indicate toxicity."""
        score_cache = _word_score_cache(
            self.landmarks.kernel, tuple(self.landmarks.words), self.weights.tobytes()
        )
        word_scores = score_cache(sentences.distinct).to_numpy()
        sentence_ids, word_ids = sentences.word_sets()
        return self.bias + np.bincount(
            sentence_ids, word_scores[word_ids], len(sentences.offsets) - 1
        )

    def evidence(self, texts: pa.StringArray) -> np.ndarray:
        """Return one feature row per text: toxic sentence density, toxic sentence count and text length."""
        sentences = Sentences(texts)
        sentence_scores = np.clip(self.margins(sentences) - _CANDIDATE_MARGIN, 0, 1)
        score_sums = np.bincount(
            counts_to_run_ids(np.diff(sentences.firsts)), sentence_scores, len(texts)
        )
        lengths = 1 + np.diff(sentences.offsets[sentences.firsts]) / _PRIOR_WORDS
        return np.column_stack(
            [np.sqrt(score_sums / lengths), np.log1p(score_sums), np.log(lengths)]
        )

    def scores(self, texts: pa.StringArray) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            sigmoid(
                self.evidence(texts) @ self.calibration[:-1] + self.calibration[-1]
            ).round(9)
        )


@lru_cache(maxsize=1)
def _word_score_cache(
    kernel: SubsequenceKernel, landmarks: tuple[str, ...], weights: bytes
) -> WordCache:
    """Return a cache of each raw word's margin contribution, reused across tasks as their words mostly overlap."""
    bare_cache = WordCache(
        partial(
            Landmarks(kernel, landmarks).weighted_similarities, np.frombuffer(weights)
        ),
        1 << 20,
    )
    return WordCache(
        lambda raw_words: bare_cache(pa.array(map(bare, raw_words), pa.string())),
        capacity=1 << 18,
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    columns: DocumentColumns = DEFAULT_COLUMNS,
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on documents whose id has a ``label_col`` of 0 or 1 in ``labels``. Duplicate texts count once.

    Null ids and other labels are ignored. With no toxic examples, the model classifies every text as clean.
    """
    with stage_and_release_shuffle(
        _sample_training_examples(
            docs, labels, config.examples_per_class, columns, label_col
        )
    ) as examples:
        landmarks = Landmarks(
            config.kernel,
            _select_discriminative_words(examples.frame, config.landmarks),
        )
        model = ToxicityModel(landmarks, np.ones(len(landmarks.words)), -1.0)
        for _ in range(config.passes if landmarks.words else 0):
            whitening = landmarks.whitening()
            extract_candidates = partial(_extract_candidate_sentences, model, whitening)
            *weights, bias = fit_svm(
                *_collect_features(examples.frame, extract_candidates), config.cost
            )
            model = ToxicityModel(landmarks, whitening @ weights, bias)
        features, targets = _collect_features(
            examples.frame, partial(_extract_text_features, model)
        )
    return replace(model, calibration=fit_logistic(features.reshape(-1, 3), targets))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, columns: DocumentColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Add or replace a ``score`` column from 0 to 1, computed solely from each document's full text.

    Null or empty texts have no evidence and score low. Every row is scored, including duplicates and rows with
    null ids. Empty input produces an empty DataFrame.
    """
    score_udf = sliced_udf(model.scores, "double", _SLICE_BYTES)
    return docs.withColumn("score", score_udf(make_valid_utf8(columns.content())))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    columns: DocumentColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Return the unmodified rows whose ``score_toxicity`` score is below ``threshold``."""
    wrapped_df = docs.select(struct("*").alias("row"), columns.content().alias("text"))
    return (
        score_toxicity(wrapped_df, model)
        .filter(col("score") < threshold)
        .select("row.*")
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int,
    columns: DocumentColumns,
    label_col: str,
) -> DataFrame:
    doc_id = quoted_col(columns.id).cast("long").alias("id")
    matched_labels = lookup_join(
        labels.select(doc_id, quoted_col(label_col).cast("int").alias("label")),
        docs.select(doc_id),
        ["id"],
        "semi",
    )
    clean, toxic = (
        matched_labels.filter(col("label") == value)
        .orderBy(xxhash64("id"))
        .limit(max_per_class)
        for value in (0, 1)
    )
    sampled_docs = docs.select(doc_id, columns.content().alias("text")).join(
        broadcast(clean.union(toxic)), "id"
    )
    texts = sampled_docs.groupBy("id", "label").agg(
        make_valid_utf8(F.min("text")).alias("text")
    )
    return texts.select(
        "label", "text", xxhash64("label", "text").alias("lot")
    ).distinct()


def _select_discriminative_words(examples: DataFrame, max_words: int) -> list[str]:
    """Select the words most associated with toxic texts, ranked by their log-likelihood ratio times their best stem's.

    A stem that is the best for multiple words is also a candidate, to cover variants missing from the training data.
    """
    class_counts = Counter(dict(examples.groupBy("label").count().collect()))
    if not (class_counts[0] and class_counts[1]):
        return []
    term_counts = map_slices(
        examples, _count_terms, "term string, stem boolean, label int, texts long"
    )
    toxic_count = F.sum(col("texts") * col("label"))
    text_count = F.sum("texts")
    term_scores = term_counts.groupBy("term", "stem").agg(
        _log_likelihood_ratio(
            toxic_count, text_count, class_counts[1] / class_counts.total()
        ).alias("contrast")
    )
    with stage_and_release_shuffle(term_scores.filter("contrast > 0")) as toxic_terms:
        stems = explode(array(*[left("term", lit(length)) for length in _STEM_LENGTHS]))
        words = toxic_terms.frame.filter("not stem").select(
            col("term").alias("word"), "contrast", stems.alias("term")
        )
        stem_scores = toxic_terms.frame.filter("stem").select(
            "term", col("contrast").alias("backing")
        )
        by_word = lookup_join(words, stem_scores, ["term"], "inner").groupBy(
            "word", "contrast"
        )
        best_stems = by_word.agg(F.max(struct("backing", "term")).alias("best")).select(
            "word", "contrast", "best.*"
        )
        shared_stems = best_stems.groupBy("term", "backing").count().filter("count > 1")
        candidates = best_stems.drop("term").union(
            shared_stems.select(concat("term", lit(OPEN_END)), "backing", "backing")
        )
        top_rows = (
            candidates.orderBy(-col("contrast") * col("backing"), "word")
            .limit(max_words)
            .collect()
        )
    return [
        row.word
        for rank, row in enumerate(top_rows)
        if rank < _SURE_LANDMARKS or row.backing >= _STEM_CONTRAST
    ]


def _log_likelihood_ratio(
    toxic_count: Column, text_count: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against ``base_rate``, or null if it is not higher."""

    def class_contribution(observed: Column, expected_rate: float) -> Column:
        return coalesce(observed * log(observed / text_count / expected_rate), lit(0.0))

    return when(
        toxic_count > text_count * base_rate,
        class_contribution(toxic_count, base_rate)
        + class_contribution(text_count - toxic_count, 1 - base_rate),
    )


def _count_terms(batch: pa.RecordBatch) -> list[list]:
    sentences = Sentences(batch["text"])
    counts = Counter()
    words = np.array([bare(word) for word in sentences.distinct.to_pylist()], object)
    bounds = pairwise(sentences.offsets[sentences.firsts])
    for label, (start, stop) in zip(batch["label"].to_pylist(), bounds, strict=True):
        unique_words = {
            word
            for word in words[sentences.words[start:stop]]
            if len(word) >= _STEM_LENGTHS[0]
        }
        counts.update((word, False, label) for word in unique_words)
        counts.update(
            {
                (word[:length], True, label)
                for word in unique_words
                for length in _STEM_LENGTHS
            }
        )
    return [
        *([key[field] for key in counts] for field in range(3)),
        list(counts.values()),
    ]


def _extract_candidate_sentences(
    model: ToxicityModel, whitening: np.ndarray, batch: pa.RecordBatch
) -> tuple:
    """Extract features for each text's highest-margin sentences.

    Toxic texts are augmented with a copy of their top sentence that has a random letter inserted into each word.
    """
    sentences = Sentences(batch["text"])
    text_hashes = []
    labels = []
    candidates = []
    margins = model.margins(sentences)
    vocabulary = sentences.distinct.to_numpy(zero_copy_only=False)
    texts = zip(
        batch["lot"].to_pylist(),
        batch["label"].to_pylist(),
        pairwise(sentences.firsts),
        strict=True,
    )
    for text_hash, is_toxic, (start, stop) in texts:
        top_k = (
            min(_SENTENCES_PER_TEXT, 1 + (stop - start) // _SENTENCES_PER_TOXIC)
            if is_toxic
            else _SENTENCES_PER_TEXT
        )
        selected = [
            [bare(word) for word in vocabulary[sentences.word_set(sentence_id)]]
            for sentence_id in start
            + np.argsort(-margins[start:stop].round(9), kind="stable")[:top_k]
        ]
        if is_toxic and selected:
            selected.append(_perturb_words(selected[0], random.Random(text_hash)))
        candidates += selected
        text_hashes += [text_hash] * len(selected)
        labels += [is_toxic] * len(selected)
    return (
        text_hashes,
        labels,
        list(
            (model.landmarks.sentence_similarities(candidates) @ whitening).astype(
                np.float32
            )
        ),
    )


def _perturb_words(words: list[str], rng: random.Random) -> list[str]:
    insertion_points = ((word, rng.randint(1, max(1, len(word) - 1))) for word in words)
    return [
        word[:pos] + rng.choice(string.ascii_lowercase) + word[pos:]
        for word, pos in insertion_points
    ]


def _extract_text_features(model: ToxicityModel, batch: pa.RecordBatch) -> tuple:
    return (
        batch["lot"],
        batch["label"],
        list(model.evidence(batch["text"]).astype(np.float32)),
    )


def _collect_features(
    examples: DataFrame, extractor: Callable[[pa.RecordBatch], tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and labels to the driver, in an order independent of partitioning."""
    table = (
        map_slices(examples, extractor, "lot long, label int, features array<float>")
        .toArrow()
        .sort_by("lot")
    )
    values = table["features"].combine_chunks().flatten().to_numpy()
    return (
        values.reshape(len(table), len(values) // max(1, len(table))),
        table["label"].to_numpy(),
    )
