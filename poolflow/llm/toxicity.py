"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

A text's score is the sum of the weights of its distinct words. The probability that its grade
exceeds the k-th grade is the logistic function of the score minus the k-th threshold, so all grades
share the weights and the thresholds are ordered. A toxic word contributes equally in long and short
texts. An L1 (lasso) penalty drives most weights to zero, so length alone adds no severity.

Words are runs of letters, marks and digits. Scripts without spaces use character unigrams and
bigrams instead. The model is fitted on all words that appear in at least two texts of a bounded
sample. Inference requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from poolflow.llm.documents import Annotated
from poolflow.llm.ordinal_regression import (
    SparseExamples,
    compute_exceedance_probabilities,
    fit_ordinal,
)
from poolflow.llm.training_sample import SampleSize, draw_stratified_sample
from poolflow.llm.words import ALPHANUMERIC_TABLE, Words, hash_ngrams
from poolflow.llm.workers import build_list_array, apply_text_udf, build_struct_array

DEFAULT_SAMPLE_SIZE = SampleSize(rows_per_label=8000, text_bytes=64 * 2**20)
DEFAULT_PENALTY = 0.5

NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]+"
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

RESULT_SCHEMA = (
    "struct<severity: double, toxic_probability: double, grade: int, toxic: boolean>"
)


def _split_words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), NON_ASCII_SEPARATORS, " "
    )
    return Words.split(
        pc.replace_substring_regex(normalized, UNSPACED_SCRIPT_PATTERN, r" \0 "),
        ALPHANUMERIC_TABLE,
    )


def _hash_character_bigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each character bigram in scripts without spaces."""
    is_unspaced = pc.match_substring_regex(
        words.vocabulary, UNSPACED_SCRIPT_PATTERN
    ).to_numpy(False)[words.ids]
    starts = np.flatnonzero(is_unspaced[:-1] & is_unspaced[1:])
    starts = starts[words.owners[starts] == words.owners[starts + 1]]
    bigrams = words.vocabulary_hashes[words.ids[starts[:, None] + np.arange(2)]]
    return words.owners[starts], hash_ngrams(bigrams, 2)[:, 0]


def _deduplicate_pairs(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(row_indices << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _hash_distinct_words(texts: pa.Array) -> pa.Array:
    words = _split_words(texts)
    bigram_rows, bigram_hashes = _hash_character_bigrams(words)
    bigram_hashes, bigram_ids = np.unique(bigram_hashes, return_inverse=True)
    row_indices, ids = _deduplicate_pairs(
        np.append(words.owners, bigram_rows),
        np.append(words.ids, bigram_ids + len(words.vocabulary)),
    )
    hashes = np.append(words.vocabulary_hashes, bigram_hashes)
    return build_list_array(row_indices, len(texts), hashes[ids].view(np.int64))


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row index, feature index) pairs, given a vocabulary of sorted hashes."""
    words = _split_words(texts)
    bigram_rows, bigram_hashes = _hash_character_bigrams(words)
    bigram_indices = (
        pc.index_in(bigram_hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    row_indices = np.append(words.owners, bigram_rows)
    feature_indices = np.append(words.places_in(vocabulary), bigram_indices)
    return _deduplicate_pairs(
        row_indices[feature_indices >= 0], feature_indices[feature_indices >= 0]
    )


@dataclass(frozen=True)
class SeverityModel:
    """Sorted hashes of words with nonzero weights, and thresholds between adjacent `grades`."""

    vocabulary: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a prediction struct for each text, with the fields listed in `score_severity`."""
        row_indices, feature_indices = _extract_features(texts, self.vocabulary)
        scores = np.bincount(row_indices, self.weights[feature_indices], len(texts))
        exceedance_probs = compute_exceedance_probabilities(scores, self.thresholds)
        grade_probs = exceedance_probs[:, :-1] - exceedance_probs[:, 1:]
        median = self.grades[(exceedance_probs[:, 1:] > 0.5).sum(axis=1)]
        return build_struct_array(
            severity=grade_probs @ self.grades,
            toxic_probability=exceedance_probs[:, np.searchsorted(self.grades, 1)],
            grade=median,
            toxic=median > 0,
        )


def _find_shared_words(hashes: np.ndarray) -> np.ndarray:
    unique_hashes, doc_counts = np.unique(hashes, return_counts=True)
    return unique_hashes[doc_counts > 1]


def fit_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    size: SampleSize = DEFAULT_SAMPLE_SIZE,
    penalty: float = DEFAULT_PENALTY,
) -> SeverityModel:
    """Fit a model on a sample of `grades`, which maps `doc_id` to an integer `grade` (0: harmless).

    Rare grades are oversampled and then reweighted, so the probabilities stay calibrated. Null
    grades are ignored. With fewer than two distinct grades, the model always predicts the only
    observed grade, or 0 if there is none.
    """
    labels_df = grades.select("doc_id", col("grade").cast("int").alias("label"))
    sample_df, totals = draw_stratified_sample(labels_df, docs, size)
    sample_counts = dict(sample_df.groupBy("label").count().collect())
    observed_grades = np.array(sorted(sample_counts) or [0])
    if len(observed_grades) < 2:
        return SeverityModel(
            np.empty(0, np.uint64), np.empty(0), observed_grades, np.empty(0)
        )

    words = apply_text_udf(docs.sparkSession, _hash_distinct_words, "array<bigint>")
    table = sample_df.select("rank", "label", words.alias("words")).toArrow()
    table = table.sort_by([("rank", "ascending"), ("label", "ascending")])
    hashes = pc.list_flatten(table["words"]).to_numpy().view(np.uint64)
    vocabulary = _find_shared_words(hashes)
    feature_indices = pc.index_in(hashes, pa.array(vocabulary))

    levels = np.searchsorted(observed_grades, table["label"].to_numpy())
    sample_weights = np.array(
        [totals[grade] / sample_counts[grade] for grade in observed_grades]
    )[levels]
    examples = SparseExamples(
        rows=pc.list_parent_indices(table["words"])
        .filter(feature_indices.is_valid())
        .to_numpy(),
        columns=feature_indices.drop_null().to_numpy(),
        width=len(vocabulary),
        levels=levels,
        importance=sample_weights / sample_weights.mean(),
    )
    weights, thresholds = fit_ordinal(examples, penalty)
    return SeverityModel(
        vocabulary[weights != 0], weights[weights != 0], observed_grades, thresholds
    )


def _annotate_severity(docs: DataFrame, model: SeverityModel) -> Annotated:
    return Annotated.by_expression(
        docs, apply_text_udf(docs.sparkSession, model.predict, RESULT_SCHEMA)
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return each row's `doc_id`, expected `severity`, `toxic_probability`, `grade` and `toxic`.

    `grade` is the median of the predicted distribution, with ties going to the lower grade. A text
    is toxic if `grade` is above 0, and `toxic_probability` is the probability of any grade above 0.
    Scores depend only on the text, so duplicate rows and null ids are scored like any other row.
    A null or empty text gets the same severity as a text with no in-vocabulary words.
    """
    return _annotate_severity(docs.select("doc_id", "text"), model).report()


def drop_toxic(
    docs: DataFrame, model: SeverityModel, max_severity: float = 0.5
) -> DataFrame:
    """Return the rows whose expected severity is at most `max_severity`."""
    annotated = _annotate_severity(docs, model)
    return annotated.keep(annotated["severity"] <= max_severity)
