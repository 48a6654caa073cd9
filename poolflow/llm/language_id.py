"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a logistic classifier over hashed character n-grams.
Loss-weighted decoding (Escalera, Pujol and Radeva, 2008) selects the codeword with the lowest loss,
weighting each bit by its classifier's accuracy on that language.

The model is fitted on a bounded sample and has a fixed size. Inference requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline

from poolflow.llm.documents import Annotated
from poolflow.llm.training_sample import SampleSize, draw_stratified_sample
from poolflow.llm.words import LETTERS_TABLE, Words, to_code_points, hash_ngrams
from poolflow.llm.workers import apply_text_udf, build_struct_array

UNDETERMINED_LANG = "und"
DEFAULT_SAMPLE_SIZE = SampleSize(rows_per_label=1000, text_bytes=16 * 2**20)
MIN_MARGIN = 0.1

NGRAM_SIZES = (1, 2, 3, 4)
FEATURE_BITS = 18
CHARS_PER_BATCH = 2**16
# Smoothing term added to each text's n-gram count, so that short texts get low confidence.
PRIOR_NGRAMS = 20
LEARNING_RATE = 1.0
PASSES, LEAST_STEPS = 2, 2000
EXHAUSTIVE_LANGUAGES, RANDOM_CODE_TRIALS = 6, 50
# Losses that agree to this many decimals are tied, since their low bits depend on the processor.
LOSS_DECIMALS = 12

EXAMPLE_SCHEMA = "struct<features: array<int>, shares: array<float>>"
RESULT_SCHEMA = (
    "struct<lang_pred: string, score: double, ambiguous: boolean, rejected: boolean>"
)


def _min_codeword_distance(code: np.ndarray) -> float:
    distances = (code.shape[1] - code @ code.T) / 2
    return distances[np.triu_indices(len(code), 1)].min(initial=max(code.shape[1], 1))


def generate_codewords(num_languages: int) -> np.ndarray:
    """Return a code matrix with one row of 1 and -1 values per language.

    The code is exhaustive for a few languages, and otherwise the best of several random codes.
    """
    if num_languages <= EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2.0 * ((splits >> np.arange(num_languages)[:, None]) & 1) - 1
    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.tile(np.resize([1.0, -1.0], num_languages)[:, None], num_bits)
    trials = (rng.permuted(balanced_code, axis=0) for _ in range(RANDOM_CODE_TRIALS))
    return max(trials, key=_min_codeword_distance)


def _tokenize(texts: pa.Array) -> Words:
    return Words.split(pc.utf8_lower(texts), LETTERS_TABLE)


def _extract_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of sorted word ids and hashed n-gram features for the space-padded words."""
    code_points = to_code_points(
        f" {'  '.join(vocabulary.to_numpy(zero_copy_only=False))} "
    )
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    word_ids = np.repeat(np.arange(len(vocabulary), dtype=np.int32), lengths)
    for start in range(0, len(word_ids), CHARS_PER_BATCH):
        for size in NGRAM_SIZES:
            batch = slice(start, start + CHARS_PER_BATCH + size - 1)
            features = hash_ngrams(code_points[batch], size) >> (64 - FEATURE_BITS)
            start_ids = word_ids[batch][: len(features)]
            end_ids = word_ids[batch][size - 1 :]
            yield start_ids[start_ids == end_ids], features[start_ids == end_ids].view(
                np.int64
            )


def _featurize(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's feature indices and their smoothed relative frequencies."""
    examples = []
    for i in range(len(texts)):
        words = _tokenize(texts[i : i + 1])
        counts = np.zeros(2**FEATURE_BITS, np.float32)
        word_counts = np.bincount(words.ids).astype(np.float32)
        for word_ids, feature_ids in _extract_ngrams(words.vocabulary):
            np.add.at(counts, feature_ids, word_counts[word_ids])
        features = np.flatnonzero(counts > 0).astype(np.int32)
        examples.append(
            (features, counts[features] / (counts[features].sum() + PRIOR_NGRAMS))
        )
    return examples


def _fit_bit_classifiers(
    examples: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray
) -> np.ndarray:
    """Fit one logistic regression per column of `targets` with AdaGrad and return the weights."""
    weights = np.zeros((2**FEATURE_BITS, targets.shape[1]), np.float32)
    squared_grads = np.full_like(weights, 1e-8)
    steps = cycle(zip(examples, targets.astype(np.float32), strict=True))
    for (features, freqs), target in islice(
        steps, max(PASSES * len(examples), LEAST_STEPS)
    ):
        active_weights = weights.take(features, axis=0)
        gradient = np.outer(
            freqs, target * np.exp(-np.logaddexp(0, target * (freqs @ active_weights)))
        )
        squared_grads[features] = accumulated = (
            squared_grads.take(features, axis=0) + gradient**2
        )
        weights[features] = active_weights + LEARNING_RATE * gradient / np.sqrt(
            accumulated
        )
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier whose matrices have one column per codeword bit.

    `weights` has one row per feature; `code` and `reliability` have one row per language.
    """

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return, per text, the log odds that each bit is 1. Each distinct word is scored once."""
        words = _tokenize(texts)
        word_sums = np.zeros(
            (len(words.vocabulary), self.code.shape[1] + 1), np.float32
        )
        for word_ids, feature_ids in _extract_ngrams(words.vocabulary):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            word_sums[word_ids[starts], 1:] += np.add.reduceat(
                self.weights.take(feature_ids, axis=0), starts
            )
            word_sums[word_ids[starts], 0] += np.diff(starts, append=len(word_ids))
        totals = np.column_stack(
            [
                np.bincount(words.owners, column[words.ids], len(texts))
                for column in word_sums.T
            ]
        )
        return totals[:, 1:] / (totals[:, :1] + PRIOR_NGRAMS)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of margins into per-language probabilities."""
        losses = sum(
            np.logaddexp(0, -bit * margins) @ (self.reliability * (self.code == bit)).T
            for bit in (1, -1)
        )
        # Scale so the log odds of two nearest codewords equal the mean margin where they differ.
        scale = self.code.shape[1] / _min_codeword_distance(self.code)
        odds = np.exp(
            scale * (losses.min(axis=1, keepdims=True) - losses).round(LOSS_DECIMALS)
        )
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array, least_lead: float) -> pa.Array:
        """Return a prediction struct for each text, as described in `identify_languages`."""
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        probs = (
            self.decode(self.margins(texts))
            if self.languages
            else np.zeros((len(texts), 1))
        )
        second_prob, top_prob = np.sort(np.pad(probs, [(0, 0), (1, 0)]), axis=1)[
            :, -2:
        ].T
        top_lang = np.array(self.languages or [UNDETERMINED_LANG], object)[
            probs.argmax(axis=1)
        ]
        is_ambiguous = (
            has_letter
            & (top_prob - second_prob < least_lead)
            & (len(self.languages) > 1)
        )
        return build_struct_array(
            lang_pred=np.where(has_letter, top_lang, UNDETERMINED_LANG),
            score=np.where(has_letter, top_prob, 0.0),
            ambiguous=is_ambiguous,
            rejected=is_ambiguous | ~has_letter,
        )


def _train_model(sample: pa.Table) -> LanguageModel:
    # Descending rank interleaves the languages, so each pass ends with examples of all of them.
    order = pc.sort_indices(
        sample, [("rank", "descending"), ("label", "ascending")]
    ).to_pylist()
    languages, label_ids = np.unique(
        sample["label"].to_numpy()[order], return_inverse=True
    )
    columns = sample["features"], sample["shares"]
    examples = [
        tuple(column[row].values.to_numpy() for column in columns) for row in order
    ]
    code = generate_codewords(len(languages))
    weights = _fit_bit_classifiers(examples, code[label_ids])

    correct_counts = np.ones_like(code)
    for label_id, (features, freqs) in zip(label_ids, examples, strict=True):
        correct_counts[label_id] += (
            code[label_id] * (freqs @ weights.take(features, axis=0)) > 0
        )
    reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(languages.tolist(), code, reliability, weights)


def fit_language_model(
    docs: DataFrame, size: SampleSize = DEFAULT_SAMPLE_SIZE
) -> LanguageModel:
    """Fit a model on a stratified sample of the documents that have an id, `text` and `lang`."""
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    example = apply_text_udf(docs.sparkSession, _featurize, EXAMPLE_SCHEMA)
    sample = draw_stratified_sample(labels, docs, size).rows.select(
        "rank", "label", inline(array(example))
    )
    model = _train_model(sample.toArrow())
    # Arrow would otherwise hold on to the sample's memory through all later jobs.
    pa.default_memory_pool().release_unused()
    return model


def _annotate_language(
    docs: DataFrame, model: LanguageModel, least_lead: float
) -> Annotated:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts, least_lead)

    return Annotated.by_expression(
        docs, apply_text_udf(docs.sparkSession, predict, RESULT_SCHEMA)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, least_lead: float = MIN_MARGIN
) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, probability `score`, `ambiguous` and `rejected`.

    Predictions depend only on the text, so duplicate rows and null ids are reported like any other.
    A text is ambiguous if its top two probabilities differ by less than `least_lead`; ties are
    broken alphabetically. A text that is null or has no letters is labelled `und` with a score of
    0. Both cases are rejected. A model trained on no languages labels everything `und`, but rejects
    only texts without letters.
    """
    return _annotate_language(docs.select("doc_id", "text"), model, least_lead).report()


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, least_lead: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that `identify_languages` rejects."""
    annotated = _annotate_language(docs, model, least_lead)
    return annotated.keep(~annotated["rejected"])
