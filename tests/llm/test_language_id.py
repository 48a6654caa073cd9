"""Test codeword generation, decoding and language prediction on unseen texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from poolflow.llm.language_id import (
    LanguageModel,
    generate_codewords,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from poolflow.llm.training_sample import SampleSize, draw_stratified_sample
from tests.comparison import collect_rows
from tests.llm import made_up_corpus as made_up
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_corpus_df,
    generate_text,
)

LANGUAGES = list(SYLLABLES)
LABELLED_ROWS = [
    (n, generate_text(n, 5 + n % 40, LANGUAGES[n % 4]), LANGUAGES[n % 4])
    for n in range(200)
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    edge_cases = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (None, "no id", "xx"),
        (500, None, "yy"),
    ]
    return fit_language_model(
        create_corpus_df(
            spark, [*LABELLED_ROWS, *LABELLED_ROWS[:5], *edge_cases], ", lang string"
        )
    )


@pytest.mark.parametrize(("languages", "corrected"), [(4, 1), (6, 7), (40, 6)])
def test_decoding_corrects_bit_errors(languages, corrected):
    codewords = generate_codewords(languages)
    uniform_model = LanguageModel(
        [], codewords, np.full_like(codewords, 1 / codewords.shape[1]), np.empty(0)
    )
    flip_mask = np.random.default_rng(0).permuted(
        np.indices(codewords.shape)[1] < corrected, axis=1
    )
    probabilities = uniform_model.decode(np.where(flip_mask, -codewords, codewords))
    assert probabilities.argmax(axis=1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    codewords = generate_codewords(4)
    margins = codewords[:1] * [-9, 1, 1, 1, 1, 1, 1]
    reliabilities = (
        np.tile([first_weight, *[1] * 6], (4, 1)) / (first_weight + 6)
        for first_weight in (1, 0.1)
    )
    models = (
        LanguageModel([], codewords, reliability, np.empty(0))
        for reliability in reliabilities
    )
    assert [model.decode(margins).argmax() for model in models] == [1, 0]


def test_predicts_language_of_unseen_texts(spark, model):
    rows = [
        (n, generate_text(1000 + n, 6, LANGUAGES[n % 4]).upper()) for n in range(200)
    ]
    rows.append(
        (203, f"{generate_text(1, 2000, 'aa')} {generate_text(1, 200_000, 'dd')}")
    )
    predictions = identify_languages(create_corpus_df(spark, rows), model).collect()
    assert model.languages == LANGUAGES and len(predictions) == len(rows)
    assert all(
        row.lang_pred == LANGUAGES[row.doc_id % 4] and 0.5 < row.score <= 1
        for row in predictions
    )


def test_rejects_texts_with_no_letters_or_ambiguous_language(spark, model):
    letterless_rows = [
        row for row in EDGE_CASE_ROWS if not any(map(str.isalpha, row[1] or ""))
    ]
    valid_rows = [
        (1, generate_text(1, 9)),
        (1, generate_text(1, 9)),
        (None, generate_text(2, 9, "bb")),
        (2, generate_text(3, 9)),
    ]
    docs_df = create_corpus_df(spark, [*letterless_rows, *valid_rows, (3, "中文")])
    rejected_rows = collect_rows(identify_languages(docs_df, model).filter("rejected"))
    assert Counter(row for row in rejected_rows if row[0] != 3) == Counter(
        (doc_id, "und", 0.0, False, True) for doc_id, _ in letterless_rows
    )
    assert [row[3] for row in rejected_rows if row[0] == 3] == [True]

    identified_df = drop_unidentified(docs_df, model)
    assert Counter(collect_rows(identified_df.select("doc_id", "text"))) == Counter(
        valid_rows
    )
    made_up.assert_columns_unchanged(identified_df, docs_df)


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("aa", ("aa", 1.0))]
)
def test_model_with_at_most_one_language_accepts_text_with_words(spark, lang, expected):
    docs_df = create_corpus_df(spark, [(1, "some words", lang)], ", lang string")
    predictions_df = identify_languages(docs_df, fit_language_model(docs_df))
    assert collect_rows(predictions_df) == [(1, *expected, False, False)]


@pytest.mark.parametrize(
    ("text_bytes", "sizes"), [(10**6, (30, 10)), (160, (8, 8)), (1, (1, 1))]
)
def test_stratified_sample_respects_row_and_byte_limits(spark, text_bytes, sizes):
    docs_df = create_corpus_df(
        spark, [(n, "ten bytes.", n >= 990) for n in range(1000)], ", label boolean"
    )
    sample = draw_stratified_sample(docs_df, docs_df, SampleSize(30, text_bytes))
    assert sample.totals == {False: 990, True: 10}
    assert Counter(row.label for row in sample.rows.collect()) == dict(enumerate(sizes))


def test_decoding_ranks_languages_by_weighted_logistic_loss():
    rng = np.random.default_rng(0)
    codewords = generate_codewords(4)
    reliability = rng.dirichlet(np.ones(7), 4)
    margins = rng.normal(0, 2, (50, 7))
    probabilities = LanguageModel(
        LANGUAGES, codewords, reliability, np.empty(0)
    ).decode(margins)
    for row_margins, row_probabilities in zip(margins, probabilities, strict=True):
        losses = [
            sum(
                weight * math.log1p(math.exp(-bit * margin))
                for weight, bit, margin in terms
            )
            for terms in (
                zip(reliability[n], codewords[n], row_margins, strict=True)
                for n in range(4)
            )
        ]
        assert list(np.argsort(-row_probabilities)) == list(np.argsort(losses))


def test_tie_predicts_first_language_and_is_flagged_ambiguous():
    zero_weight_model = LanguageModel(
        ["aa", "bb"], generate_codewords(2), np.ones((2, 1)), np.zeros((2**18, 1))
    )
    (prediction,) = zero_weight_model.predict(
        pa.array(["any words"]), least_lead=0.1
    ).to_pylist()
    assert prediction == {
        "lang_pred": "aa",
        "score": 0.5,
        "ambiguous": True,
        "rejected": True,
    }


def test_equidistant_codewords_tie_regardless_of_bit_order():
    codewords = generate_codewords(4)
    rng = np.random.default_rng(0)
    margins = codewords[:1] * [-9, 1, 1, 1, 1, 1, 1]
    for bit_order in (rng.permutation(7) for _ in range(50)):
        uniform_model = LanguageModel(
            [], codewords[:, bit_order], np.full((4, 7), 1 / 7), np.empty(0)
        )
        assert len(set(uniform_model.decode(margins[:, bit_order])[0, 1:])) == 1
