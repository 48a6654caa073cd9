"""Test ordinal regression on data sampled from a known model, and severity scoring on held-out texts."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from poolflow.llm.documents import read_table
from poolflow.llm.ordinal_regression import SparseExamples, fit_ordinal
from poolflow.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_severity_model,
    score_severity,
)
from tests.comparison import collect_rows
from tests.llm import made_up_corpus as made_up
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, create_corpus_df, generate_text

# These insults are synthetic. No text has grade 2.
INSULTS_BY_GRADE = {0: "", 1: "Blorp!", 3: "blorp, GRAXX", 4: "graxx blorp zunk"}


def make_labelled_rows(doc_ids: range) -> list[tuple]:
    grades = ((n, [0, 0, 0, 1, 3, 4][n % 6]) for n in doc_ids)
    return [
        (
            n,
            f"{generate_text(n, 20)} {INSULTS_BY_GRADE[grade]} {generate_text(-n, 9)}",
            grade,
        )
        for n, grade in grades
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_rows(range(300)),
        *make_labelled_rows(range(6)),
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]
    docs_df = create_corpus_df(
        spark, [*rows, (None, "zunk", 0), (800, None, 4)], ", grade int"
    )
    return fit_severity_model(docs_df, docs_df)


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, -1.0, 0.0, 0.5]
    thresholds = [-0.5, 1.0, 2.5]
    features = rng.random((20_000, 4)) < 0.3
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted_params = fit_ordinal(
        SparseExamples(*np.nonzero(features), 4, levels, np.ones(20_000)), 1.0
    )
    assert np.concatenate(fitted_params) == pytest.approx(weights + thresholds, abs=0.1)


def test_fit_is_local_minimum_of_reference_loss():
    rng = np.random.default_rng(1)
    features = rng.random((400, 6)) < 0.4
    levels = np.searchsorted([0, 1], features[:, 0] * 2 + rng.logistic(size=400))

    def compute_loss(params: np.ndarray) -> float:
        bounds = np.array([-np.inf, *params[6:], np.inf])
        scores = features @ params[:6]
        prob_above = 1 / (1 + np.exp(bounds[[levels, levels + 1]] - scores))
        return (
            3 * np.abs(params[:6]).sum() - np.log(prob_above[0] - prob_above[1]).sum()
        )

    examples = SparseExamples(*np.nonzero(features), 6, levels, np.ones(400))
    optimum = np.concatenate(fit_ordinal(examples, 3.0))
    assert all(
        compute_loss(optimum) < compute_loss(optimum + sign * step)
        for step in np.eye(8) / 50
        for sign in (1, -1)
    )


def test_fit_handles_many_features_and_logs_non_convergence(caplog):
    row_indices = np.arange(15_000)
    examples = SparseExamples(
        row_indices,
        row_indices % 3000,
        3000,
        np.repeat([1, 0], 15_000),
        np.ones(30_000),
    )
    assert (fit_ordinal(examples, 0.5)[0] > 1).all() and not caplog.text
    fit_ordinal(examples, 0.5, max_steps=2)
    assert "not converged" in caplog.text


def test_tie_resolves_to_lower_grade():
    tied_model = SeverityModel(
        np.empty(0, np.uint64), np.empty(0), np.array([0, 1]), np.zeros(1)
    )
    assert tied_model.predict(pa.array(["any"])).field("grade").to_pylist() == [0]


def test_detects_insults_next_to_any_separator(model):
    templates = ['"{}"', "“{}”", "«{}»", "\xa0{}\xa0", "{}…", "😀{}", "{}字"]
    texts = [
        "".join(map(template.format, INSULTS_BY_GRADE[4].split()))
        for template in templates
    ]
    assert set(model.predict(pa.array(texts)).field("grade").to_pylist()) == {4}


def test_learns_insults_in_scripts_without_spaces(spark):
    def make_sentence(seed: int) -> str:
        """Return synthetic text with two characters that form an insult in only one order."""
        filler = "".join(
            np.random.default_rng(seed).choice(list("山水天地日月风云"), 12)
        )
        return f"{filler[:6]}{['乙甲', '甲乙'][seed % 2]}{filler[6:]}。"

    docs_df = create_corpus_df(
        spark, [(n, make_sentence(n), n % 2) for n in range(100)], ", grade int"
    )
    held_out = pa.array(map(make_sentence, range(100, 120)))
    assert (
        fit_severity_model(docs_df, docs_df).predict(held_out).field("grade").tolist()
        == [0, 1] * 10
    )


def test_predictions_match_held_out_sample_labels(spark, sample_dir):
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs_df = read_table(spark, larger_sample_dir, "documents")
    labels_df = read_table(spark, larger_sample_dir, "labels").select(
        "doc_id", col("toxic").alias("truth")
    )
    train_labels_df = labels_df.filter("doc_id % 3 > 0").withColumnRenamed(
        "truth", "grade"
    )
    scored_df = score_severity(
        docs_df.filter("doc_id % 3 = 0"), fit_severity_model(docs_df, train_labels_df)
    )
    flag_rates = dict(
        scored_df.join(labels_df, "doc_id").groupBy("truth").avg("grade").collect()
    )
    assert flag_rates[0] < 0.01 and flag_rates[1] > 0.75


def test_predicts_held_out_grades_regardless_of_text_length(spark, model):
    long_text = generate_text(1, 200_000)
    rows = [
        *make_labelled_rows(range(1000, 1120)),
        (1, long_text, 0),
        (2, f"{long_text} {INSULTS_BY_GRADE[3]}", 3),
    ]
    expected_grades = {doc_id: grade for doc_id, _, grade in rows}
    scored_rows = score_severity(
        create_corpus_df(spark, rows, ", grade int"), model
    ).collect()
    assert {row.doc_id: row.grade for row in scored_rows} == expected_grades
    for row in scored_rows:
        assert row.severity == pytest.approx(row.grade, abs=0.3)
        assert row.toxic == (row.toxic_probability > 0.5) == (row.grade > 0)


def test_drop_toxic_keeps_edge_case_rows(spark, model):
    clean_df = drop_toxic(
        docs_df := create_corpus_df(
            spark, [*EDGE_CASE_ROWS, (1, "blorp"), (None, INSULTS_BY_GRADE[4])]
        ),
        model,
    )
    assert Counter(collect_rows(clean_df.select("doc_id", "text"))) == Counter(
        EDGE_CASE_ROWS
    )
    made_up.assert_columns_unchanged(clean_df, docs_df)


@pytest.mark.parametrize(
    ("grade", "expected"), [(None, (0, 0, 0, False)), (2, (2, 1, 2, True))]
)
def test_fewer_than_two_grades_yield_constant_prediction(spark, grade, expected):
    docs_df = create_corpus_df(spark, [(1, "some words", grade)], ", grade int")
    assert collect_rows(
        score_severity(docs_df, fit_severity_model(docs_df, docs_df))
    ) == [(1, *expected)]
