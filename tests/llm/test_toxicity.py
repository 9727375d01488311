"""Test the toxicity factorization machine on held-out data. The insults and groups are synthetic."""

import os
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm import jobs, toxicity
from matchlake.llm.arrays import RaggedArray
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)

# These labels are not linearly separable (XOR): each term occurs equally often in toxic and non-toxic pairs.
TERM_PAIR_LABELS = {
    ("vermin", "Zorbians"): 1,
    ("vermin", "cellars"): 0,
    ("dense", "Zorbians"): 0,
    ("dense", "cellars"): 1,
}


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (f"{a} {generate_text(n, 12)} {b}!", label)
        for n, ((a, b), label) in product(range(40), TERM_PAIR_LABELS.items())
    ]
    examples += [(generate_text(n, 12), 0) for n in range(100, 400)]
    labels = [(n, label) for n, (_, label) in enumerate(examples)] + [
        (0, 0),
        (None, 1),
        (9001, None),
        (9002, 0),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(examples)] + EDGE_CASE_ROWS
    return toxicity.train(
        documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def test_learns_pairwise_term_interactions(model):
    held_out_texts = [
        f"{generate_text(900, 30)} {b.upper()},{a}" for a, b in TERM_PAIR_LABELS
    ]
    assert model.probabilities(pa.array(held_out_texts)).to_pylist() == pytest.approx(
        list(TERM_PAIR_LABELS.values()), abs=0.2
    )


def test_learns_interactions_of_terms_equally_frequent_in_both_classes(spark):
    examples = [
        (f"{a} {generate_text(n, 12)} {b}!", label)
        for n, ((a, b), label) in product(range(40), TERM_PAIR_LABELS.items())
    ]
    train_df = documents(
        spark, [(n, *example) for n, example in enumerate(examples)], ", toxic int"
    )
    model = toxicity.train(train_df, train_df.select("doc_id", "toxic"))
    held_out_texts = [f"{b} {generate_text(900, 30)} {a}" for a, b in TERM_PAIR_LABELS]
    assert model.probabilities(pa.array(held_out_texts)).to_pylist() == pytest.approx(
        list(TERM_PAIR_LABELS.values()), abs=0.2
    )


def test_long_text_is_scored_without_truncation(model):
    long_text = generate_text(901, 200_000)
    clean_score, toxic_score = model.probabilities(
        pa.array([long_text, f"vermin {long_text} Zorbians"])
    ).to_pylist()
    assert clean_score < toxicity.THRESHOLD < toxic_score


def test_edge_case_rows_are_scored_and_pass_filter(spark, model):
    df = documents(spark, [(1, "vermin Zorbians"), *EDGE_CASE_ROWS]).selectExpr(
        "*", "'old' AS score"
    )
    scored_rows = toxicity.score(df, model).collect()
    assert [row.predicted for row in scored_rows] == [1] + [0] * len(EDGE_CASE_ROWS)
    assert (
        all(0 < row.score < 1 for row in scored_rows)
        and scored_rows[1].score == scored_rows[2].score
    )
    assert_columns_preserved(scored_rows)
    assert toxicity.filter_toxic_documents(df, model).collect() == df.collect()[1:]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, EDGE_CASE_ROWS), labels_df)
    assert (
        max(model.probabilities(pa.array(["", "any text"])).to_pylist())
        < toxicity.THRESHOLD
    )


def test_held_out_accuracy_on_corpus(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    held_out_pdf = (
        jobs.toxicity_scores(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        len(held_out_pdf) > 50
        and (held_out_pdf.predicted == held_out_pdf.toxic).mean() >= 0.93
    )
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.6


def test_interaction_search_peak_memory_stays_near_sample_size():
    examples = RaggedArray(
        np.tile(np.arange(100, dtype=np.int32), 2000), np.arange(0, 200_001, 100)
    )
    informative_mask = np.zeros(100, bool)
    labels = np.arange(2000) % 2
    config = toxicity.TrainingConfig(batch_size=32)
    tracemalloc.start()
    selected_mask = toxicity._add_interaction_terms(
        informative_mask, examples, labels, np.full(2000, 0.5), config
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert not selected_mask.any() and peak_bytes < 1.5 * examples.values.nbytes


def test_model_is_fitted_outside_driver_process(spark, monkeypatch):
    model_class = toxicity.FactorizationMachine

    def fit_with_pid_as_bias(terms, examples, labels, config):
        weights = np.zeros(len(terms))
        factors = np.zeros((len(terms), config.rank))
        return model_class(terms, np.array([float(os.getpid())]), weights, factors)

    monkeypatch.setattr(toxicity, "_fit", fit_with_pid_as_bias)
    train_df = documents(
        spark, [(n, generate_text(n, 5), n % 2) for n in range(10)], ", toxic int"
    )
    [fit_pid] = toxicity.train(train_df, train_df.select("doc_id", "toxic")).bias
    assert fit_pid.is_integer() and fit_pid not in (0, os.getpid())
