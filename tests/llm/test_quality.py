"""Test the quality classifier's components and its accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, documents, generate_words
from tests.support import collect_sorted_rows, get_sample_data_dir
from tillhouse.llm.jobs import quality_scores
from tillhouse.llm.network import fit_temperature, fit_mlp
from tillhouse.llm.quality import fit_quality_model
from tillhouse.llm.random_indexing import fit_context_vectors, pool_vectors


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    data_dir = get_sample_data_dir("sf0.1")
    scored_pdf = quality_scores(spark, data_dir).toPandas()
    assert len(scored_pdf) == scored_pdf.doc_id.nunique() == 10_000
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.5)).all()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        spark.read.parquet(f"{data_dir}/labels.parquet").toPandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.97
    assert ((held_out_pdf.score - held_out_pdf.quality) ** 2).mean() < 0.01


def test_words_with_same_context_get_same_vector(spark):
    texts = [
        "a cat sleeps",
        "a dog sleeps",
        "we sell bolts cheaply",
        "we sell bolts cheaply",
    ]
    docs_df = documents(spark, enumerate(texts))
    vectors = fit_context_vectors(docs_df)
    cat, dog, bolts, blank = pool_vectors(
        pa.array(["cat", "dog", "bolts", " "]), vectors
    )[:, :32]
    assert cat @ dog == pytest.approx(1) and cat @ bolts < 0.6 and not blank.any()
    assert np.array_equal(vectors, fit_context_vectors(docs_df.coalesce(1)))


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_mlp(points[:2000], labels[:2000])
    assert (
        (network.probabilities(points[2000:]) >= 0.5) == labels[2000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows_and_labels(spark):
    positive_rows = [(n, " ".join(generate_words(n, 80))) for n in range(40)]
    negative_rows = [(n, "$$$ ".join(generate_words(n, 80))) for n in range(40, 80)]
    edge_case_rows = [
        (None, positive_rows[0][1]),
        positive_rows[0],
        (90, None),
        (91, ""),
        (92, " "),
        (93, "la " * 400_000),
    ]
    labels = [(n, int(n < 40)) for n in range(80)] + [
        (0, 1),
        (None, 0),
        (90, None),
        (91, 7),
        (99, 0),
    ]
    docs_df = documents(
        spark, positive_rows + negative_rows + edge_case_rows, clashing=True
    )
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, quality int"),
        max_examples=60,
    )

    scored_df = model.score(docs_df)
    assert scored_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "predicted"]
    rows = collect_sorted_rows(scored_df.select("doc_id", "score"))
    scores = dict(rows)
    assert len(rows) == 86 and all(0 <= score <= 1 for score in scores.values())
    assert [scores[n] >= 0.5 for n in range(80)] == [True] * 40 + [False] * 40
    assert scores[None] == pytest.approx(scores[0])
    assert [scores[91], scores[92]] == pytest.approx([scores[90]] * 2)
    filtered_rows = collect_sorted_rows(
        model.keep_good(docs_df).select("doc_id", "score")
    )
    assert filtered_rows == [
        (doc_id, "score") for doc_id, score in rows if score >= 0.5
    ]


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([1, 1, 1], 0.8), ([0], 1 / 3)]
)
def test_mlp_falls_back_to_smoothed_prior_when_a_class_is_missing(labels, expected):
    network = fit_mlp(np.ones((len(labels), 4)), np.array(labels))
    assert network.probabilities(np.eye(4)) == pytest.approx(expected)
