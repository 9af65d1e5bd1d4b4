"""Test language identification on held-out documents and mixed-language texts."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, documents, generate_words
from tests.support import collect_sorted_rows, get_sample_data_dir
from tillhouse.llm.jobs import document_languages
from tillhouse.llm.language import fit_language_model
from tillhouse.llm.viterbi import viterbi_decode

SYLLABLES = {
    "de": "sch ung ein keit über zu ich ä",
    "el": "τα ου και με σε πο",
    "en": "th er an ing wh ly ou ed",
    "ru": "ст но ка ов ени при",
}


def generate_phrase(lang, seed, num_words):
    return " ".join(generate_words(seed, num_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, generate_phrase(lang, 0, 800)) for lang in SYLLABLES] + [
        (None, "x"),
        ("en", None),
        ("en", ""),
    ]
    return fit_language_model(spark.createDataFrame(rows, "lang string, text string"))


@pytest.mark.parametrize("penalty", [0, 0.7, 2, 100])
def test_viterbi_finds_optimal_path(penalty):
    offsets = np.cumsum([0, 5, 0, 1, 7, 7, 2, 0])
    scores = np.random.default_rng(1).normal(size=(3, offsets[-1]))
    scores[0, ::4] = -np.inf
    labels = viterbi_decode(scores, offsets, penalty)
    for start, end in pairwise(offsets):
        path_scores = {
            path: scores[path, range(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(labels[start:end]) == max(path_scores, key=path_scores.get)


def test_accuracy_on_held_out_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    result_pdf = (
        document_languages(spark, data_dir).toPandas().merge(labels_df.toPandas())
    )
    assert len(result_pdf) == 1000 and result_pdf.score.between(0, 1).all()
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.98


def test_spans_split_on_language_changes_but_ignore_isolated_word(spark, model):
    segments = [
        ("en", f"{generate_phrase('en', 1, 40)} zu {generate_phrase('en', 2, 40)}"),
        ("ru", "но"),
        ("de", generate_phrase("de", 3, 20)),
        ("el", generate_phrase("el", 4, 5).upper()),
    ]
    text = "  " + "\n".join(phrase for _, phrase in segments)
    result = model.identify(documents(spark, [(1, text)])).first()
    assert [
        (span.lang, text[span.start : span.end]) for span in result.spans
    ] == segments
    assert result.lang_pred == "en"
    assert result.score == sum(map(str.isalpha, segments[0][1])) / sum(
        map(str.isalpha, text)
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, "ening the"),
        (1, None),
        (2, ""),
        (3, "12 + ½ ́"),
        (4, "кано"),
        (4, "кано"),
    ]
    rows += [(5, generate_phrase("de", 5, 60_000)), (6, "ไทย")]
    result_df = model.identify(documents(spark, rows, clashing=True))
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "lang_pred"]
    *actual, unseen_script_row = collect_sorted_rows(
        result_df.select("doc_id", "lang_pred", "score")
    )
    undetermined = [(n, "und", 0) for n in (1, 2, 3)]
    assert actual == [
        (None, "en", 1),
        *undetermined,
        (4, "ru", 1),
        (4, "ru", 1),
        (5, "de", 1),
    ]
    assert unseen_script_row[1] in SYLLABLES


def test_language_ties_are_broken_alphabetically(spark, model):
    result = model.identify(documents(spark, [(1, "кано τατα")])).first()
    assert (result.lang_pred, result.score) == ("el", 0.5)


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(spark.createDataFrame([], "lang string, text string"))
    result = model.identify(documents(spark, [(1, "some words")])).first()
    assert (result.lang_pred, result.score, result.spans) == ("und", 0, [])
