import random

import numpy as np
import pytest

from creditloom.llm import queries
from creditloom.llm.language_id import fit_language_model, fit_svm, identify_languages
from creditloom.runtime import create_local_df
from creditloom.sources.tables import read_table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

# Synthetic languages with real language codes. Languages in a family share most syllables.
SYLLABLES = {
    "da": "ske og het ik en øj",
    "nb": "ske og het ik en øy",
    "sv": "ske och het ik en ä",
    "es": "la do que ra ción ñ",
    "pt": "la do que ra ção nh",
    "zh": "的 是 不 了 人 我",
}


def create_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "lang string, text string")
    )


def collect_predictions(spark, model, texts) -> list[tuple]:
    predictions_df = identify_languages(documents(spark, enumerate(texts)), model)
    return [row[1:] for row in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_text(rng, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(90)
    ]
    rows += [rows[0]] * 300 + [(None, "no label"), ("xx", None), ("xx", "123")]
    return fit_language_model(create_labelled_df(spark, rows), max_examples=30)


def test_fits_svms_between_and_within_language_families(model):
    assert model.families == {
        "germanic": ("da", "nb", "sv"),
        "romance": ("es", "pt"),
        "zh": ("zh",),
    }
    assert len(model.machines) == len(model.weights) == 3 + 3 + 1


def test_classifies_unseen_texts_in_closely_related_languages(spark, model):
    rng = random.Random(1)
    langs = list(SYLLABLES) * 20
    predictions = collect_predictions(
        spark, model, [generate_text(rng, 40, SYLLABLES[lang]) for lang in langs]
    )
    assert [lang for _, lang, _ in predictions] == langs
    assert all(lang in model.families[family] for family, lang, _ in predictions)
    assert all(0.25 < score <= 1 for *_, score in predictions)


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    rng = random.Random(2)
    long_text = generate_text(rng, 3000, SYLLABLES["da"]) + generate_text(
        rng, 200_000, SYLLABLES["pt"]
    )
    predictions = collect_predictions(spark, model, [None, "", "12 ?! 😀", long_text])
    assert predictions[:3] == [("und", "und", 0.0)] * 3 and predictions[3][1] == "pt"
    assert collect_predictions(spark, model, []) == []
    invalid_ids_df = documents(spark, [(1, "a"), (1, "a"), (None, "a")])
    assert identify_languages(invalid_ids_df, model).count() == 3


def test_handles_single_language_and_empty_training_sets(spark):
    single_language_model = fit_language_model(
        create_labelled_df(spark, [("da", "ske og")])
    )
    assert collect_predictions(spark, single_language_model, ["anything"]) == [
        ("germanic", "da", 1.0)
    ]
    empty_model = fit_language_model(create_labelled_df(spark, []))
    assert collect_predictions(spark, empty_model, ["anything"]) == [
        ("und", "und", 0.0)
    ]


def test_svm_solver_maximizes_margin():
    points = np.array([[2.0, 0.0], [3.0, 5.0], [-2.0, 0.0], [-4.0, 1.0]])
    assert fit_svm(points, np.array([1, 1, -1, -1]), cost=10) == pytest.approx(
        [0.5, 0], abs=0.03
    )


def test_document_languages_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir)
    rows = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == 200 and len(is_correct) > 50 and np.mean(is_correct) >= 0.9
