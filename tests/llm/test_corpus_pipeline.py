"""End-to-end tests on a synthetic corpus with toxic text, duplicate documents and duplicate spans."""

import hashlib
import random
from itertools import pairwise

import pytest

import corpus_pipeline
from creditloom.runtime import create_local_df, materialize
from creditloom.sources.tables import write_table
from tests.llm.corpus import apply_random_edits, generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC = range(100, 140)
COPIES = (200, 201)
QUOTING = 202
BLANK = (203, 204)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(0)
    texts = {
        doc: generate_text(rng, rng.choice([40, 150, 300])) for doc in range(1, 100)
    }
    texts |= {0: generate_text(rng, 5000), 1: generate_text(rng, 300)} | dict(
        zip(BLANK, (None, ""))
    )
    texts |= {
        doc: f"{generate_text(rng, 50)} snarfwit {generate_text(rng, 50)} grumpok"
        for doc in TOXIC
    }
    texts |= dict(zip(COPIES, (texts[1], apply_random_edits(rng, texts[1], 2))))
    return texts | {QUOTING: f"{'Own words. ' * 30}<{texts[0][-700:]}> The end."}


@pytest.fixture(scope="module")
def stages(spark, texts, tmp_path_factory) -> list[dict]:
    """Return the pipeline input and each stage's output as rows keyed by ``doc_id``."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [(doc, int(doc in TOXIC)) for doc in range(130)]
    write_table(create_local_df(spark, labels, LABELS_SCHEMA), data_dir, "labels")
    rows = [
        (
            doc,
            text,
            ("en", "de", None)[doc % 3],
            ("web", None)[doc % 2],
            text and len(text) or None,
        )
        for doc, text in texts.items()
    ]
    rows += [rows[5], (None, "no id", "en", "web", 5)]
    results = [with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(
        after.dtypes == before.dtypes for before, after in pairwise(results[:-1])
    )
    assert results[-1].count() == results[-1].select("doc_id").distinct().count()
    return [{row.doc_id: row for row in result.collect()} for result in results]


def test_filters_remove_only_toxic_and_duplicate_content(stages):
    raw, non_toxic, deduplicated, span_deduplicated, *_ = stages
    assert raw.keys() - non_toxic.keys() == set(TOXIC)
    assert non_toxic.keys() - deduplicated.keys() == {*COPIES, None}
    assert [
        doc for doc in deduplicated if span_deduplicated[doc].text != raw[doc].text
    ] == [QUOTING]
    assert span_deduplicated[QUOTING].text == f"{'Own words. ' * 30}<> The end."
    assert span_deduplicated[QUOTING].n_chars == len(span_deduplicated[QUOTING].text)


def test_mixing_downsamples_and_remaining_documents_are_encoded(stages):
    *_, span_deduplicated, mixed, encoded = stages
    assert mixed.keys() < span_deduplicated.keys() - set(BLANK)
    word_counts = [
        sum(len((row.text or "").split()) for row in rows.values())
        for rows in stages[3:5]
    ]
    assert word_counts[1] >= 0.8 * word_counts[0]
    assert {doc: row.decoded_sha256 for doc, row in encoded.items()} == {
        doc: hashlib.sha256(row.text.encode()).hexdigest() for doc, row in mixed.items()
    }


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        write_table(create_local_df(spark, [], schema), str(tmp_path), name)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns[:2] == ["doc_id", "token_ids"]
