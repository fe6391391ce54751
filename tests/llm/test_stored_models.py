"""Test that classifier predictions are unchanged after save and load. All texts are synthetic."""

import pytest

from stowage.llm.language import LanguageModel, train_language_model
from stowage.llm.quality import QualityModel, train_quality_model
from stowage.llm.stored_models import load_model, save_model
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support.compare import assert_rows_equal


@pytest.fixture
def documents(frame):
    classes = [("aa", 1), ("bb", 0)] * 9
    texts = [
        (generate_text(seed, 40, lang), lang, label)
        for seed, (lang, label) in enumerate(classes)
    ]
    texts += [(text, None, None) for text in EDGE_CASE_TEXTS]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    return frame(f"{DOCUMENT_SCHEMA}, lang string, quality int", *rows)


@pytest.mark.parametrize("learned_from", ["true", "false"])
def test_language_model_round_trips_with_and_without_training_data(
    spark, documents, tmp_path, learned_from
):
    model = train_language_model(documents.filter(learned_from))
    model_dir = str(tmp_path / "model")
    save_model(spark, model, model_dir)
    loaded_model = load_model(spark, LanguageModel, model_dir)
    expected = documents.select("doc_id", model.identify()).collect()
    assert_rows_equal(
        documents.select("doc_id", loaded_model.identify()).collect(), expected
    )


def test_quality_model_round_trips_and_fails_to_load_as_another_type(
    spark, documents, tmp_path
):
    model = train_quality_model(documents, documents)
    model_dir = str(tmp_path / "model")
    save_model(spark, model, model_dir)
    loaded_model = load_model(spark, QualityModel, model_dir)
    expected = documents.select("doc_id", model.score()).collect()
    assert_rows_equal(
        documents.select("doc_id", loaded_model.score()).collect(), expected
    )
    with pytest.raises(ValueError, match="holds no LanguageModel"):
        load_model(spark, LanguageModel, model_dir)
