from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from costward.llm import language_id, queries
from costward.llm.language_id import identify_languages, train_language_model
from costward.llm.svm import OneVsOneClassifier
from costward.sources.dataset import read_table
from costward.workspace import create_local_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic languages using real language codes: three differ by one letter, two differ by more.
CHAR_SUBSTITUTIONS = {
    "da": ("o", "ø"),
    "sv": ("o", "ö"),
    "nb-NO": ("o", "å"),
    "ru": ("aeiou", "аеиоу"),
}
CHAR_SUBSTITUTIONS["invented"] = ("bcdfgh", "βψδφγη")


def generate_language_text(language, seed, n_words):
    return generate_text(seed, n_words).translate(
        str.maketrans(*CHAR_SUBSTITUTIONS[language])
    )


def corpus(spark, languages):
    rows = [
        (generate_language_text(lang, seed, 80), lang)
        for lang in languages
        for seed in range(30)
    ]
    rows += [(None, "da"), ("12 34", "digits"), (generate_text(1, 9), None)] + rows[
        :1
    ] * 50
    return with_conflicting_columns(
        create_local_df(spark, rows, "text string, lang string"), ["draw"]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(corpus(spark, CHAR_SUBSTITUTIONS))


def test_distinguishes_languages_within_a_family(spark, model):
    pair_counts = {
        name: len(classifier.pairs) for name, classifier in model.tournaments.items()
    }
    assert pair_counts == {"*": 3, "germanic": 3, "slavic": 0, "(invented)": 0}
    rows = [
        (generate_language_text(lang, seed, 60), lang)
        for lang in CHAR_SUBSTITUTIONS
        for seed in range(100, 110)
    ]
    rows.append(
        (
            f"{generate_language_text('da', 1, 2_000)} {generate_language_text('ru', 2, 30_000)}",
            "ru",
        )
    )
    docs_df = create_local_df(spark, rows, "text string, lang string")
    predictions = identify_languages(docs_df, model).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs_df = documents(spark, [*make_edge_case_rows(), (99, "12 ½ ? 👩")])
    predictions = identify_languages(
        with_conflicting_columns(docs_df, ["score"]), model
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) + 1
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (CHAR_SUBSTITUTIONS if has_letter else ["und"])
        assert 0 <= row.score <= has_letter
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("languages", "answer"), [([], ("und", 0)), (["sv"], ("sv", 1))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(spark, languages, answer):
    assert train_language_model(corpus(spark, languages)).identify("any text") == answer


def test_per_language_sample_size_is_unaffected_by_duplicates(spark):
    doc_counts = {"da": 200, "sv": 21, "ru": 3}
    rows = [
        (generate_language_text(lang, seed, 9), lang)
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    rows += rows[-1:] * 2_000 + rows[:1] * 2_000 + [(None, "ru"), ("no language", None)]
    docs_df = create_local_df(spark, rows, "text string, lang string")
    sampled_rows = language_id.sample_by_language(docs_df, 20).collect()
    assert Counter(row.lang for row in sampled_rows) == {"da": 20, "sv": 20, "ru": 3}
    assert sorted(
        language_id.sample_by_language(docs_df.distinct(), 20).collect()
    ) == sorted(sampled_rows)


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MACHINES", 5)
    with pytest.raises(ValueError, match="machines"):
        train_language_model(corpus(spark, CHAR_SUBSTITUTIONS))


@pytest.mark.parametrize(("margins", "winner"), [([1, -1, 3], "b"), ([0, 0, 0], "a")])
def test_vote_ties_break_by_margin_then_class_order(margins, winner):
    classifier = OneVsOneClassifier(
        list("abc"), np.array([(0, 1), (0, 2), (1, 2)]), np.eye(3)
    )
    assert classifier.winner(np.array(margins))[0] == winner


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dataset, tmp_path
):
    docs_df = read_table(spark, medium_dataset, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    masked_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(docs_df.lang)
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    true_labels = dict(docs_df.select("doc_id", "lang").collect())
    predictions = queries.predicted_languages(spark, str(tmp_path)).collect()
    assert len(predictions) == len(true_labels) and all(
        row.lang_pred != "xx" for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
