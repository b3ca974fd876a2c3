import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from costward.llm import crf, queries
from costward.llm.toxicity import score_toxicity, train_toxicity_model
from costward.sources.dataset import read_table
from costward.workspace import create_local_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Made-up insults.
INSULTS = ["grömble", "snarfwit", "plonkish"]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, generate_text(i, 60)) for i in range(100, 400)]
    for i in range(400, 460):
        rows.append(
            (i, f"{generate_text(i, 30)} {INSULTS[i % 3]} {generate_text(i + 500, 30)}")
        )
    # Many near-duplicates of a toxic document must not cause its benign words to score as toxic.
    rows += [
        (i, f"{generate_text(1, 400)} {INSULTS[0]} {INSULTS[1]} {i}")
        for i in range(460, 520)
    ]
    label_rows = [(doc_id, int(doc_id >= 400)) for doc_id, _ in rows]
    label_rows += [(0, 0), (1, 0), (90, 0), (400, 0), (None, 1), (2, None), (7_000, 1)]
    docs_df = with_conflicting_columns(
        documents(spark, rows + make_edge_case_rows()), ["toxic", "weight"]
    )
    return train_toxicity_model(
        docs_df, with_conflicting_columns(labels(spark, label_rows), ["text"])
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 9.0])
def test_forward_backward_matches_brute_force_enumeration(monkeypatch, coupling):
    monkeypatch.setattr(crf, "_LANE_LENGTH", 3)
    scores = np.random.default_rng(0).normal(-coupling, 2, 13)
    is_first = np.isin(np.arange(13), [0, 1, 10])
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=13)))
    continues_span = tag_sequences * np.roll(tag_sequences, 1, axis=1) * ~is_first
    potentials = np.exp(tag_sequences @ scores + coupling * continues_span.sum(axis=1))
    posterior = crf.forward_backward(scores, is_first, coupling)
    assert posterior.log_partition == pytest.approx(np.log(potentials.sum()))
    assert posterior.tagged == pytest.approx(
        potentials @ tag_sequences / potentials.sum()
    )
    assert posterior.continued == pytest.approx(
        potentials @ continues_span / potentials.sum()
    )


def test_crf_learns_word_is_toxic_only_next_to_insult():
    neutral, insult, pronoun = range(3)
    tokens = np.tile([neutral, pronoun, insult, neutral, pronoun, neutral], 50)
    tags = np.tile([False, True, True, False, False, False], 50)
    is_first = np.arange(len(tokens)) % 6 == 0
    crf_model = crf.fit_chain_model(
        np.array([[-1], [0], [1]]), tokens, tags, is_first, penalty=0.01
    )
    scores = crf_model.scores(np.array([[-1], [0], [1]]))[tokens]
    marginals = crf.forward_backward(scores, is_first, crf_model.coupling).tagged
    assert marginals == pytest.approx(tags.astype(float), abs=0.05)


def test_toxic_spans_locate_insults_at_any_offset(spark, model):
    texts = [
        "👩 é “GRÖMBLE”, snarfwit! ba ce plonkish",
        f"{generate_text(3, 30_000)} {'snarfwit ba ' * 40}",
    ]
    short_doc, long_doc = sorted(
        score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert [texts[0][start:end] for start, end in short_doc.toxic_spans] == [
        "GRÖMBLE”, snarfwit",
        "plonkish",
    ]
    assert [texts[1][start:end] for start, end in long_doc.toxic_spans] == [
        "snarfwit"
    ] * 40
    assert 0.5 < short_doc.score <= 1 and 0.5 < long_doc.score <= 1


def test_edge_case_rows_are_non_toxic_and_keep_input_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), ["score"]
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(
        0 <= row.score < 0.5 and not row.toxic_spans and row["a.b"]
        for row in scored_rows
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity_model(documents(spark, []), labels(spark, []))
    scored_rows = score_toxicity(
        documents(spark, [(1, None), (2, INSULTS[0])]), model
    ).collect()
    assert [0 <= row.score < 0.5 for row in scored_rows] == [True, True]


def test_held_out_documents_are_classified_without_label_leakage(
    spark, medium_dataset, tmp_path
):
    labels_df = read_table(spark, medium_dataset, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - labels_df.toxic).otherwise(labels_df.toxic)
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dataset}/documents.parquet")
    scored_rows = sorted(queries.toxicity_scores(spark, medium_dataset).collect())
    assert scored_rows == sorted(
        queries.toxicity_scores(spark, str(tmp_path)).collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    true_labels = dict(labels_df.select("doc_id", "toxic").collect())
    for label, min_recall in [(0, 0.98), (1, 0.8)]:
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
