import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from costward.llm.queries import BYTE_LEVEL_VOCABULARY
from costward.llm.tokenizing import get_tokenizer_path
from costward.workspace import materialize_as_table, create_local_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def write_corpus(spark, data_dir, rows, labels):
    extra_columns = {
        name: F.lit("mine") for name in ("score", "kept_text", "count", "length")
    }
    text_length = F.length("text").cast("bigint")
    docs_df = documents(spark, rows).withColumns(
        {"n_chars": text_length, **extra_columns}
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    passage = generate_text(50, 80)
    original = generate_text(51, 3_000)
    # "snarfwit" is a made-up toxic term for this test.
    rows = [
        (i, generate_text(i, 40) + " snarfwit" * 2 * (i >= 200))
        for i in range(100, 230)
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in rows]
    rows += [(i, f"{generate_text(i, 40)}\nA shared footer") for i in (300, 301)]
    rows += [(400, original), (401, f"{original} more")]
    rows += [(i, f"{generate_text(i, 90)} {passage}") for i in (500, 501)]
    docs_df = write_corpus(spark, tmp_path, rows + make_edge_case_rows(), labels)

    affected_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_as_table(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == docs_df.dtypes
        affected_ids.append(
            {row.doc_id for row in docs_df.exceptAll(output_df).collect()}
        )
        docs_df = output_df
    blank_or_duplicate_ids = {1, 2, 3, None, 90}
    assert affected_ids == [
        set(range(200, 230)),
        {301},
        {401} | blank_or_duplicate_ids,
        {501},
    ]

    remaining_rows = docs_df.collect()
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in remaining_rows
    )
    pieces = (
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
        .orderBy("piece")
        .collect()
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_VOCABULARY))
    for row in (row for row in remaining_rows if row.doc_id != 90):
        ids = np.frombuffer(
            b"".join(p.ids for p in pieces if p.doc_id == row.doc_id), "<u4"
        )
        assert tokenizer.decode(ids[:-1].tolist(), skip_special_tokens=False) == (
            row.text or ""
        )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "a b c"), (2, "A B C")], [1])]
)
def test_pipeline_handles_empty_labels_or_documents(spark, tmp_path, rows, expected):
    write_corpus(spark, tmp_path, rows, [])
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == expected
