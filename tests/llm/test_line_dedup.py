import numpy as np
import pytest

from costward.duckdb_sql import load_query_sql
from costward.llm import queries
from costward.llm.cuckoo import CuckooFilter
from costward.llm.line_dedup import deduplicate_lines, line_keys
from costward.llm.line_index import LineIndex
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "n_lines", "n_dropped", "kept_text"]


def expected_result(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    first_doc_ids = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        for line in text.split("\n"):
            if len(normalize(line)) >= 10:
                first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None or first_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def assert_deduplicates(spark, rows, index):
    actual = (
        deduplicate_lines(documents(spark, rows), index)
        .select(*RESULT_COLUMNS)
        .collect()
    )
    assert sort_rows(actual) == sort_rows(expected_result(rows))


def count_filter_entries(index):
    filters = [CuckooFilter.from_bytes(row.slots) for row in index.filters.collect()]
    return sum(np.count_nonzero(cuckoo_filter.slots) for cuckoo_filter in filters)


@pytest.mark.parametrize("room", [14_000, 4_000])
def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion(room):
    keys = np.arange(10_000)
    absent_keys = np.arange(10_000, 110_000)
    cuckoo_filter = CuckooFilter.with_room_for(room)
    cuckoo_filter.insert(np.append(keys, keys[:4_000]))
    cuckoo_filter = CuckooFilter.from_bytes(cuckoo_filter.to_bytes())
    assert (cuckoo_filter.count(keys) >= 1 + (keys < 4_000)).all()
    assert np.count_nonzero(cuckoo_filter.count(absent_keys)) < 60
    cuckoo_filter.delete(keys)
    assert cuckoo_filter.count(keys[:4_000]).all()
    cuckoo_filter.delete(keys[:4_000])
    assert not cuckoo_filter.slots.any()
    with pytest.raises(KeyError):
        cuckoo_filter.delete(keys[:1])


def test_drops_lines_seen_in_earlier_documents_for_edge_cases(spark):
    footer = "A shared footer"
    long_text = "\n".join(f"line number {i}" for i in range(20_000))
    rows = make_edge_case_rows() + [
        (21, f"{footer}\nnine char\nten chars!\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n{footer}"),
        *[
            (
                22,
                f" \t{footer.upper()}\r\nnine char\nten chars!\nééééééééé\néééééééééé\n\n",
            )
        ]
        * 2,
        (22, f"another text\n{footer}\n{footer}"),
        (23, footer),
        (None, footer),
        (24, long_text),
        (25, f"{long_text}\nits own last line"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), ["dropped", "key", "owner", "N_LINES"]
    )
    actual = deduplicate_lines(docs_df).collect()
    assert sort_rows(
        [row[name] for name in RESULT_COLUMNS] for row in actual
    ) == sort_rows(expected_result(rows))
    assert {(row.dropped, row.owner, row.text_key) for row in actual} == {("mine",) * 3}


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rows = [
        (i, f"{generate_text(i, 9)}\n{generate_text(99 + i // 2, 9)}\nOn every page")
        for i in range(40)
    ]
    initial_index = LineIndex.build(line_keys(documents(spark, rows[5:])))
    after_insert = initial_index.insert(line_keys(documents(spark, rows[:8])))
    assert after_insert.generation == 1
    assert_deduplicates(spark, rows, after_insert)

    after_insert.save(str(tmp_path))
    deletes_df = documents(spark, [*rows[:5], (999, "never inserted")])
    after_delete = (
        LineIndex.load(spark, str(tmp_path)).delete(deletes_df).delete(deletes_df)
    )
    assert after_delete.generation == 3
    assert_deduplicates(spark, rows[5:], after_delete)
    assert (
        count_filter_entries(after_delete)
        == count_filter_entries(initial_index)
        < count_filter_entries(after_insert)
    )


def test_empty_index_is_rebuilt_when_capacity_is_exceeded(spark):
    empty_index = LineIndex.build(line_keys(documents(spark, [])))
    assert_deduplicates(spark, [], empty_index)
    rows = [(1, "On every page"), (2, "On every page")]
    assert_deduplicates(
        spark, rows, empty_index.insert(line_keys(documents(spark, rows)))
    )


def test_dataset_deduplication_matches_sql(spark, medium_dataset):
    query = queries.deduplicated_lines
    assert_matches_sql(
        query(spark, medium_dataset), load_query_sql(query), medium_dataset
    )
