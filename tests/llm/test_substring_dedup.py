import random

import numpy as np

from costward.llm import queries
from costward.llm.chunking import GEAR, MAX_CHUNK_WORDS, chunk_text, gear_hashes
from costward.llm.substring_dedup import deduplicate_substrings
from costward.sources.dataset import read_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def remove_text_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def word_ngrams(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def test_gear_hashes_match_bytewise_rolling_hash():
    data = np.frombuffer(random.Random(0).randbytes(200), np.uint8)
    expected = [0]
    for byte in data:
        expected.append(((expected[-1] << 1) + int(GEAR[byte])) % 2**16)
    assert gear_hashes(data).tolist() == expected


def test_insertion_changes_only_adjacent_chunks():
    prefix = generate_text(1, 2_000)
    suffix = generate_text(2, 2_000)
    original = chunk_text(f"{prefix} {suffix}".encode())
    modified = chunk_text(f"{prefix} three more words {suffix}".encode())
    assert (
        len(set(original.digests) - set(modified.digests))
        <= 6
        < 500
        < len(original.digests)
    )
    assert set(np.diff(original.word_bounds)) == set(range(1, MAX_CHUNK_WORDS + 1))


def test_removes_fifty_word_duplicates_and_keeps_short_ones(spark):
    rng, rows = random.Random(0), []
    passages = [generate_text(seed, 50) for seed in range(150)]
    passages += [" ".join(rng.choices("abcdefghijklmnop", k=50)) for _ in range(150)]
    passages += [generate_text(seed, 15) for seed in range(150, 250)]
    for doc_id, passage in enumerate(passages * 2):
        padding = [
            generate_text(1_000 + 2 * doc_id + side, rng.choice([0, 3, 40]))
            for side in (0, 1)
        ]
        rows.append((doc_id, f"{padding[0].replace('a', 'ä')} {passage}\n{padding[1]}"))
    for row in deduplicate_substrings(documents(spark, rows)).collect():
        passage = passages[row.doc_id % len(passages)]
        assert row.kept_text == remove_text_spans(row.text, row.removed_spans)
        assert (row.n_shared_words > 0) == (len(passage.split()) == 50)
        if row.doc_id < len(passages) or len(passage.split()) < 20:
            assert row.kept_text == row.text
        else:
            assert all(
                row.text[start:end].strip() in passage
                for start, end in row.removed_spans
            )
            assert (
                20
                <= row.n_removed_words
                == len(row.text.split()) - len(row.kept_text.split())
            )


def test_preserves_edge_cases_and_removes_duplicates_across_and_within_documents(spark):
    passage = generate_text(7, 100)
    duplicate_rows = [
        (200, generate_text(1, 30_000)),
        (None, f"{passage} {passage}"),
        (201, "again " * 5_000),
    ]
    docs_df = documents(
        spark, [*make_edge_case_rows(), (None, generate_text(2, 60)), *duplicate_rows]
    )
    docs_df = with_conflicting_columns(docs_df, ["borrowed", "kept_text"])
    actual = deduplicate_substrings(docs_df).collect()
    modified_texts = {
        row.doc_id: row.kept_text for row in actual if row.kept_text != (row.text or "")
    }
    assert len(actual) == len(make_edge_case_rows()) + 4
    assert {row.borrowed for row in actual} == {"mine"}
    assert modified_texts.keys() == {200, None, 201}
    assert modified_texts[200] == "" and len(modified_texts[201].split()) <= 20
    assert (
        modified_texts[None].startswith(passage)
        and len(modified_texts[None].split()) <= 130
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []


def test_dataset_deduplication_removes_long_duplicates_and_keeps_unique_text(
    spark, medium_dataset
):
    texts = dict(
        read_table(spark, medium_dataset, "documents")
        .select("doc_id", "text")
        .collect()
    )
    seen_ngrams = set()
    for row in sorted(queries.deduplicated_substrings(spark, medium_dataset).collect()):
        words = texts.pop(row.doc_id).split()
        short_ngrams = word_ngrams(words, 8)
        long_ngrams = word_ngrams(words, 50)
        if not seen_ngrams.isdisjoint(long_ngrams):
            assert row.n_removed_words >= 20
        if seen_ngrams.isdisjoint(short_ngrams) and len(set(short_ngrams)) == len(
            short_ngrams
        ):
            assert row.n_removed_chars == 0
        seen_ngrams.update(short_ngrams, long_ngrams)
    assert not texts
