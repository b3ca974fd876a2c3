import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from costward.llm import queries
from costward.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from costward.llm.tokenizing import get_tokenizer_path
from costward.sources.dataset import read_table
from costward.workspace import create_local_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    reference_token_ids,
    make_edge_case_rows,
    with_conflicting_columns,
)

VOCABULARY = queries.BYTE_LEVEL_VOCABULARY


def plan_and_expand_sequences(lengths, capacity):
    plan = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(length_counts.elements())
        for length_counts, repeats in plan
        for _ in range(repeats)
    ]


def reference_packing(lengths, capacity):
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        free_space = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in itertools.combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= free_space
        ]
        if pairs and len(sequence) > 1:
            remaining = sorted([*remaining, sequence[-1]], reverse=True)
            sequence[-1:] = pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            for length in pair:
                remaining.remove(length)
        sequences.append(sorted(sequence))
    return sequences


def expected_chunks(rows, capacity):
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(VOCABULARY, [text for _, text in rows])
    ):
        ids = np.array([*ids, 0], "<u4")
        bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        for piece_index, (start, end) in enumerate(itertools.pairwise(bounds)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def sequence_lengths(pieces):
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return token_counts


def test_replaces_shortest_piece_with_better_fitting_pair():
    assert plan_and_expand_sequences([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@pytest.mark.parametrize("seed", range(20))
def test_histogram_based_plan_matches_sequential_packing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 41), rng.randint(1, 25)), k=90)
    assert plan_and_expand_sequences(lengths, 40) == reference_packing(lengths, 40)
    assert sorted(itertools.chain(*plan_and_expand_sequences(lengths, 40))) == sorted(
        lengths
    )


def test_splits_packs_and_assembles_edge_case_documents(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), ["piece", "length", "ids"]
    )
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, get_tokenizer_path(VOCABULARY), 0, 64), 64
    ).cache()
    pieces = packed_df.collect()
    assert sort_rows(row[:5] for row in pieces) == sort_rows(
        expected_chunks(make_edge_case_rows(), 64)
    )
    assert max(sequence_lengths(pieces).values()) == 64
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in pieces
    )


def test_pack_pieces_follows_plan_and_preserves_columns(spark):
    lengths = [7] * 300 + random.Random(0).choices(range(1, 31), k=500)
    pieces_df = create_local_df(
        spark, [[length] for length in lengths], "length bigint"
    ).repartition(4)
    packed_rows = pack_pieces(
        with_conflicting_columns(pieces_df, ["offset", "rank", "lane"]), 30
    ).collect()
    token_counts = sequence_lengths(packed_rows)
    assert [token_counts[i] for i in range(len(token_counts))] == list(
        map(sum, plan_and_expand_sequences(lengths, 30))
    )
    assert {(row.rank, row.lane, row["a.b"]) for row in packed_rows} == {("mine",) * 3}


@pytest.mark.parametrize("length", [None, 0, 31])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length of 1 to 30"):
        pack_pieces(create_local_df(spark, [[3], [length]], "length bigint"), 30)


def test_empty_input_returns_no_rows(spark):
    pieces_df = tokenize_and_split(
        documents(spark, []), get_tokenizer_path(VOCABULARY), 0
    )
    assert pack_pieces(pieces_df).collect() == []


def test_dataset_sequence_count_is_near_lower_bound(spark, medium_dataset):
    rows = (
        read_table(spark, medium_dataset, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_chunks(rows, 2048)
    ]
    pieces = queries.packed_pieces(spark, medium_dataset).collect()
    assert sort_rows(row[:5] for row in pieces) == sort_rows(expected)
    token_counts = sequence_lengths(pieces)
    assert max(token_counts.values()) == 2048
    assert len(token_counts) <= 1.01 * token_counts.total() / 2048
