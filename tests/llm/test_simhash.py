import random

import pytest
import xxhash
from pyspark.sql import functions as F

from costward.llm import anchors, components, queries
from costward.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from costward.sources.dataset import read_table
from costward.workspace import create_local_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return component_by_node


def group_by_hamming_distance(values, max_distance):
    pairs = (
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return connected_components(values, pairs)


def expected_groups(rows):
    doc_hashes = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = group_by_hamming_distance({simhash for _, simhash in doc_hashes}, 3)
    for doc_id, simhash in doc_hashes:
        member_ids = [
            other_id
            for other_id, other_hash in doc_hashes
            if other_hash in groups[simhash] and other_id is not None
        ]
        yield doc_id, simhash, min(member_ids, default=None)


def make_rows_with_duplicates():
    original = generate_text(10, 3_000)
    near_duplicates = [(100 + i, f"{original} {generate_text(i, 2)}") for i in range(6)]
    return [
        *make_edge_case_rows(),
        *near_duplicates,
        (200, original.upper()),
        (None, original),
        (None, generate_text(11, 40)),
    ]


def test_fingerprint_handles_shingle_counts_beyond_16_bits():
    text = "again " * 70_000 + generate_text(1, 50)
    assert fingerprint(text.encode()) % 2**64 == reference_simhash(text)


def test_replicates_fingerprint_half_to_codewords_within_radius_plus_threshold(spark):
    def is_codeword(word):
        parity_sums = (
            sum(word >> i & (i + 1) >> parity_bit & 1 for i in range(31))
            for parity_bit in range(5)
        )
        return all(parity_sum % 2 == 0 for parity_sum in parity_sums)

    simhash = 0x2F5A_1C37
    neighbors = {simhash ^ (1 << a | 1 << b) >> 1 for a in range(32) for b in range(32)}
    replicas_df = anchors.replicate_to_anchors(
        create_local_df(spark, [[simhash]], "fingerprint bigint"), 3
    )
    low_half_rows = [row for row in replicas_df.collect() if row.anchor < 2**31]
    assert {row.anchor for row in low_half_rows} == set(filter(is_codeword, neighbors))
    assert [
        (row.anchor ^ simhash).bit_count() for row in low_half_rows if row.is_home
    ] == [1]


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(anchors, "TILE_SIDE", 16)
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in [150, *[2] * 300]:
        center = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(0, distance))
            fingerprints.add((center ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    fingerprints_df = create_local_df(
        spark, [[value] for value in fingerprints], "fingerprint bigint"
    )
    edges = anchors.find_spanning_edges(fingerprints_df, distance).collect()
    assert connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_contracts_chain_and_star_graphs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 150)
    edges = [(i, i + 1) for i in range(600)] + [(-1, -i) for i in range(2, 400)]
    edges += [(1000 + 2 * i, 1001 + 2 * i) for i in range(50)] * 2
    edges_df = create_local_df(spark, edges, "a bigint, b bigint")
    original_map_in_arrow = type(edges_df).mapInArrow
    partition_sizes = []

    def spy_map_in_arrow(df, *args):
        counts_df = (
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        partition_sizes.extend(size for _, size in counts_df.collect())
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(edges_df), "mapInArrow", spy_map_in_arrow)
    actual = components.connected_components(edges_df).collect()
    assert len(partition_sizes) > 7 and max(partition_sizes) <= 200
    nodes = {node for edge in edges for node in edge}
    assert sorted(row.node for row in actual) == sorted(nodes)
    assert len({row.root for row in actual}) == 52
    assert connected_components(nodes, actual) == connected_components(nodes, edges)


def test_edge_case_and_duplicate_groups_match_reference(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_rows_with_duplicates()), ["fingerprint", "root"]
    )
    actual = [
        (doc_id, simhash % 2**64, component)
        for doc_id, simhash, component in near_duplicate_groups(docs_df).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected_groups(make_rows_with_duplicates()))
    assert sum(component == 100 for _, _, component in actual) == 8


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_rows_with_duplicates()), ["own_id", "root"]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        row for row in expected_groups(make_rows_with_duplicates()) if row[0] == row[2]
    }
    actual = [
        (row.doc_id, reference_simhash(row.text), row.doc_id)
        for row in deduplicated_df.collect()
    ]
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_dataset_groups_match_reference(spark, small_dataset):
    rows = (
        read_table(spark, small_dataset, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{simhash:016x}", component)
        for doc_id, simhash, component in expected_groups(rows)
    ]
    actual = queries.simhash_groups(spark, small_dataset).collect()
    assert sort_rows(actual) == sort_rows(expected)
