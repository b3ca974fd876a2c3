import hashlib
import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costward.llm import queries
from costward.llm.bpe import BytePairCodec
from costward.llm.bpe_vocabulary import BytePairVocabulary
from costward.llm.tokenizing import get_tokenizer_path
from costward.llm.transducer import Transducer, compile_transducer
from costward.sources.dataset import read_table
from tests.llm.corpus import (
    documents,
    sort_rows,
    reference_token_ids,
    make_edge_case_rows,
    with_conflicting_columns,
)

VOCABULARY = queries.BYTE_LEVEL_VOCABULARY


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairVocabulary(Path(get_tokenizer_path(VOCABULARY)).read_bytes())


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def build_transducer(entries, output_dir):
    (output_dir / "lexicon").write_bytes(compile_transducer(entries))
    return Transducer(str(output_dir / "lexicon"))


@pytest.mark.parametrize("size", [0, 1, 200])
def test_transducer_lookup_matches_compiled_entries(tmp_path, size):
    words = [
        bytes(word)
        for n in range(6)
        for word in itertools.product(b"\x00b\xff", repeat=n)
    ]
    rng = random.Random(size)
    entries = {word: rng.choices(range(3), k=3) for word in rng.sample(words, size)}
    ids, is_known = build_transducer(entries, tmp_path).lookup(pa.array(words))
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [packed(entries.get(word, [])) for word in words]


def test_transducer_shares_suffixes_across_different_outputs(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"ed": 3, b"ing": 4}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    # Expected arcs: w and t, then a-l-k, then e-d and i-n-g, plus one final arc for all four words.
    assert build_transducer(entries, tmp_path).n_arcs == 2 + 3 + 5 + 1


def test_merge_matches_reference_for_unseen_words(vocabulary):
    rng = random.Random(0)
    alphabets = ["ab", "eé", "=-", "0", "etaoinshr", "日本語"]
    sizes = [*range(40)] * 5 + [5_000]
    words = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in sizes
    ]
    expected = list(map(packed, reference_token_ids(VOCABULARY, words)))
    assert vocabulary.merge(pa.array(words)).to_pylist() == expected


def test_split_words_matches_reference_across_unicode_characters(vocabulary):
    pre_tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY)).pre_tokenizer
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"a{character}1{character}!{character}" for character in characters]
    actual = vocabulary.split_words(pa.array(texts)).to_pylist()
    expected = (
        [text[start:end] for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)]
        for text in texts
    )
    assert [
        ascii(words)
        for words, expected_words in zip(actual, expected)
        if words != expected_words
    ] == []


def test_decode_matches_reference_for_arbitrary_ids(vocabulary):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY))
    id_lists = [rng.choices([*range(300), 50_256, 99_999], k=i % 9) for i in range(900)]
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert vocabulary.decode(pa.array(map(packed, id_lists))) == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairVocabulary(
            Path(get_tokenizer_path(queries.WORD_LEVEL_VOCABULARY)).read_bytes()
        )


@pytest.mark.parametrize("lexicon_words", [0, 50, 10_000])
def test_edge_case_token_ids_are_independent_of_lexicon_size(spark, lexicon_words):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows), ["IDS", "decoded"])
    codec = BytePairCodec.compile(
        docs_df, get_tokenizer_path(VOCABULARY), lexicon_words
    )
    actual = (
        codec.decode(codec.encode(docs_df))
        .select("doc_id", "ids", "decoded", "`a.b`")
        .collect()
    )
    id_lists = reference_token_ids(VOCABULARY, [text for _, text in rows])
    expected = [
        (doc_id, packed(ids), text or "", "mine")
        for (doc_id, text), ids in zip(rows, id_lists)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_corpus_compiles_to_working_codec(spark):
    codec = BytePairCodec.compile(documents(spark, []), get_tokenizer_path(VOCABULARY))
    assert codec.round_trip(documents(spark, [])).collect() == []
    assert codec.round_trip(documents(spark, [(1, None)])).first() == (1, None, b"", "")
    assert (
        codec.decode(spark.range(1).select(F.lit(None).alias("ids"))).first().decoded
        == ""
    )


def test_dataset_round_trip_matches_reference(spark, small_dataset):
    rows = sorted(
        read_table(spark, small_dataset, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (packed(ids), text.encode())),
        )
        for (doc_id, text), ids in zip(
            rows, reference_token_ids(VOCABULARY, [row.text for row in rows])
        )
    ]
    assert (
        sorted(map(tuple, queries.bpe_round_trip(spark, small_dataset).collect()))
        == expected
    )
