"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costward.llm.tokenizing import get_tokenizer_path
from costward.workspace import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "two words",
    "  outer \t spaces  \r\n\x0b\x0c",
    "It's they'RE we'll 'd 1234 5,6.7 !!!!!!! aaaaaaaaa",
    "no  break   em　 \u0085 next\x1c\x1f end    .",
    "ΣΟΦΟΣ İstanbul STRASSE ǅ é ́ 日本語のテキスト 👩‍👩‍👧 “quoted” … end",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|> <|endoftext",
    "nul\x00byte ﻿ � \U0010ffff",
    "q" * 3_000 + " " * 300 + "7" * 200,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words. Different seeds share no long phrases."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 0 or i == n_words) for i, word in enumerate(words, 1)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, duplicate rows and IDs, and null IDs."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, generate_text(1, 30_000)),
        (2**62, generate_text(2, 60)),
    ]
    rows += [*[(90, generate_text(3, 70))] * 2, (90, generate_text(4, 70))]
    return [*rows, (None, generate_text(5, 70)), (None, None)]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add collision-prone columns: ``names``, internal names, a duplicate and a dotted name."""
    conflicting_names = [
        *names,
        "_computed",
        "_other_0",
        "text_key",
        "count",
        "twice",
        "twice",
        "a.b",
    ]
    return df.select("*", *(F.lit("mine").alias(name) for name in conflicting_names))


def reference_token_ids(
    vocabulary: str, texts: Sequence[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
