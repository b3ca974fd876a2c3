from collections import Counter

from costward.llm import queries
from costward.llm.line_quality import assess_quality
from costward.sources.dataset import read_table
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_edge_case_metrics_match_reference(spark):
    phrase = generate_text(8, 15)
    repetitive_texts = ["same " * size for size in (7, 8, 9, 50_000)] + [
        "a\n \na\n \na \na\r\nb\nb"
    ]
    repetitive_texts += [
        f"{phrase} {generate_text(9, size)}\t{phrase}" for size in (69, 70)
    ]
    rows = make_edge_case_rows() + list(
        enumerate([*repetitive_texts, generate_text(1, 19), generate_text(1, 20)], 100)
    )
    docs_df = with_conflicting_columns(
        documents(spark, rows), ["words", "lines", "kept"]
    )
    actual = (
        assess_quality(docs_df).select("doc_id", *METRIC_COLUMNS, "words").collect()
    )
    expected = [(doc_id, *reference_metrics(text), "mine") for doc_id, text in rows]
    assert sort_rows(actual) == sort_rows(expected)


def test_removes_lines_then_filters_documents_by_removed_fraction(spark):
    paragraph = generate_text(1, 120)
    menu = "Home | News | Sport | Weather"
    license_like_prose = (
        f"{generate_text(2, 40)} It was released under protest and cut off in the midd"
    )
    page_lines = [
        menu,
        paragraph,
        "",
        "Read more…",
        "© 2020. All Rights Reserved.",
        "A bare heading",
    ]
    page_lines += [
        "BUY!!! NOW!!! $$$ cheap.",
        "“A short sentence.”",
        license_like_prose,
    ]
    noise = "#" * len(paragraph)
    texts = [
        "\n".join(page_lines),
        f"{paragraph}\n{noise}",
        f"{paragraph}\n{noise}#",
        None,
    ]
    actual = sorted(assess_quality(documents(spark, list(enumerate(texts)))).collect())
    assert actual[0].removed_lines == [
        (0, "navigation"),
        (3, "navigation"),
        (4, "boilerplate"),
        (5, "punctuation"),
        (6, "punctuation"),
    ]
    assert (
        actual[0].cleaned_text
        == f"{paragraph}\n\n“A short sentence.”\n{license_like_prose}"
    )
    assert [row.kept for row in actual] == [True, True, False, False]
    assert (actual[1].lost_share, actual[3].lost_share, actual[3].cleaned_text) == (
        0.5,
        0,
        "",
    )


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []


def test_dataset_quality_matches_labels_without_shuffle_or_python_udfs(
    spark, medium_dataset, capsys
):
    quality_df = queries.quality_verdicts(spark, medium_dataset)
    quality_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    texts = dict(
        read_table(spark, medium_dataset, "documents")
        .select("doc_id", "text")
        .collect()
    )
    labels = dict(
        read_table(spark, medium_dataset, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    actual = quality_df.collect()
    assert {row[0]: row[1:7] for row in actual} == {
        k: reference_metrics(v) for k, v in texts.items()
    }
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in actual if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
