"""Line-level quality filtering: remove non-prose lines, then reject documents that lost too much.

Uses only row-level built-in Spark expressions, so there are no shuffles or Python UDFs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costward.llm.frames import with_passthrough_columns, sanitized_text

REPEAT_WINDOW = 8
_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?:…。！？؟।]["'”’»)\]]*\s*\z"""
_PUNCTUATION_RUN = r"[!?#*$%&|<>=~^@+_]{2,}"
_MENU_SEPARATOR = r" [|>»›·•/] "

# Patterns for the labels of links and buttons on web pages.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "(next|previous)( page| post)?",
    "back to top",
    "skip to (main )?content",
    "(read|learn|show) more",
    "click here",
    "(log|sign) ?(in|out|up)",
    "(contact|about) us",
    r"page \d+ of \d+",
)
# Patterns for the legal and technical notices that surround a page's content.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    r"copyright (\(c\)|©|\d{4})",
    "(licensed|released|distributed) under",
    "spdx-license-identifier",
    "(privacy|cookie) policy",
    "terms (of use|of service|and conditions)",
    "(uses?|accept) cookies",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`assess_quality`. Lengths are in code points."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5
    # Longer lines are treated as paragraphs, which may be truncated or mention a licence.
    short_line_length: int = 160
    max_punctuation_run_share: float = 0.1
    max_menu_item_length: int = 30
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics for the original text, ``cleaned_text`` and a ``kept`` flag.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a repeated 8-gram). ``base_failed`` flags text that is too
    short or too repetitive. ``removed_lines`` holds the index and failed rule of each line rejected
    by :func:`line_rejection_reason`, and ``lost_share`` is the fraction of line characters removed.

    Null text is treated as empty: all metrics are zero and ``kept`` is false. Rows are evaluated
    independently, so ids and duplicate rows have no effect. A value exactly at a threshold passes.
    """
    return with_passthrough_columns(
        docs, ["text"], lambda df: _apply_quality_rules(df, rules)
    )


def line_rejection_reason(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule the line fails, or null if it passes. Blank lines always pass.

    - ``navigation``: a delimited list of short menu items, or a standalone link label.
    - ``boilerplate``: a short line containing a boilerplate phrase.
    - ``punctuation``: a short line without terminal punctuation, or any line with too many
      punctuation runs such as ``!!``.
    """
    length = F.length(line)
    is_short = length <= rules.short_line_length
    n_items = F.regexp_count(line, F.lit(_MENU_SEPARATOR)) + 1
    is_menu = n_items >= F.greatest(F.lit(3), length / rules.max_menu_item_length)
    is_label = line.rlike(rf"(?iU)\A\W*({_any_of(rules.navigation_labels)})\W*\z")
    is_boilerplate = line.rlike(rf"(?i)\b({_any_of(rules.boilerplate_phrases)})")
    run_chars = F.length(
        F.array_join(F.regexp_extract_all(line, F.lit(_PUNCTUATION_RUN), 0), "")
    )
    is_noisy = run_chars > length * rules.max_punctuation_run_share
    return (
        F.when(~line.rlike(r"\S"), None)
        .when(is_menu | (is_short & is_label), "navigation")
        .when(is_short & is_boilerplate, "boilerplate")
        .when((is_short & ~line.rlike(_SENTENCE_END)) | is_noisy, "punctuation")
    )


def repeated_word_count(words: Column) -> Column:
    """Count the words covered by a repeated n-gram of ``REPEAT_WINDOW`` words.

    Most texts take the fast path: if all n-gram hashes are distinct, nothing repeats. Otherwise the
    n-grams themselves are sorted, which gives an exact count and avoids quadratic time.
    """
    n_ngrams = F.size(words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(1), n_ngrams)

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                F.get(ordered, i - 1).window, F.get(ordered, i + 1).window
            )

        return F.sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(dup_starts: Column) -> Column:
        def count_added(start: Column, i: Column) -> Column:
            return F.least(start - F.get(dup_starts, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(dup_starts, count_added), F.lit(0), lambda acc, x: acc + x
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(get_ngram(start).alias("window"), start.alias("start")),
    )
    exact_count = _let(
        _let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    has_no_repeats = (n_ngrams < 2) | (F.size(F.array_distinct(hashes)) == n_ngrams)
    return F.when(has_no_repeats, 0).otherwise(exact_count)


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    def classify_line(line: Column, index: Column) -> Column:
        rule = line_rejection_reason(line, rules)
        return F.struct(index.alias("number"), rule.alias("rule"), line.alias("line"))

    words, lines = F.col("words"), F.col("lines")
    split_df = docs.withColumns(
        {
            "words": F.regexp_extract_all(sanitized_text(), F.lit(r"\S+"), 0),
            "lines": F.transform(F.split(sanitized_text(), "\n"), classify_line),
        }
    )
    non_blank_lines = F.filter(lines.line, lambda line: line.rlike(r"\S"))
    metrics = {
        "n_words": F.size(words),
        "word_chars": _total_length(words),
        "n_symbols": F.regexp_count(sanitized_text(), F.lit(_SYMBOL)),
        "n_dup_lines": F.size(non_blank_lines)
        - F.size(F.array_distinct(non_blank_lines)),
        "n_repeat_words": repeated_word_count(words),
    }
    removed = F.filter(lines, lambda entry: entry.rule.isNotNull())
    remaining = F.filter(lines, lambda entry: entry.rule.isNull())
    removed_ratio = _total_length(removed.line) / F.greatest(
        _total_length(lines.line), F.lit(1)
    )
    metrics_df = split_df.select(
        *docs.columns,
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
        F.transform(removed, lambda entry: entry.dropFields("line")).alias(
            "removed_lines"
        ),
        removed_ratio.alias("lost_share"),
        F.array_join(remaining.line, "\n").alias("cleaned_text"),
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    flagged_df = metrics_df.withColumn(
        "base_failed", (n_words < rules.min_words) | is_repetitive
    )
    within_removal_limit = F.col("lost_share") <= rules.max_lost_share
    return flagged_df.withColumn("kept", ~F.col("base_failed") & within_removal_limit)


def _total_length(texts: Column) -> Column:
    return F.length(F.array_join(texts, ""))


def _any_of(patterns: tuple[str, ...]) -> str:
    return "|".join(patterns) or "(?!)"


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), func)[0]
