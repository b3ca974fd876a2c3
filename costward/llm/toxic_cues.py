"""Derive token labels from document labels by finding word prefixes that indicate toxicity."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costward.workspace import materialize_as_table

# End-of-word marker, appended so that a whole word can be treated as another prefix.
WORD_END = "$"
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
MAX_CUES = 20_000
# Minimum lift (toxic vs. clean frequency) and log-likelihood ratio required of a cue.
MIN_LIFT = 6
MIN_EVIDENCE = 10


def find_cues(sample_df: DataFrame) -> list[str]:
    """Return the stems and whole words that are overrepresented in the ``text`` of ``toxic`` rows.

    Words count once per document, so repetition adds no evidence. Cues are selected greedily by
    log-likelihood ratio, then length. A shorter stem must qualify on the words not yet covered.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
    count_exprs = [
        F.count_if("toxic").alias("hits"),
        F.count_if(~F.col("toxic")).alias("misses"),
    ]
    words_df = sample_df.select("toxic", F.explode(words).alias("word"))
    word_counts_df = materialize_as_table(words_df.groupBy("word").agg(*count_exprs))
    sum_exprs = [F.sum(column).alias(column) for column in ("hits", "misses")]
    n_toxic, n_clean = word_counts_df.agg(*sum_exprs).first()
    if not (n_toxic and n_clean):
        return []
    toxic_prior = n_toxic / (n_toxic + n_clean)

    def meets_min_lift(hits, misses):
        return hits / toxic_prior >= MIN_LIFT * (misses + 1) / (1 - toxic_prior)

    def log_likelihood_ratio(hits: int, misses: int) -> float:
        class_stats = [(hits, toxic_prior), (misses, 1 - toxic_prior)]
        return sum(
            n * math.log(n / (hits + misses) / prior) for n, prior in class_stats if n
        )

    whole_word = F.concat("word", F.lit(WORD_END))
    stems = F.array_distinct(
        F.array(whole_word, *(whole_word.substr(1, size) for size in STEM_LENGTHS))
    )
    stem_counts_df = (
        word_counts_df.withColumn("stem", F.explode(stems))
        .groupBy("stem")
        .agg(*sum_exprs)
    )
    high_lift_df = stem_counts_df.filter(
        meets_min_lift(F.col("hits"), F.col("misses")) & (F.col("hits") > 1)
    )
    candidates = high_lift_df.orderBy(F.desc("hits"), "stem").take(MAX_CUES)

    cues: set[str] = set()
    uncovered = {stem: (hits, misses) for stem, hits, misses in candidates}
    for stem in sorted(
        uncovered,
        key=lambda stem: (-log_likelihood_ratio(*uncovered[stem]), -len(stem)),
    ):
        hits, misses = uncovered[stem]
        prefixes = {stem[:size] for size in STEM_LENGTHS} & uncovered.keys()
        is_significant = (
            meets_min_lift(hits, misses)
            and log_likelihood_ratio(hits, misses) >= MIN_EVIDENCE
        )
        if is_significant and cues.isdisjoint(prefixes):
            cues.add(stem)
            for prefix in prefixes:
                uncovered[prefix] = (
                    uncovered[prefix][0] - hits,
                    uncovered[prefix][1] - misses,
                )
    return sorted(cues)
