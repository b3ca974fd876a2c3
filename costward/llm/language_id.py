"""Two-stage language identification: predict the family, then the language within that family.

Both stages use one-vs-one voting among linear SVMs trained on hashed character n-grams. An SVM
for two related languages is trained on only those two, so it can focus on their differences.
"""

import itertools
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costward.llm.arrays import code_points, is_letter
from costward.llm.frames import with_text_columns
from costward.llm.svm import OneVsOneClassifier, fit_svm
from costward.workspace import materialize_as_table, create_local_df

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 1_000
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 14
# Caps the broadcast model at 128 MiB (64 KiB per SVM).
MAX_MACHINES = 2_048

# Groups of related languages, by ISO 639-1 code. Each unlisted language forms its own family.
FAMILIES = {
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "dravidian": "kn ml ta te".split(),
    "germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "indo-aryan": "as bn gu hi mr ne or pa si ur".split(),
    "iranian": "fa ku ps tg".split(),
    "malayo-polynesian": "id jv mg ms su tl".split(),
    "romance": "ca es fr gl it oc pt ro".split(),
    "semitic": "am ar he mt".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "turkic": "az kk ky tk tr tt uz".split(),
    "uralic": "et fi hu".split(),
}

_N_FEATURES = 2**FEATURE_BITS
_OVERSAMPLE_MARGIN = 50
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
# Key of the top-level classifier, which predicts the language family.
_ALL_FAMILIES = "*"


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-one classifier over families, plus one over the languages in each family."""

    tournaments: dict[str, OneVsOneClassifier]

    def identify(self, text: str) -> tuple[str, float]:
        vector = ngram_vector(text)
        if vector is None or not self.tournaments:
            return UNDETERMINED, 0.0
        family, family_prob = self.tournaments[_ALL_FAMILIES].winner(vector)
        language, language_prob = self.tournaments[family].winner(vector)
        return language, family_prob * language_prob


def ngram_vector(text: str) -> np.ndarray | None:
    """Return the square roots of the relative frequencies of the whole text's hashed n-grams.

    Letters are lowercased, and each run of non-letters collapses to one word boundary.
    Returns None if the text has no letters.
    """
    codepoints = code_points(f" {text.lower()} ")
    letter_mask = is_letter(codepoints)
    if not letter_mask.any():
        return None
    symbols = (codepoints * letter_mask)[
        np.append(True, letter_mask[1:] | letter_mask[:-1])
    ] + np.uint32(1)
    hashes = [symbols * _GOLDEN_RATIO]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + symbols[offset:]) * _GOLDEN_RATIO)
    features = np.concatenate(hashes) >> np.uint32(32 - FEATURE_BITS)
    counts = np.bincount(features, minlength=_N_FEATURES).astype(np.float32)
    return np.sqrt(counts / np.float32(len(features)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), using only the document's full text.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model had
    no training data. Duplicate rows get identical results. No shuffle is required.
    """

    def predict_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(model.identify, texts.to_pylist())))

    return with_text_columns(docs, predict_batch, "lang_pred string, score double")


def train_language_model(
    docs: DataFrame,
    sample_size: int = SAMPLE_DOCUMENTS,
    families: Mapping[str, Iterable[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, fitting each SVM in a separate task.

    Samples up to ``sample_size`` distinct texts per language, choosing those with the lowest
    hashes. Duplicates count once. Rows with no language label or no letters are ignored.
    """
    sample = _sample_vectors(docs, sample_size)
    languages = sorted(
        row.lang for row in sample.select("lang").distinct().take(MAX_MACHINES + 2)
    )
    code_to_family = {code: name for name, codes in families.items() for code in codes}
    # Classifier name -> class label -> languages that provide the training data for that class.
    class_languages: dict[str, dict[str, list[str]]] = {}
    for language in languages:
        code = re.split("[-_]", language.lower())[0]
        family = code_to_family.get(code, f"({code})")
        class_languages.setdefault(_ALL_FAMILIES, {}).setdefault(family, []).append(
            language
        )
        class_languages.setdefault(family, {})[language] = [language]
    if (
        sum(
            len(classes) * (len(classes) - 1) // 2
            for classes in class_languages.values()
        )
        > MAX_MACHINES
    ):
        raise ValueError(
            f"Over {MAX_MACHINES} machines are needed; group languages into families"
        )

    label_rows = [
        (name, *pair, language, class_idx == pair[0])
        for name, classes in class_languages.items()
        for pair in itertools.combinations(range(len(classes)), 2)
        for class_idx in pair
        for language in list(classes.values())[class_idx]
    ]
    key_schema = "tournament string, positive int, negative int"
    labels = create_local_df(
        docs.sparkSession, label_rows, f"{key_schema}, lang string, is_positive boolean"
    )
    training_sets = sample.join(labels, "lang").groupBy(
        "tournament", "positive", "negative"
    )
    fitted = training_sets.applyInArrow(
        _fit_pairwise_classifier, f"{key_schema}, weights binary"
    ).collect()

    def build_classifier(name: str) -> OneVsOneClassifier:
        svm_rows = sorted(row for row in fitted if row.tournament == name)
        pairs = np.array([(row.positive, row.negative) for row in svm_rows])
        weights = np.array([np.frombuffer(row.weights, "<f4") for row in svm_rows])
        return OneVsOneClassifier(list(class_languages[name]), pairs, weights)

    return LanguageModel({name: build_classifier(name) for name in class_languages})


def sample_by_language(docs: DataFrame, size: int) -> DataFrame:
    """Return ``lang``, ``text`` and its hash ``draw`` for the ``size`` lowest hashes per language.

    Hashes are uniform on [0, 1), so an approximate distinct count gives a conservative cutoff.
    Only hashes below the cutoff are shuffled and ranked, about twice ``size`` per language.
    """
    text_hash = F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53
    labelled = docs.select("lang", "text").dropna().withColumn("draw", text_hash)
    cutoff = (2 * size + _OVERSAMPLE_MARGIN) / F.approx_count_distinct("draw")
    # Materialize so that Spark knows the table is small and avoids shuffling the texts in the join.
    cutoffs = materialize_as_table(labelled.groupBy("lang").agg(cutoff.alias("cutoff")))
    below_cutoff = labelled.join(cutoffs, "lang").filter("draw < cutoff").drop("cutoff")
    candidates = materialize_as_table(below_cutoff.dropDuplicates(["lang", "draw"]))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_keys = candidates.select("lang", "draw", rank.alias("rank")).filter(
        F.col("rank") <= size
    )
    return candidates.join(sample_keys, ["lang", "draw"], "left_semi")


def _sample_vectors(docs: DataFrame, size: int) -> DataFrame:
    """Return ``lang``, ``draw`` and a sparse n-gram vector (``places``, ``values``) per sample."""

    def to_sparse_vector(text: str) -> tuple:
        vector = ngram_vector(text)
        return (
            (None, None)
            if vector is None
            else (np.flatnonzero(vector), vector[vector != 0])
        )

    vectors = with_text_columns(
        sample_by_language(docs, size),
        lambda texts: list(zip(*map(to_sparse_vector, texts.to_pylist()))),
        "places array<int>, values array<float>",
    )
    return materialize_as_table(
        vectors.select("lang", "draw", "places", "values").dropna()
    )


def _fit_pairwise_classifier(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("draw", "ascending"), ("lang", "ascending")])
    columns = (
        [cell.values.to_numpy() for cell in rows[name]] for name in ("places", "values")
    )
    weights = fit_svm(list(zip(*columns)), rows["is_positive"].to_numpy(), _N_FEATURES)
    group_key = rows.select(["tournament", "positive", "negative"]).slice(0, 1)
    return group_key.append_column("weights", [[weights.astype("<f4").tobytes()]])
