"""Two-stage language identification: predict the language family, then the language within it.

Each stage is a vote among one-vs-one linear SVMs. A classifier for two closely related languages is trained only
on their texts, so its weights focus on the features that distinguish them. Each SVM is trained in its own task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.corpus import nest_input_columns, unnest_input_columns
from rosterline.llm.svm import NUM_FEATURES, features, fit

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted label is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps ur",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv ms su tl",
}

# Cap the model size because it is broadcast, at 32 KB per binary classifier.
_MAX_CLASSIFIERS = 4096
_MAX_LANGUAGES = 1024


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A classifier over `options` classes, with one row of `weights` per class pair in `combinations` order."""

    options: int
    weights: np.ndarray

    def decide(self, vector: np.ndarray) -> tuple[int, float]:
        """Return the class with the most votes and its smallest margin, breaking ties by largest total margin."""
        margins = np.zeros((self.options, self.options))
        margins[~np.tri(self.options, dtype=bool)] = self.weights @ vector
        margins -= margins.T
        best_class = np.lexsort((-margins.sum(axis=1), -(margins > 0).sum(axis=1)))[0]
        margins[best_class, best_class] = np.inf
        return best_class, margins[best_class].min()


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with a family classifier and one language classifier per family."""

    families: Sequence[Sequence[str]]
    among_families: OneVsOneClassifier
    within_family: Sequence[OneVsOneClassifier]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        vector = features(text)
        family, family_margin = self.among_families.decide(vector)
        language, lang_margin = self.within_family[family].decide(vector)
        confidences = [
            math.tanh(2 * max(0, margin))
            for margin in (family_margin, lang_margin)
            if margin < math.inf
        ]
        return self.families[family][language], fmean(confidences or [1])


def train(
    documents: DataFrame,
    examples_per_side: int = 1000,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a model on the rows that have a non-null `lang` and at least one letter in `text`.

    Each binary classifier uses at most `examples_per_side` distinct texts per class, sampled by hash and
    split evenly among a family's languages. If there is no labelled text, the model is empty.
    """
    labelled = documents.filter(F.isnotnull("lang") & has_letter("text"))
    labelled = labelled.select("lang", F.xxhash64("text").alias("draw"), "text")
    cutoff_bands = dict(
        _find_cutoff_bands(labelled, examples_per_side).take(_MAX_LANGUAGES + 1)
    )

    family_groups = _group_by_family(cutoff_bands, families)
    class_sets = [
        family_groups,
        *([[language] for language in family] for family in family_groups),
    ]
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    if len(cutoff_bands) > _MAX_LANGUAGES or len(class_pairs) > _MAX_CLASSIFIERS:
        raise ValueError(
            "there are too many different labels for one model; clean them, or group them in `families`"
        )

    weights = np.empty((0, NUM_FEATURES), np.float32)
    if class_pairs:
        cutoff_band = F.map_from_arrays(
            F.lit(list(cutoff_bands)), F.lit(list(cutoff_bands.values()))
        )[F.col("lang")]
        sample = labelled.filter(_sampling_band() <= cutoff_band).dropDuplicates(
            ["lang", "draw"]
        )
        ranked = sample.withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(_sampling_band(), "draw")
            ),
        )
        weights = _fit_classifiers(ranked, class_pairs, examples_per_side)
    ends = np.cumsum([len(classes) * (len(classes) - 1) // 2 for classes in class_sets])
    family_clf, *lang_clfs = (
        OneVsOneClassifier(len(classes), rows)
        for classes, rows in zip(class_sets, np.split(weights, ends))
    )
    return LanguageModel(family_groups, family_clf, lang_clfs)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1 to every row, replacing existing columns with those names.

    Predictions use the full text and no other columns. The score is the mean confidence of the two stages: near 1
    for an unambiguous text, near 0.5 for a mix of two known languages, and near 0 for a text unlike any known
    language. Null texts and texts without letters get `und` and 0, as do all texts if the model is empty.
    """
    predicted = documents.select(
        nest_input_columns(), _predict_language(model).alias("prediction")
    ).select("*", "prediction.*")
    return unnest_input_columns(predicted, "lang_pred", "score")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Return the rows with a language score of at least `min_score`, unchanged.

    If the model is empty, only texts without letters are dropped.
    """
    if not model.families:
        return documents.filter(has_letter("text"))
    return documents.filter(
        has_letter("text") & (_predict_language(model)["score"] >= min_score)
    )


def has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array([model.predict(text.as_py()) for text in texts], result_type)

    return F.arrow_udf(predict, "lang_pred STRING, score DOUBLE")(
        F.make_valid_utf8("text")
    )


def _sampling_band() -> Column:
    """Bucket the `draw` hash into about 250 log-scale bands, each roughly 20% wider than the previous one."""
    return F.floor(4 * F.log2(F.shiftrightunsigned("draw", 1) + 1.0))


def _find_cutoff_bands(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Return the last band needed to reach `sample_size` distinct texts for each language.

    Counting by band avoids ranking all of a language's texts in a single task.
    """
    counts = (
        labelled.select("lang", "draw")
        .distinct()
        .groupBy("lang", _sampling_band().alias("band"))
        .count()
    )
    prior_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy("band")
    ) - F.col("count")
    return (
        counts.withColumn("before", prior_count)
        .filter(F.col("before") < sample_size)
        .groupBy("lang")
        .agg(F.max("band"))
    )


def _group_by_family(
    languages: Iterable[str], families: Mapping[str, str]
) -> list[list[str]]:
    family_by_language = {
        language: (family,)
        for family, members in families.items()
        for language in members.split()
    }
    grouped = defaultdict(list)
    for language in sorted(languages):
        grouped[family_by_language.get(language, language)].append(language)
    return list(grouped.values())


def _fit_classifiers(
    sample: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    per_class: int,
) -> np.ndarray:
    """Fit an SVM for each pair of language groups and return one weight row per pair. The first group is positive."""

    def fit_classifier(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("draw", "ascending"), ("sign", "ascending")])
        vectors = (features(text.as_py()) for text in examples["text"])
        matrix = np.fromiter(vectors, (np.float32, NUM_FEATURES), examples.num_rows)
        return pa.table(
            {
                "machine": examples["machine"][:1],
                "weights": [fit(matrix, examples["sign"].to_numpy())],
            }
        )

    assignments = [
        {
            "lang": language,
            "machine": classifier_id,
            "sign": sign,
            "quota": max(1, per_class // len(languages)),
        }
        for classifier_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair)
        for language in languages
    ]
    # Safe to broadcast: one row per language and classifier that uses it, and `train` caps both counts.
    assignments = F.broadcast(
        sample.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
    )
    examples = (
        sample.join(assignments, "lang")
        .filter("rank <= quota")
        .withColumn("text", F.make_valid_utf8("text"))
    )
    grouped = examples.repartition(len(class_pairs), "machine").groupBy("machine")
    fitted = (
        grouped.applyInArrow(fit_classifier, "machine BIGINT, weights ARRAY<FLOAT>")
        .toArrow()
        .sort_by("machine")
    )
    return np.stack(fitted["weights"].to_numpy())
