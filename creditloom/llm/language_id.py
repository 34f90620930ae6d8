"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed byte
n-grams. Each SVM is trained in its own task on a bounded sample. Prediction is a single pass over
the full texts.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    make_valid_utf8,
    row_number,
    xxhash64,
)

from creditloom.llm.frames import spread, select_texts
from creditloom.llm.kernels.arrays import (
    flatten_bytes,
    lengths_to_row_indices,
    to_padded_matrix,
    split_text_batches,
)
from creditloom.runtime import collect_bounded, create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 100

# ISO 639-1 codes of closely related languages. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_LETTER = r"\p{L}"
_FEATURE_BITS = 13
_FEATURES = 1 << _FEATURE_BITS
_LONGEST_NGRAM = 4
_MAX_EPOCHS = 100
_GRADIENT_TOLERANCE = 0.05

# One class of a binary SVM: either a whole family or a single language.
LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-one SVMs. Row ``machines[a, b]`` of ``weights`` scores a positive and b negative."""

    families: Mapping[str, LanguageGroup]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], int]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> dict[str, pa.Array]:
        languages = np.full(len(texts), UNDETERMINED, object)
        families = languages.copy()
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(pc.match_substring_regex(texts, _LETTER))
        if self.families:
            margins = (_features(texts) @ self.weights.T)[valid_rows]
            family_pred, family_score = self._tournament(
                list(self.families.values()), margins
            )
            for family_idx, (name, members) in enumerate(self.families.items()):
                in_family = family_pred == family_idx
                lang_pred, lang_score = self._tournament(
                    [(lang,) for lang in members], margins[in_family]
                )
                languages[valid_rows[in_family]] = np.array(members, object)[lang_pred]
                families[valid_rows[in_family]] = name
                scores[valid_rows[in_family]] = family_score[in_family] * lang_score
        return {
            "family": pa.array(families, pa.string()),
            "lang_pred": pa.array(languages, pa.string()),
            "score": pa.array(scores),
        }

    def _tournament(
        self, classes: list[LanguageGroup], margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its worst-margin confidence, the tie-breaker."""
        votes = np.zeros((len(margins), len(classes)))
        confidence = np.ones((len(margins), len(classes)))
        for first, second in combinations(range(len(classes)), 2):
            margin = margins[:, self.machines[classes[first], classes[second]]]
            for class_idx, class_margin in ((first, margin), (second, -margin)):
                votes[:, class_idx] += class_margin > 0
                confidence[:, class_idx] = np.minimum(
                    confidence[:, class_idx], (1 + np.tanh(2 * class_margin)) / 2
                )
        predicted = (votes + confidence / 2).argmax(axis=1)
        return predicted, confidence[np.arange(len(margins)), predicted]


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = 800,
    cost: float = 1.0,
    families: Mapping[str, LanguageGroup] = FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, with at most ``max_examples`` texts per class of each SVM.

    Texts are deduplicated and sampled by hash. Rows with a null language or no letters are ignored.
    To bound the model size, more than ``MAX_LANGUAGES`` distinct labels raise an error.
    """
    spark = labelled_df.sparkSession
    valid_df = labelled_df.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    valid_df = valid_df.where(col("lang").isNotNull() & col("text").rlike(_LETTER))
    valid_df = valid_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    counts_df = valid_df.groupBy("lang").agg(count_distinct("draw"))
    lang_counts = dict(collect_bounded(counts_df, MAX_LANGUAGES, "languages"))

    family_by_lang = {
        lang: name for name, members in families.items() for lang in members
    }
    observed_families: dict[str, LanguageGroup] = {}
    for lang in sorted(lang_counts):
        name = family_by_lang.get(lang, lang)
        observed_families[name] = (*observed_families.get(name, ()), lang)
    class_pairs = list(combinations(observed_families.values(), 2))
    for members in observed_families.values():
        class_pairs += combinations([(lang,) for lang in members], 2)

    quotas_df = create_local_df(
        spark,
        [
            (svm_id, lang, sign, max(1, max_examples // len(group)), lang_counts[lang])
            for svm_id, pair in enumerate(class_pairs)
            for group, sign in zip(pair, (1.0, -1.0))
            for lang in group
        ],
        "machine int, lang string, sign double, quota long, supply long",
    )
    sample_window = Window.partitionBy("machine", "lang").orderBy("draw")
    examples_df = (
        valid_df.join(broadcast(quotas_df), "lang")
        .where(col("draw") * col("supply") <= 2 * col("quota") + 20)
        .distinct()
        .withColumn("place", row_number().over(sample_window))
        .where("place <= quota")
    )

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending"), ("lang", "ascending")])
        batches = split_text_batches(table.to_batches(), max_rows=256)
        features = np.concatenate(
            [_features(b["text"]).astype(np.float32) for b in batches]
        )
        weights = fit_svm(features, table["sign"].to_numpy(), cost)
        return pa.table({"machine": table["machine"][:1], "weights": [weights]})

    weights_df = examples_df.groupBy("machine").applyInArrow(
        train, "machine int, weights array<float>"
    )
    weights = weights_df.toArrow().sort_by("machine")["weights"].combine_chunks()
    svm_ids = {pair: svm_id for svm_id, pair in enumerate(class_pairs)}
    return LanguageModel(
        observed_families, svm_ids, to_padded_matrix(weights, _FEATURES + 1, np.float64)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, family, lang_pred, score`` for each row, based only on its full ``text``.

    The score is an uncalibrated value from 0 to 1 that increases with the smallest pairwise
    margins. Null texts and texts without letters get ``und`` and 0, as do all texts if the model
    had no training examples. Exact ties are broken alphabetically by language. Rows with duplicate
    or null ids are processed normally.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, max_rows=256):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **model.predict(batch["text"])}
            )

    schema = "doc_id long, family string, lang_pred string, score double"
    return spread(select_texts(docs)).mapInArrow(predict, schema)


def fit_svm(features: np.ndarray, signs: np.ndarray, cost: float) -> np.ndarray:
    """Minimise ``|w|^2 / 2 + cost * hinge loss`` by dual coordinate descent."""
    weights = np.zeros(features.shape[1], features.dtype)
    duals = [0.0] * len(features)
    labels = signs.tolist()
    squared_norms = np.einsum("ij,ij->i", features, features).tolist()
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(features)).tolist():
            gradient = labels[row] * float(features[row] @ weights) - 1
            dual = min(max(duals[row] - gradient / squared_norms[row], 0.0), cost)
            if dual != duals[row]:
                weights += (dual - duals[row]) * labels[row] * features[row]
                duals[row], max_gradient = dual, max(max_gradient, abs(gradient))
        if max_gradient < _GRADIENT_TOLERANCE:
            break
    return weights


def _features(texts: pa.Array) -> np.ndarray:
    """Return square-rooted relative frequencies of hashed byte 2- to 4-grams, plus a bias term."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts), " " * _LONGEST_NGRAM, ""
    )
    data, offsets = flatten_bytes(padded)
    # Skip n-grams that start in the trailing spaces so that none crosses into the next text.
    is_start = np.ones(len(data), bool)
    is_start[offsets[1:, None] - np.arange(1, _LONGEST_NGRAM + 1)] = False
    ngrams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))[is_start[:-3]]
    row_offsets = lengths_to_row_indices(np.diff(offsets) - _LONGEST_NGRAM) * _FEATURES

    counts = np.zeros(len(texts) * _FEATURES, np.int64)
    for length in range(2, _LONGEST_NGRAM + 1):
        hashed = (ngrams & np.uint32((1 << 8 * length) - 1)) * np.uint32(0x9E3779B1)
        np.add.at(counts, row_offsets + (hashed >> (32 - _FEATURE_BITS)), 1)
    counts = counts.reshape(len(texts), _FEATURES)
    features = np.ones((len(texts), _FEATURES + 1))
    np.sqrt(counts / counts.sum(axis=1, keepdims=True), out=features[:, :-1])
    return features
