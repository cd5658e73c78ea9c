"""Language identification by hierarchical classification.

One-vs-one linear support vector machines (SVMs) first vote on the language family. Only that
family's SVMs, each trained on two related languages, then vote on the language.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.llm.batches import Columns, with_computed_columns
from outskirts.llm.char_ngrams import CharNgrams
from outskirts.llm.documents import distinct_labels, labelled_sample, sanitize_text
from outskirts.plans.limits import collect_bounded

UNDETERMINED = "und"
NGRAMS = CharNgrams(shortest=1, longest=3, bits=15)
MAX_LANGUAGES = 200
MAX_CLASSIFIERS = 1000
# ISO 639-1 language codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Indo-Aryan": "bn gu hi mr ne pa ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv ms su tl",
    "Romance": "ca es fr gl it la oc pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tr tt uz",
    "Uralic": "et fi hu",
}

# The solver's penalty for margin violations, and its stopping criteria.
SVM_C = 1.0
TOLERANCE = 0.1
MAX_EPOCHS = 50
# Slope of the logistic function that maps a margin to a confidence score.
MARGIN_SLOPE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Holds a row of ``weights`` per pair of class ``names``. Positive margins favour the first."""

    names: list[str]
    weights: np.ndarray

    def decide(self, buckets: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the top-voted class and a confidence from its minimum margin, the tie-breaker."""
        if len(self.names) == 1:
            return self.names[0], 1.0
        margins = {name: [] for name in self.names}
        outputs = (self.weights.take(buckets, axis=1) @ values).tolist()
        for (first, second), margin in zip(combinations(self.names, 2), outputs):
            margins[first].append(margin)
            margins[second].append(-margin)
        predicted = max(
            margins, key=lambda n: (sum(m > 0 for m in margins[n]), min(margins[n]))
        )
        return predicted, (1 + np.tanh(MARGIN_SLOPE * min(margins[predicted]) / 2)) / 2


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over ``families``, plus one over the ``languages`` within each family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> Columns:
        """Compute the columns added by :func:`with_language`. Null text is undetermined."""
        predictions = zip(*map(self._predict_one, texts.to_pylist()))
        return dict(zip(("family", "lang_pred", "score"), predictions))

    def _predict_one(self, text: str | None) -> tuple[str | None, str, float]:
        if text is None or not self.languages:
            return None, UNDETERMINED, 0.0
        features = _extract_features(text)
        family, family_confidence = self.families.decide(*features)
        language, confidence = self.languages[family].decide(*features)
        return family, language, family_confidence * confidence


def fit_languages(
    labelled: DataFrame, max_rows: int = 6000, families: Mapping[str, str] = FAMILIES
) -> LanguageModel:
    """Train a model on ``doc_id``, ``text`` and ``lang``, using one task per binary SVM.

    Rows with a null id, a null language or no letters are ignored. Duplicate rows count once.

    Args:
        max_rows: Maximum training sample size, split about equally across languages.
        families: Mapping from family name to space-separated language codes.
    """
    sample = labelled_sample(
        labelled, distinct_labels(labelled, F.col("lang")), max_rows
    ).frame
    sample = sample.filter(F.col("text").rlike(r"\p{L}"))
    labels = collect_bounded(
        sample.select("label").distinct(), MAX_LANGUAGES, "languages"
    )
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    codes_by_family = {}
    for language in sorted(labels["label"].to_pylist()):
        codes_by_family.setdefault(family_by_code.get(language, language), []).append(
            language
        )

    # Each class in a pair is a list of languages.
    levels = [
        codes_by_family,
        *({code: [code] for code in codes} for codes in codes_by_family.values()),
    ]
    class_pairs = [list(combinations(level.values(), 2)) for level in levels]
    weights = _train_svms(sample, [pair for level in class_pairs for pair in level])
    level_weights = np.split(
        weights, np.cumsum([len(level) for level in class_pairs])[:-1]
    )
    family_clf, *lang_clfs = (
        OneVsOneClassifier(list(level), w) for level, w in zip(levels, level_weights)
    )
    return LanguageModel(family_clf, dict(zip(codes_by_family, lang_clfs)))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``family``, ``lang_pred`` and a confidence ``score`` from 0 to 1.

    Text that is null or has no letters gets ``und``, a null family and a score of 0, as does all
    text if the model has no languages. Exact ties are broken alphabetically.
    """
    text = F.when(F.col("text").rlike(r"\p{L}"), sanitize_text())
    return with_computed_columns(
        docs, text, model.predict, "family string, lang_pred string, score double"
    )


def _train_svms(
    sample: DataFrame, class_pairs: list[tuple[list[str], list[str]]]
) -> np.ndarray:
    """Train a binary SVM for each class pair and return one row of weights per pair."""
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"These families and languages need over {MAX_CLASSIFIERS} machines."
        )
    weights = np.zeros((len(class_pairs), NGRAMS.n_buckets + 1), np.float32)
    if not class_pairs:
        return weights
    assignments = [
        {"machine": svm_id, "label": language, "sign": sign}
        for svm_id, pair in enumerate(class_pairs)
        for languages, sign in zip(pair, (1, -1))
        for language in languages
    ]
    spark = sample.sparkSession
    trained = (
        sample.join(
            F.broadcast(spark.createDataFrame(pa.Table.from_pylist(assignments))),
            "label",
        )
        .select("machine", "sign", "doc_id", sanitize_text().alias("text"))
        .repartitionById(len(class_pairs), F.col("machine").cast("int"))
        .mapInArrow(_train_svm, "machine long, weights array<float>")
        .toArrow()
    )
    for svm_id, row in zip(trained["machine"].to_pylist(), trained["weights"]):
        weights[svm_id] = row.values.to_numpy()
    return weights


def _train_svm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train this partition's SVM. Only features are retained, so texts can be of any length."""
    examples = {}
    for batch in batches:
        for row in batch.to_pylist():
            svm_id = row["machine"]
            examples[row["doc_id"], row["sign"]] = _extract_features(row["text"])
    keys = sorted(examples)
    weights = _solve_svm_dual(
        [examples[key] for key in keys], [sign for _, sign in keys]
    )
    yield pa.record_batch({"machine": [svm_id], "weights": [weights]})


def _solve_svm_dual(
    features: list[tuple[np.ndarray, np.ndarray]], signs: list[int]
) -> np.ndarray:
    """Fit a soft-margin SVM by dual coordinate descent (Hsieh et al., 2008)."""
    # Balance the classes so that both have the same total weight, regardless of their size.
    costs = {sign: SVM_C * len(signs) / (2 * signs.count(sign)) for sign in (1, -1)}
    weights = np.zeros(NGRAMS.n_buckets + 1, np.float32)
    alphas = [0.0] * len(signs)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(signs)).tolist():
            buckets, values = features[i]
            violation = 1 - signs[i] * float(weights.take(buckets) @ values)
            # Every example has a squared norm of 2: 1 from its n-grams and 1 from the bias.
            step = min(max(alphas[i] + violation / 2, 0.0), costs[signs[i]]) - alphas[i]
            if step:
                alphas[i] += step
                weights[buckets] += step * signs[i] * values
                max_step = max(max_step, abs(step))
        if 2 * max_step < TOLERANCE:
            break
    return weights


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse features: square roots of relative n-gram frequencies, plus a bias of 1."""
    buckets, counts = NGRAMS.count(text)
    values = np.sqrt(counts / counts.sum(), dtype=np.float32)
    return np.append(buckets, np.int32(NGRAMS.n_buckets)), np.append(
        values, np.float32(1)
    )
