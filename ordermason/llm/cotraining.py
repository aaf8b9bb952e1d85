"""Semi-supervised document quality classification using co-training.

One classifier uses content features and the other uses metadata features: source, language, length
and layout. Following Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training"
(1998), each generates high-confidence pseudo-labels that the other trains on. Both are calibrated
on held-out ground-truth labels, and a small meta-model combines the two views.

Features are computed once for all documents, and each co-training round scores all unlabelled
documents in Spark. Models are fitted in NumPy on bounded samples of feature vectors only.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    avg,
    col,
    concat,
    exp,
    greatest,
    lit,
    log1p,
    octet_length,
    pmod,
    sequence,
    transform,
    when,
)

from ordermason.llm.columns import column
from ordermason.llm.logistic import LinearModel, fit_logistic
from ordermason.llm.scale import attach_lookup, bounded_sample, stored
from ordermason.llm.texts import (
    non_blank_lines,
    apply_text_udf,
    text_or_empty,
    window_hashes,
)

CONTENT, METADATA = VIEWS = ("content", "metadata")

_FOLDS = 5
_CATEGORY_SLOTS = 32
_CALIBRATION_PENALTY = 0.1
# The content view includes the fraction of bytes in each of these classes.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    bytes(range(128, 256)),
    b"#*$%&|<>",
    *(mark.encode() for mark in string.punctuation),
)
_IN_BYTE_CLASS = np.array(
    [[byte in chars for byte in range(256)] for chars in _BYTE_CLASSES], float
)
_LONGEST_WORD_LENGTH = 16


@dataclass(frozen=True)
class CoTrainedQualityScorer:
    """Estimates the probability that each document is high quality.

    Training uses at most ``sample_size`` labelled documents. Each view also receives up to
    ``sample_size`` pseudo-labels from the other, split evenly over ``exchanges`` rounds. A document
    is pseudo-labelled only if its predicted class has a probability of at least ``confidence``.
    ``categories`` and ``numbers`` name the categorical and numeric columns of the metadata view.
    """

    categories: Sequence[str] = ("lang", "source")
    numbers: Sequence[str] = ("n_chars",)
    exchanges: int = 3
    confidence: float = 0.97
    sample_size: int = 20_000
    penalty: float = 3.0
    id_column: str = "doc_id"
    text_column: str = "text"

    def score(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the id, ``score``, ``content_score`` and ``metadata_score`` of each document.

        ``labels`` has two columns: an id and a label (1 for high quality, 0 for low). Other values
        and ids with conflicting labels are ignored. With no usable labels, every score is 0.5.

        Texts are not truncated, and null text is treated as empty. Null metadata is treated as a
        separate value. Rows with a null id are unlabelled. Duplicate rows are preserved and get
        identical scores. Empty input returns empty output. All other columns are dropped,
        regardless of name.
        """
        features = self._features(docs, labels)
        labelled = bounded_sample(
            features.filter("label IS NOT NULL"), self.sample_size
        ).toArrow()
        if not len(labelled):
            log_odds = dict.fromkeys(("both", *VIEWS), lit(0.0))
        else:
            view_models, meta_model = self._train(
                labelled, features.filter("label IS NULL")
            )
            log_odds = {
                view: model.column(col(view)) for view, model in view_models.items()
            }
            log_odds["both"] = meta_model.column(array(*log_odds.values()))
        return features.select(
            col("id").alias(self.id_column),
            _sigmoid_column(log_odds["both"]).alias("score"),
            *[_sigmoid_column(log_odds[view]).alias(f"{view}_score") for view in VIEWS],
        )

    def _features(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each document's id, a feature array per view, and its ``label``, if any."""
        valid_labels = (
            labels.toDF("id", "label")
            .filter(col("label").isin(0, 1))
            .groupBy("id")
            .agg(avg("label").alias("label"))
            .filter(col("label").isin(0, 1))
        )
        text = text_or_empty(self.text_column)
        features = docs.select(
            column(self.id_column).alias("id"),
            apply_text_udf(_extract_content_features, "array<float>", text).alias(
                CONTENT
            ),
            self._metadata_view(text).alias(METADATA),
        )
        features, lookup_col = attach_lookup(features, col("id"), stored(valid_labels))
        return stored(features.select("id", *VIEWS, f"{lookup_col}.label"))

    def _metadata_view(self, text: Column) -> Column:
        lines = non_blank_lines(text)
        line_count = greatest(F.size(lines), lit(1))
        sizes = [
            *[column(name).try_cast("double") for name in self.numbers],
            line_count,
            octet_length(text) / line_count,
            array_max(transform(lines, lambda line: octet_length(line))),
        ]
        numeric_features = array(
            *[
                when(size.between(0, 1e300), log1p(size)).otherwise(0.0)
                for size in sizes
            ],
            F.size(array_distinct(lines)) / line_count,
        )
        hash_buckets = [
            pmod(F.hash(lit(name), column(name)), lit(_CATEGORY_SLOTS))
            for name in self.categories
        ]
        categorical_features = transform(
            sequence(lit(0), lit(_CATEGORY_SLOTS - 1)),
            lambda bucket: bucket.isin(hash_buckets).cast("double"),
        )
        return concat(numeric_features, categorical_features).cast("array<float>")

    def _train(
        self, labelled: pa.Table, unlabelled: DataFrame
    ) -> tuple[dict[str, LinearModel], LinearModel]:
        """Train a calibrated model per view and a meta-model that combines their log-odds."""
        labels = labelled["label"].to_numpy()
        learners = {
            view: _Learner(_column_to_matrix(labelled, view), labels, self.penalty)
            for view in VIEWS
        }
        for iteration in range(self.exchanges):
            pseudo_labelled = {
                student: self._lessons(
                    unlabelled, learners[teacher].model, teacher, student, iteration
                )
                for teacher, student in (VIEWS, VIEWS[::-1])
            }
            for student, batch in pseudo_labelled.items():
                if len(batch):
                    learners[student].learn(
                        _column_to_matrix(batch, student), batch["label"].to_numpy()
                    )
        oof_log_odds = np.column_stack(
            [learners[view].unseen_log_odds for view in VIEWS]
        )
        meta_model = fit_logistic(oof_log_odds, labels, _CALIBRATION_PENALTY)
        return {view: learners[view].model for view in VIEWS}, meta_model

    def _lessons(
        self,
        unlabelled: DataFrame,
        model: LinearModel,
        teacher: str,
        student: str,
        iteration: int,
    ) -> pa.Table:
        """Sample the teacher's high-confidence pseudo-labels, with the student view's features."""
        probability = _sigmoid_column(model.column(col(teacher)))
        high_confidence = unlabelled.select(
            lit(iteration).alias("draw"), "id", student, probability.alias("chance")
        ).filter(F.abs(col("chance") - 0.5) >= self.confidence - 0.5)
        pseudo_labelled = high_confidence.withColumn("label", F.round("chance")).drop(
            "chance"
        )
        return bounded_sample(
            pseudo_labelled, self.sample_size // self.exchanges
        ).toArrow()


class _Learner:
    """Classifier for one view, fitted on ground-truth labels and all accumulated pseudo-labels."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, penalty: float):
        self._features = features
        self._labels = labels
        self._penalty = penalty
        self._folds = np.arange(len(labels)) % _FOLDS
        self._fit()

    def learn(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Add pseudo-labelled rows and refit. They have no fold, so calibration excludes them."""
        self._features = np.vstack([self._features, features])
        self._labels = np.append(self._labels, labels)
        self._folds = np.append(self._folds, np.full(len(labels), -1))
        self._fit()

    def _fit(self) -> None:
        features = self._features
        labels = self._labels
        is_ground_truth = self._folds >= 0
        oof_log_odds = np.zeros((len(labels), 1))
        for fold in range(_FOLDS):
            is_holdout = self._folds == fold
            fold_model = fit_logistic(
                features[~is_holdout], labels[~is_holdout], self._penalty
            )
            oof_log_odds[is_holdout, 0] = fold_model.log_odds(features[is_holdout])
        calibration = fit_logistic(
            oof_log_odds[is_ground_truth], labels[is_ground_truth], _CALIBRATION_PENALTY
        )
        self.unseen_log_odds = calibration.log_odds(oof_log_odds[is_ground_truth])
        self.model = fit_logistic(features, labels, self._penalty).then(calibration)


def _extract_content_features(text: bytes) -> np.ndarray:
    """Extract features from byte-class frequencies, word lengths and repetition rates."""
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lengths = np.fromiter(map(len, words), np.int64, len(words)).clip(
        max=_LONGEST_WORD_LENGTH
    )
    length_counts = np.bincount(lengths, minlength=_LONGEST_WORD_LENGTH + 1)[1:]
    hashes = window_hashes(words, 1)
    hash_sequences = hashes, np.sort(hashes), np.sort(window_hashes(words, 3))
    repeat_counts = [np.count_nonzero(seq[1:] == seq[:-1]) for seq in hash_sequences]
    byte_ratios = _IN_BYTE_CLASS @ byte_counts / max(len(text), 1)
    word_ratios = np.append(length_counts, repeat_counts) / max(len(words), 1)
    return np.sqrt(np.append(byte_ratios, word_ratios)).astype(np.float32)


def _column_to_matrix(table: pa.Table, name: str) -> np.ndarray:
    values = table[name].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), -1).astype(float)


def _sigmoid_column(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
