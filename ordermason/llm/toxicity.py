"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderation labels toxic texts but rarely labels clean ones, and the unlabelled corpus is itself
partly toxic. Given the class prior, the loss on clean texts can still be estimated as the loss on
unlabelled texts minus the prior times the loss on toxic texts. Training keeps this estimate
non-negative, as in Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator"
(2017), which prevents the model from overfitting the labelled positives.

Spark counts words and stems over all distinct texts and selects the *cues*: terms that are strongly
overrepresented in the positives. NumPy then fits their weights on a bounded sample. The top cues
each get their own weight, and the rest are hashed into a fixed number of shared weights.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    desc,
    explode,
    expr,
    greatest,
    log,
    shiftright,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from ordermason.llm.logistic import sigmoid
from ordermason.llm.scale import bounded_sample, broadcast_if_small, stored
from ordermason.llm.texts import WordCache, apply_text_udf, text_or_empty

# Each word yields itself and its prefixes, which act as stems shared by its inflected forms.
_WORD = re.compile(r"\w+")
_STEM_LENGTHS = (4, 6)
# Minimum log-likelihood ratio for a cue, and the number of terms buffered before flushing counts.
_LEAST_EVIDENCE = 4.5
_TERMS_IN_MEMORY = 300_000
# Number of hash buckets for the remaining cues, and parameters of the Bloom filter storing them.
_SHARED_WEIGHTS = 1024
_FILTER_BITS = 2**26
_FILTER_PROBES = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear log-odds model over ``log(1 + n)``, where n is each cue's count in a text.

    ``further`` is an optional Bloom filter of hashed cues, whose weights follow those of ``cues``.
    """

    cues: Sequence[str]
    weights: np.ndarray
    bias: float
    further: bytes = b""

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``score`` column from 0 to 1, replacing any existing column of that name.

        The score depends only on the full text; clean text around a toxic passage does not dilute
        it. Null and empty texts score like any text without cues. Identical texts get equal scores,
        duplicate rows are kept, other columns may be null, and empty input gives empty output.
        """
        return docs.withColumn("score", self._score(text_column))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows of ``docs`` whose :meth:`score` is below ``threshold``, unchanged."""
        return docs.filter(self._score(text_column) < threshold)

    def _score(self, text_column: str) -> Column:
        counter = _TermCounter(self.cues, self.further)

        def score_text(text: bytes) -> float:
            indices, values = counter.features(text)
            return float(sigmoid(self.bias + self.weights[indices] @ values))

        return apply_text_udf(score_text, "double", text_or_empty(text_column))


@dataclass(frozen=True)
class PositiveUnlabelledTrainer:
    """Fits a :class:`ToxicityModel`.

    Training uses up to ``sample_size`` positive and ``sample_size`` unlabelled texts, represented
    as cue counts. Cues outside the top ``max_cues`` share weights through feature hashing. The L1
    and L2 penalties are expressed in units of false negatives.
    """

    sample_size: int = 20_000
    max_cues: int = 2_000
    l1_penalty: float = 0.03
    l2_penalty: float = 0.01
    steps: int = 400
    learning_rate: float = 0.1

    def fit(
        self,
        toxic: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        text_column: str = "text",
    ) -> ToxicityModel:
        """Fit on ``toxic`` texts and an ``unlabelled`` corpus whose toxic fraction is ``prior``.

        Texts are deduplicated, and ``prior`` refers to distinct texts. The corpus may include the
        labelled positives. Null texts are treated as empty. If no cues are found, for example when
        there are no positives, the model classifies every text as non-toxic.
        """
        if not 0 <= prior <= 1:
            raise ValueError("The prior is a share, from 0 to 1.")
        text = text_or_empty(text_column).alias("text")
        corpus = _deduplicate_texts(unlabelled.select(text))
        positives = stored(toxic.select(text).distinct())
        cues, bloom_filter = self._cues(positives, corpus)
        if not (cues or bloom_filter) or not prior:
            return ToxicityModel([], np.zeros(0), _log_odds(min(prior, 0.25)))
        counter = _TermCounter(cues, bloom_filter)
        samples = [_Sample(self._sample(df), counter) for df in (positives, corpus)]
        per_cue, hashed, (bias,) = np.split(
            self._minimise_risk(*samples, prior), [len(cues), -1]
        )
        nonzero = np.flatnonzero(per_cue)
        weights = np.append(per_cue[nonzero], hashed)
        return ToxicityModel(
            [cues[index] for index in nonzero], weights, bias, bloom_filter
        )

    def _sample(self, texts: DataFrame) -> DataFrame:
        return bounded_sample(texts, self.sample_size)

    def _cues(self, positives: DataFrame, corpus: DataFrame) -> tuple[list[str], bytes]:
        """Return the top terms overrepresented in ``positives``, and a Bloom filter of the rest."""
        positive_fraction = positives.count() / max(corpus.count(), 1)
        observed = col("seen")
        expected = positive_fraction * greatest("seen", "texts")
        log_likelihood_ratio = observed * log(observed / expected) - (
            observed - expected
        )
        candidates = stored(
            _compute_document_frequencies(positives)
            .toDF("term", "seen")
            .filter(observed > 1)
            .join(_compute_document_frequencies(corpus), "term", "left")
            .filter(
                (observed > 2 * expected) & (log_likelihood_ratio >= _LEAST_EVIDENCE)
            )
            .select("term", log_likelihood_ratio.alias("evidence"))
        )
        top = (
            candidates.orderBy(desc("evidence"), "term")
            .limit(self.max_cues)
            .select("term")
        )
        cues = [row.term for row in top.collect()]
        if candidates.count() == len(cues):
            return cues, b""
        return cues, _build_bloom_filter(candidates.join(top, "term", "left_anti"))

    def _minimise_risk(
        self, toxic: "_Sample", unlabelled: "_Sample", prior: float
    ) -> np.ndarray:
        """Minimise the non-negative sigmoid risk with Adam; return the weights, then the bias."""
        model = np.append(np.zeros(toxic.width), _log_odds(prior))
        avg = np.zeros_like(model)
        avg_sq = np.zeros_like(model)
        for step in range(self.steps):
            pos_score, pos_grad = toxic.flagged(model)
            corpus_score, corpus_grad = unlabelled.flagged(model)
            neg_risk = corpus_score - prior * pos_score
            neg_grad = corpus_grad - prior * pos_grad
            # A risk estimate below zero indicates overfitting, so correct it by gradient ascent.
            grad = neg_grad - prior * pos_grad if neg_risk >= 0 else -neg_grad
            grad[:-1] += (
                (self.l1_penalty + self.l2_penalty * model[:-1]) * prior / toxic.count
            )
            avg = 0.9 * avg + 0.1 * grad
            avg_sq = 0.99 * avg_sq + 0.01 * grad**2
            model -= (
                self.learning_rate
                * (1 - step / self.steps)
                * avg
                / (np.sqrt(avg_sq) + 1e-12)
            )
            model[:-1] = np.maximum(model[:-1], 0)
        return model


class _TermCounter:
    def __init__(self, cues: Sequence[str], bloom_filter: bytes):
        self.width = len(cues) + (_SHARED_WEIGHTS if bloom_filter else 0)
        cue_to_index = {cue: index for index, cue in enumerate(cues)}

        def iter_feature_indices(word: str) -> Iterator[int]:
            for term in _extract_terms(word):
                if term in cue_to_index:
                    yield cue_to_index[term]
                elif bloom_filter:
                    bits = _bloom_bit_positions(term.encode())
                    if all(bloom_filter[bit // 8] >> bit % 8 & 1 for bit in bits):
                        yield len(cue_to_index) + bits[0] % _SHARED_WEIGHTS

        self._cues_in = WordCache(lambda word: tuple(iter_feature_indices(word)))

    def features(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and ``log(1 + count)`` values for the cues in ``text``."""
        counts = Counter(
            chain.from_iterable(map(self._cues_in.__getitem__, _words(text)))
        )
        return np.array(list(counts), np.int64), np.log1p(list(counts.values()))


class _Sample:
    """A sparse feature matrix for a bounded sample of texts."""

    def __init__(self, texts: DataFrame, counter: _TermCounter):
        features = apply_text_udf(
            counter.features, "cues array<long>, values array<double>", col("text")
        )
        df = texts.select(xxhash64("text").alias("order"), features.alias("found"))
        table = df.select("order", "found.*").toArrow().sort_by("order")
        indices = table["cues"].combine_chunks()
        values = table["values"].combine_chunks()
        self.count, self.width = len(table), counter.width
        self._rows = indices.value_parent_indices().to_numpy()
        self._cues = indices.flatten().to_numpy()
        self._values = values.flatten().to_numpy()

    def flagged(self, model: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient with respect to the weights and bias."""
        weighted_sums = np.bincount(
            self._rows, self._values * model[self._cues], self.count
        )
        scores = sigmoid(weighted_sums + model[-1])
        logit_grads = scores * (1 - scores) / self.count
        weight_grads = np.bincount(
            self._cues, self._values * logit_grads[self._rows], self.width
        )
        return scores.mean(), np.append(weight_grads, logit_grads.sum())


def _bloom_bit_positions(term: bytes) -> list[int]:
    return [
        xxh3_64_intdigest(term, seed) % _FILTER_BITS for seed in range(_FILTER_PROBES)
    ]


def _build_bloom_filter(terms: DataFrame) -> bytes:
    """Build a fixed-size Bloom filter over the ``term`` column; rare false positives can occur."""
    bits = terms.select(
        explode(apply_text_udf(_bloom_bit_positions, "array<int>", col("term"))).alias(
            "bit"
        )
    )
    mask = bit_or(expr("shiftleft(1L, bit % 64)")).alias("mask")
    nonzero_masks = (
        bits.groupBy(shiftright("bit", 6).alias("place")).agg(mask).toArrow()
    )
    bitset = np.zeros(_FILTER_BITS // 64, "<i8")
    bitset[nonzero_masks["place"].to_numpy()] = nonzero_masks["mask"].to_numpy()
    return bitset.tobytes()


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate ``texts``, shuffling only those with a duplicate hash for full comparison."""
    hashed = texts.withColumn("hash", xxhash64("text"))
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    duplicate_hashes = broadcast_if_small(stored(duplicate_hashes))
    deduped = stored(
        hashed.join(duplicate_hashes, "hash", "left_semi").select("text").distinct()
    )
    return (
        hashed.join(duplicate_hashes, "hash", "left_anti").select("text").union(deduped)
    )


def _compute_document_frequencies(texts: DataFrame) -> DataFrame:
    """Count the ``texts`` that contain each ``term``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for text in chain.from_iterable(batch[0] for batch in batches):
            counts.update(set(_extract_terms(*set(_words(text.as_py())))))
            if len(counts) >= _TERMS_IN_MEMORY:
                yield pa.record_batch(
                    {"term": list(counts), "texts": list(counts.values())}
                )
                counts.clear()
        if counts:
            yield pa.record_batch(
                {"term": list(counts), "texts": list(counts.values())}
            )

    encoded = texts.select(col("text").cast("binary"))
    partial_counts = encoded.mapInArrow(count_terms, "term string, texts long")
    return partial_counts.groupBy("term").agg(F.sum("texts").alias("texts"))


def _words(text: bytes) -> list[str]:
    return _WORD.findall(text.decode(errors="replace").casefold())


def _extract_terms(*words: str) -> tuple[str, ...]:
    stems = [
        f"{word[:size]}-"
        for size in _STEM_LENGTHS
        for word in words
        if len(word) > size
    ]
    return *words, *stems


def _log_odds(probability: float) -> float:
    probability = min(max(probability, 1e-6), 1 - 1e-6)
    return math.log(probability / (1 - probability))
