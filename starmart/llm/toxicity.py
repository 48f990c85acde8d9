"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Nobody confirms that a text is harmless, so the classifier treats everything
but the confirmed examples as a mixture: a known share (the class prior) of it
is toxic too. The risk of the harmless class is estimated on the mixture minus
the toxic share, and kept from going below zero, which is where a flexible
model would start to learn single examples by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta
from starmart.llm.folds import fitting_sample
from starmart.session import staged

# Rows drawn for the mixture, and confirmed toxic ones drawn besides: both are held in the driver's memory.
FIT_ROWS = 12_000
TOXIC_ROWS = 4000
FEATURES = 512
THRESHOLD = 0.3


class ToxicityModel(NamedTuple):
    """Hashes of the words that count, sorted, their weights and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def choose_words(toxic: list[np.ndarray], mixed: list[np.ndarray], features: int = FEATURES) -> np.ndarray:
    """The words whose presence tells toxic texts from the mixture best, as sorted hashes.

    Words are ranked by the likelihood ratio of their document frequencies;
    each array holds the distinct words of one text.
    """
    everything = np.concatenate([*toxic, *mixed, np.zeros(0, np.uint64)])
    known, where = np.unique(everything, return_inverse=True)
    cut = sum(map(len, toxic))
    p = np.bincount(where[:cut], minlength=len(known))
    u = np.bincount(where[cut:], minlength=len(known))
    n, m = max(1, len(toxic)), max(1, len(mixed))

    def fit(count: np.ndarray, total: int, rate: np.ndarray) -> np.ndarray:
        rate = np.clip(rate, 1e-9, 1 - 1e-9)
        return count * np.log(rate) + (total - count) * np.log1p(-rate)

    both = (p + u) / (n + m)
    gain = fit(p, n, p / n) + fit(u, m, u / m) - fit(p, n, both) - fit(u, m, both)
    return np.sort(known[np.lexsort((known, -gain))[:features]])


def fit_pu(toxic: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier by non-negative positive-unlabelled learning.

    Rows are texts, columns features. `prior` is the share of toxic texts in
    `mixed`. With R the mean logistic loss, the risk is prior * R(toxic as 1)
    plus R(mixed as 0) - prior * R(toxic as 0), the latter part held at zero
    or above: while it is below, the step undoes it instead.
    """
    w = np.zeros(toxic.shape[1] + 1)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    a, b = (np.hstack([x, np.ones((len(x), 1))]) for x in (toxic, mixed))
    for t in range(1, steps + 1):
        pa_, pb = _sigmoid(a @ w), _sigmoid(b @ w)
        harmless = -np.log1p(-np.minimum(pb, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(pa_, 1 - 1e-12)).mean()
        down = b.T @ pb / len(b) - prior * (a.T @ pa_) / len(a)
        grad = prior * (a.T @ (pa_ - 1)) / len(a) + down if harmless >= 0 else -down
        grad[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad**2
        w -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return w[:-1], float(w[-1])


def _text_words(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct words of each text, as hashes."""
    found = ta.words(texts)
    for a, b in zip(found.first[:-1], found.first[1:], strict=True):
        yield np.unique(found.hashes[a:b])


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, features: int = FEATURES) -> ToxicityModel | None:
    """Fit on the texts in `docs` (doc_id, text) of documents in `labels` (doc_id, toxic); None without a toxic example.

    Labels with `toxic` 1 are the confirmed examples, of which about TOXIC_ROWS
    are drawn at most. About `fit_rows` of all labelled documents, whatever their label, serve
    as the unlabelled mixture. Its prior is the share of confirmed examples among all labels.
    Documents are drawn by their labels alone, and only then are their texts read.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in ta.batch_slices(batches, 1):
            held = [x.tobytes() for x in _text_words(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(held, pa.binary())], names=["toxic", "words"])

    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    rows, confirmed = known.agg(F.count(F.lit(1)), F.count_if(F.col("toxic") == 1)).first()
    if not confirmed:
        return None
    examples = fitting_sample(known.where("toxic = 1"), TOXIC_ROWS).select("doc_id", F.lit(1).alias("toxic"))
    drawn = examples.unionByName(fitting_sample(known, fit_rows).select("doc_id", F.lit(0).alias("toxic")))
    # About TOXIC_ROWS + fit_rows ids at most, so the texts stay where they are.
    sample = docs.select("doc_id", "text").join(F.broadcast(staged(drawn, "drawn-labels")), "doc_id").select("toxic", "text")
    table = sample.mapInArrow(gather, "toxic int, words binary").toArrow().sort_by([("toxic", "ascending"), ("words", "ascending")])
    held = [np.frombuffer(x, np.uint64) for x in table.column("words").to_pylist()]
    cut = len(held) - int(np.sum(table.column("toxic").to_numpy()))
    mixed, toxic = held[:cut], held[cut:]
    if not mixed or not toxic:
        return None
    words = choose_words(toxic, mixed, features)
    present = np.stack([np.isin(words, x) for x in held]).astype(np.float64)
    prior = min(0.99, confirmed / rows)
    return ToxicityModel(words, *fit_pu(present[cut:], present[:cut], prior))


def score(docs: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """Toxicity of every document from its whole text: doc_id, score (0 to 1), predicted (1 from `threshold` on).

    A null or empty text, having no words, gets the score of the bias alone;
    without a model all scores are 0. One row per input row; only doc_id and
    text are read.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in ta.batch_slices(batches, 1):
            scores = np.zeros(len(texts))
            if model:
                found = ta.words(texts)
                at = np.minimum(np.searchsorted(model.words, found.hashes), len(model.words) - 1)
                hit = np.flatnonzero(model.words[at] == found.hashes)
                text = np.searchsorted(found.first, hit, "right") - 1
                pairs = np.unique(text * len(model.words) + at[hit])
                total = np.bincount(pairs // len(model.words), model.weights[pairs % len(model.words)], len(texts))
                scores = _sigmoid(total + model.bias)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(scores >= threshold).cast(pa.int32())],
                names=["doc_id", "score", "predicted"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id {kind}, score double, predicted int")
