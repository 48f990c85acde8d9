"""Language identification by the nearest of several centroids per language.

A text becomes a unit vector of hashed character n-grams, weighted by how rare
they are. Each language is described by a few clustered centroids, so that
different kinds of writing in one language need not share a mean. A text gets
the language of the centroid with the largest cosine, and is rejected if even
that one is clearly farther away than labelled texts of its length are from theirs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta
from starmart.llm.folds import fitting_sample

UNKNOWN = "und"
DIMENSIONS = 4096
FIT_ROWS = 2000
CENTROIDS = 4
# Texts are rejected below this share of the cosine that all but the farthest hundredth of labelled texts reach.
MARGIN = 0.7
FARTHEST = 0.01
# Numbers of n-grams at which that cosine is measured, as it rises with a text's length.
LENGTHS = (30, 100, 300, 1000, 3000)
_SHARPNESS = 20.0


class LanguageModel(NamedTuple):
    """Weights of the n-gram buckets, unit centroids, each one's place in `languages`, and the least cosine at LENGTHS."""

    rarity: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    languages: tuple[str, ...]
    limits: np.ndarray


def ngram_counts(texts: Sequence[str | None]) -> np.ndarray:
    """Counts of hashed runs of one to three letters, with word edges, for each text (one row each); none without a letter."""
    codes, starts = ta.code_points([(t or "").lower() for t in texts])
    kind = ta.code_classes()[codes]
    letter = (kind == ta.LETTER) | (kind == ta.MARK)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first sign after a word stands for its edge
    at = np.flatnonzero(keep)
    gram = np.where(letter[at], codes[at], 32).astype(np.uint64)
    text = np.searchsorted(starts, at, "right") - 1
    row = text.astype(np.int64) * DIMENSIONS
    counts = np.zeros(len(texts) * DIMENSIONS, np.float32)
    run = np.zeros(len(gram), np.uint64)
    for n in range(3):
        run = run * np.uint64(0x110000) + np.roll(gram, n)  # wraps within a text only
        whole = slice(n, None) if n == 0 else np.flatnonzero(text[n:] == text[:-n]) + n
        bucket = (ta.mix(run[whole] + np.uint64(n)) % np.uint64(DIMENSIONS)).astype(np.int64)
        counts += np.bincount(row[whole] + bucket, minlength=len(counts)).astype(np.float32)
    written = np.bincount(np.searchsorted(starts, np.flatnonzero(kind == ta.LETTER), "right") - 1, minlength=len(texts))
    return counts.reshape(len(texts), DIMENSIONS) * (written > 0)[:, None]


def _unit(vectors: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(size > 0, size, 1)


def _least_cosines(counts: np.ndarray, vectors: np.ndarray, labels: np.ndarray, model: LanguageModel, seed: int) -> np.ndarray:
    """The limit of rejection at each of LENGTHS, from labelled texts thinned out to that many n-grams.

    A text is compared with the centroids of its language, and itself left
    out of the one it belongs to. One that is alone in its language has no say.
    """
    rng = np.random.default_rng(seed)
    parts = [slice(i, i + 256) for i in range(0, len(counts), 256)]
    foreign = labels[:, None] != np.array(model.languages)[model.owner]
    nearest = np.concatenate([np.where(foreign[p], -1, vectors[p] @ model.centroids.T).argmax(axis=1) for p in parts])
    sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(model.centroids))])
    reached = [[] for _ in LENGTHS]
    for p in parts:
        whole = counts[p].astype(np.int64)
        others = _unit(np.where((np.bincount(nearest)[nearest[p]] > 1)[:, None], sums[nearest[p]] - vectors[p], 0))
        for found, length in zip(reached, LENGTHS, strict=True):
            thin = rng.binomial(whole, np.minimum(1, length / whole.sum(axis=1, keepdims=True)))
            x = _unit(np.log1p(thin.astype(np.float32)) * model.rarity)
            cosine = np.where(foreign[p], 0, x @ model.centroids.T)
            cosine[np.arange(len(x)), nearest[p]] = np.einsum("ij,ij->i", x, others)
            found.append(cosine.max(axis=1))
    held = [np.concatenate(found) for found in reached]
    return np.array([MARGIN * np.quantile(x[x > 0], FARTHEST) if (x > 0).any() else 0.0 for x in held])


def fit_centroids(counts: np.ndarray, langs: Sequence[str], per_language: int = CENTROIDS, seed: int = 0) -> LanguageModel:
    """Centroids from the n-gram counts of labelled texts, by k-means on the sphere within each language."""
    rng = np.random.default_rng(seed)
    rarity = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors = _unit(np.log1p(counts.astype(np.float32)) * rarity)
    languages = tuple(sorted(set(langs)))
    labels = np.array(langs)
    centroids, owner = [], []
    for i, lang in enumerate(languages):
        own = vectors[labels == lang]
        centre = own[rng.permutation(len(own))[:per_language]]
        for _ in range(10):
            nearest = (own @ centre.T).argmax(axis=1)
            centre = _unit(np.stack([own[nearest == k].sum(axis=0) for k in range(len(centre)) if (nearest == k).any()]))
        centroids.append(centre)
        owner += [i] * len(centre)
    model = LanguageModel(rarity, np.concatenate(centroids), np.array(owner), languages, np.zeros(len(LENGTHS)))
    return model._replace(limits=_least_cosines(counts, vectors, labels, model, seed))


def train(docs: DataFrame, fit_rows: int = FIT_ROWS, per_language: int = CENTROIDS) -> LanguageModel | None:
    """Fit centroids on about `fit_rows` documents with text and a `lang`; None if there are none."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in ta.batch_slices(batches, 1):
            vectors = pa.array([row.tobytes() for row in np.minimum(ngram_counts(texts), 65535).astype(np.uint16)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), vectors], names=["lang", "counts"])

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sample = fitting_sample(known, fit_rows).select(F.col("lang").cast("string"), "text")
    table = sample.mapInArrow(gather, "lang string, counts binary").toArrow().sort_by([("lang", "ascending"), ("counts", "ascending")])
    if not table.num_rows:
        return None
    counts = np.stack([np.frombuffer(x.as_py(), np.uint16) for x in table.column("counts")])
    langs = np.array(table.column("lang").to_pylist())
    lettered = counts.any(axis=1)
    return fit_centroids(counts[lettered], langs[lettered].tolist(), per_language) if lettered.any() else None


class Found(NamedTuple):
    """For each text: the nearest language, its weight against the others, its cosine, and whether it is rejected."""

    langs: list[str]
    scores: np.ndarray
    cosines: np.ndarray
    rejected: np.ndarray


def classify(texts: Sequence[str | None], model: LanguageModel | None) -> Found:
    """Find the language of each text; `und`, rejected, for a text without letters or if there is no model."""
    langs, scores, cosines = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
    rejected = np.ones(len(texts), bool)
    for a, b in ta.slices(texts) if model else ():
        counts = ngram_counts(texts[a:b])
        lettered = counts.any(axis=1)
        cosine = _unit(np.log1p(counts) * model.rarity) @ model.centroids.T
        best = np.stack([cosine[:, model.owner == i].max(axis=1) for i in range(len(model.languages))], axis=1)
        odds = np.exp(_SHARPNESS * (best - best.max(axis=1, keepdims=True)))
        scores[a:b] = np.where(lettered, 1 / odds.sum(axis=1), 0)
        cosines[a:b] = np.where(lettered, best.max(axis=1), 0)
        limits = np.interp(np.log(np.maximum(counts.sum(axis=1), 1)), np.log(LENGTHS), model.limits)
        rejected[a:b] = ~lettered | (cosines[a:b] < limits)
        for i in np.flatnonzero(lettered):
            langs[a + i] = model.languages[best[i].argmax()]
    return Found(langs, scores, cosines, rejected)


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of every document from its whole text: doc_id, lang_pred, score, cosine, rejected.

    `score` (0 to 1) weighs the best language against the others. A null text
    and one without letters are `und` with score 0, and rejected; so is any
    text if there is no model. A rejected text with letters keeps the nearest
    language in `lang_pred`. One row per input row; only doc_id and text are read.
    """

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in ta.batch_slices(batches, 1):
            found = classify(texts, model)
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            columns = [pa.array(x, k) for x, k in zip(found, kinds, strict=True)]
            names = ["doc_id", "lang_pred", "score", "cosine", "rejected"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang_pred string, score double, cosine double, rejected boolean"
    return docs.select("doc_id", "text").mapInArrow(nearest, schema)


def keep_known(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents that are not rejected, with the language found as `lang`; other columns stay."""
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in ta.batch_slices(batches, text):
            found = classify(texts, model)
            columns = list(batch.columns)
            columns[lang] = pa.array(found.langs, batch.schema.field(lang).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(~found.rejected))

    return docs.mapInArrow(keep, docs.schema)
