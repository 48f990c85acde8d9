"""A fixed split of labelled documents, and bounded samples to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's labels are set aside for testing: by the CRC-32 of its id as text."""
    fold = F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def fitting_sample(rows: DataFrame, at_most: int, seed: int = 0) -> DataFrame:
    """About `at_most` rows at most, drawn by a hash of doc_id, so that reruns draw the same."""
    total = rows.count()
    if total <= at_most:
        return rows
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < int(at_most / total * (1 << 30)))
