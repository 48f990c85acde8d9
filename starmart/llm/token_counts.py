"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change is a set of signed rows: an inserted document counts +1, a deleted one
-1, and a revised one -1 with its old count and +1 with its new one. Totals are
sums of signed rows, so a batch of changes costs its own size, never the
corpus's. Each batch has an id and takes effect once, however often it is sent.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.llm import textarrays as ta
from starmart.llm import tokenizing

KEYS = ("source", "lang", "tokenizer")
_COMMITS = "batch_id string, run_id string, committed_at timestamp"


def count_tokens(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """Tokens of every document's whole text: doc_id, source, lang, tokenizer, tokens.

    `tokenizer`, a file in `folder` (default: the folder that TOKENIZER_DIR
    names on each machine), is also the version under which tokens are counted.
    A null text counts as empty, with no tokens. One row per input row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizing.word_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer))
        for batch, texts in ta.batch_slices(batches, 3):
            _, bounds = encoder.encode(texts)
            tokens = pa.array(bounds[1:] - bounds[:-1], pa.int64())
            names = pa.array([tokenizer] * batch.num_rows, pa.string())
            columns = [batch.column(0), batch.column(1), batch.column(2), names, tokens]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *KEYS, "tokens"])

    plain = docs.select("doc_id", F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    kind = plain.schema["doc_id"].dataType.simpleString()
    return plain.mapInArrow(count, f"doc_id {kind}, source string, lang string, tokenizer string, tokens bigint")


def signed_changes(removed: DataFrame | None, added: DataFrame | None) -> DataFrame:
    """Signed rows (source, lang, tokenizer, documents, tokens) from counts that go and counts that come.

    A revised document is in both: with the count it had and with its new one.
    """
    parts = [
        counts.select(*KEYS, F.lit(sign).cast("bigint").alias("documents"), (F.col("tokens") * sign).alias("tokens"))
        for counts, sign in ((removed, -1), (added, 1))
        if counts is not None
    ]
    if not parts:
        raise ValueError("no counts given")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _commits(spark: SparkSession, location: str) -> DataFrame:
    try:
        return spark.read.schema(_COMMITS).parquet(f"{location}/commits")
    except AnalysisException:  # nothing committed yet
        return spark.createDataFrame([], _COMMITS)


def commit_batch(spark: SparkSession, location: str, batch_id: str, changes: DataFrame) -> bool:
    """Add a batch of signed rows to the rollup at `location`; False if the batch was there already.

    The summed changes are written first, under a name of their own, and count
    only once a row in `commits` names them. A run that fails before leaves
    the totals as they were. If two runs commit one batch id at the same time,
    readers take the earlier.
    """
    if _commits(spark, location).where(F.col("batch_id") == batch_id).limit(1).count():
        return False
    run = uuid.uuid4().hex
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.withColumn("run_id", F.lit(run)).write.mode("append").parquet(f"{location}/deltas")
    row = spark.range(1).select(
        F.lit(batch_id).alias("batch_id"), F.lit(run).alias("run_id"), F.current_timestamp().alias("committed_at")
    )
    row.write.mode("append").parquet(f"{location}/commits")
    return True


def token_totals(spark: SparkSession, location: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all committed batches.

    Null sources and languages form groups of their own; groups whose
    documents were all deleted are left out.
    """
    first = Window.partitionBy("batch_id").orderBy("committed_at", "run_id")
    runs = _commits(spark, location).withColumn("_n", F.row_number().over(first)).where("_n = 1").select("run_id")
    try:
        deltas = spark.read.parquet(f"{location}/deltas")
    except AnalysisException:  # no batch yet
        deltas = spark.createDataFrame(
            [], "source string, lang string, tokenizer string, documents bigint, tokens bigint, run_id string"
        )
    sums = deltas.join(runs, "run_id", "left_semi").groupBy(*KEYS)
    totals = sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents <> 0 or tokens <> 0")
