"""From raw documents to packed training sequences, in stages that each write and reread their documents.

Each stage takes (spark, documents, corpus folder) and returns the documents it
keeps, with the columns of `documents`; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import language_id, minhash_dedup, secret_scan, sequence_packing, source_mix
from starmart.operators import broadcast_if_small
from starmart.session import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text or letters, and those far from every language; set `lang` to the one found."""
    return language_id.keep_known(docs, language_id.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal or near-equal ones."""
    groups = minhash_dedup.near_duplicates(docs)
    dropped = broadcast_if_small(staged(groups.where("not kept").select("doc_id"), "dropped"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark; all documents stay."""
    return secret_scan.mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    return source_mix.resample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and give every piece its place in a training sequence."""
    return sequence_packing.pack(sequence_packing.tokenise(docs))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
