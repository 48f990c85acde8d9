"""The operators applied to the tables of a corpus folder; each function takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    embedding_neighbours,
    language_id,
    lexical_search,
    minhash_dedup,
    secret_scan,
    sequence_packing,
    source_mix,
    spot_signatures,
    token_counts,
    toxicity,
    url_filter,
    vector_codes,
    warc_archive,
)
from starmart.llm.folds import held_out
from starmart.session import fresh_location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a rollup fed with all documents."""
    location = fresh_location(spark, "token-totals")
    counts = token_counts.count_tokens(_table(spark, folder, "documents"))
    token_counts.commit_batch(spark, location, "documents", token_counts.signed_changes(None, counts))
    return token_counts.token_totals(spark, location)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by kind, all spans as text, and a digest of those without a checksum."""
    found = secret_scan.scan_documents(_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["kind"] != secret_scan.CHECKED)

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        count(secret_scan.ASSIGN).alias("n_assign"),
        count(secret_scan.ACCESS).alias("n_access"),
        count(secret_scan.HEX).alias("n_hex"),
        F.sha2(secret_scan.span_list(plain), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes and from which slot on, beside its source's size and target."""
    mixed = source_mix.words_taken(*source_mix.mix_documents(_table(spark, folder, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every tokenised piece in the training sequences, with a checksum of its ids."""
    pieces = sequence_packing.tokenise(_table(spark, folder, "documents"))
    return sequence_packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that saw none of the held-out ones."""
    docs = _table(spark, folder, "documents")
    model = language_id.train(docs.where(~held_out()))
    found = language_id.predict(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal and near-equal documents that each document belongs to."""
    return minhash_dedup.near_duplicates(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model that saw no held-out label."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out()))
    found = toxicity.score(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how far it survives an edit and tells the next document apart."""
    return spot_signatures.fingerprint_documents(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back through the index."""
    index = warc_archive.write_archives(_table(spark, folder, "pages"), fresh_location(spark, "archives"))
    return warc_archive.read_records(index, payloads=False).drop("payload")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal embeddings."""
    return embedding_neighbours.link_embeddings(_table(spark, folder, "embeddings"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of all with its label, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress(_table(spark, folder, "embeddings"))
    return vector_codes.with_label_errors(coded).select(
        F.col("id").alias("vec_id"),
        "code",
        "error",
        "label_error",
        F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


# Which parts of the web the crawl takes: (action, host, path).
CRAWL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl rules allow each page's address, and by which rule."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), spark.createDataFrame(CRAWL_RULES, url_filter.RULES))
