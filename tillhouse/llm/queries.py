"""Predefined corpus jobs over a data directory with ``documents``, ``pages`` and ``embeddings``."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import byte_bpe, web_archives
from tillhouse.llm.embedding_duplicates import link_similar_vectors
from tillhouse.llm.frames import utf8_bytes
from tillhouse.llm.language_id import fit_languages, identify_languages
from tillhouse.llm.mixing import schedule_mix, temperature_weight_table
from tillhouse.llm.near_duplicates import find_near_duplicate_classes
from tillhouse.llm.repeated_text import find_repeated_spans
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.vector_search import top_inner_products
from tillhouse.sources.inputs import table_path
from tillhouse.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third is held out of training to measure accuracy."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is the class representative."""
    return find_near_duplicate_classes(read_corpus(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to web archives, read them back, and return each page's record metadata."""
    pages = read_corpus(spark, data_dir, "pages")
    archive_dir = output_dir or new_scratch_path(spark)
    packages = web_archives.write_packages(pages, archive_dir, datetime.now(UTC))
    records = web_archives.read_records(web_archives.locate_records(packages))
    resolved = web_archives.resolve_revisits(records.drop("payload"))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over a context length of ``limit``."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    counts = count_tokens(
        read_corpus(spark, data_dir), tokenizer_path, splits_words=True
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link near-duplicate vectors within each label by cosine similarity and assign components."""
    return link_similar_vectors(read_corpus(spark, data_dir, "embeddings"))


def source_mix_schedule(
    spark: SparkSession, data_dir: str, temperature: float = 2.0
) -> DataFrame:
    """Return each document's position in a training order that rebalances the sources."""
    docs = read_corpus(spark, data_dir).select("doc_id", "source")
    return schedule_mix(docs, temperature_weight_table(docs, temperature))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for vectors whose id is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k)


def encoding_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return checksums of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.read(get_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return byte_bpe.encode(read_corpus(spark, data_dir), vocabulary).select(
        "doc_id",
        _as_long(F.size("token_ids"), "n_tokens"),
        F.sha2(byte_bpe.pack_ids("token_ids", vocabulary), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount of repeated text per document, with a checksum of the remaining bytes."""
    cleaned = find_repeated_spans(read_corpus(spark, data_dir).select("doc_id", "text"))
    num_bytes = F.length(utf8_bytes("text"))
    return cleaned.select(
        "doc_id",
        _as_long(num_bytes, "n_bytes"),
        _as_long(num_bytes - F.length("kept"), "n_removed"),
        _as_long(F.size("spans"), "n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _as_long(value: Column, name: str) -> Column:
    return value.cast("long").alias(name)
