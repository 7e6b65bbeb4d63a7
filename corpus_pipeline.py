"""Five-stage pipeline that converts raw documents to token ids in training order.

Each stage consumes the output of the previous one. Results are materialized as Parquet on the
cluster's shared storage, so losing an executor requires recomputing at most one stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import byte_bpe
from tillhouse.llm.frames import run_steps
from tillhouse.llm.language_id import fit_languages, filter_known_languages
from tillhouse.llm.mixing import mix_sources, temperature_weight_table
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.queries import BYTE_RANKS, read_corpus, get_tokenizer_path
from tillhouse.llm.repeated_text import remove_repeated_text


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages."""
    return filter_known_languages(docs, fit_languages(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, recompute ``n_chars``, and drop empty documents."""
    deduplicated_df = remove_repeated_text(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return deduplicated_df.filter(F.col("n_chars") > 0)


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature-scaled weights, downsampling the large ones."""
    return mix_sources(docs, temperature_weight_table(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``token_ids``, ``n_tokens`` and the decoded ``text``."""
    vocabulary = byte_bpe.Vocabulary.read(get_tokenizer_path(BYTE_RANKS))
    encoded_df = byte_bpe.encode(docs, vocabulary)
    with_pieces_df = encoded_df.withColumn(
        "pieces", byte_bpe.piece_table(spark, vocabulary)
    )
    return with_pieces_df.withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "text": byte_bpe.decode("token_ids", vocabulary, "pieces").cast("string"),
        }
    ).drop("pieces")


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("source_mixing", mix_documents),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result."""

    def run_stages() -> DataFrame:
        docs = read_corpus(spark, sf_dir)
        *upstream_stages, (_, final_stage) = STAGES
        for _, stage in upstream_stages:
            docs = run_steps(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return run_steps(spark, run_stages)
