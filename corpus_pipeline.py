"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its
output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by the next stage.
Every stage except the last returns the ``documents`` schema and drops any extra columns. Empty
input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.corpus import stored
from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.mixing import mix_sources
from tickloom.llm.packing import pack_sequences
from tickloom.llm.queries import (
    COUNTING_TOKENIZER,
    documents,
    train_quality_model,
    get_tokenizer_path,
)
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.token_counts import with_token_counts

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return train_quality_model(spark, sf_dir).keep_good(docs.select(*DOCUMENT_COLUMNS))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ``doc_id`` in each connected component.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    Documents with no words are never linked and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated passages of 20 or more words and update ``n_chars``.

    A document is dropped if all its words are removed. Null and empty texts are left unchanged.
    """
    cleaned = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    has_removals = F.col("n_removed") > 0
    return (
        cleaned.filter(~has_removals | (F.col("n_removed") < F.col("n_words")))
        .withColumn(
            "n_chars",
            F.when(has_removals, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(*DOCUMENT_COLUMNS)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Copies of a document keep its ``doc_id``. Null is treated as a separate source.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, keeping copies of the same text in separate sequences.

    A null or empty text is packed as a zero-token piece.
    """
    return pack_sequences(
        with_token_counts(docs, get_tokenizer_path(COUNTING_TOKENIZER))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return one row per packed piece."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
