"""Corpus queries with production settings, each a function of ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``labels`` and ``embeddings`` tables as ``NAME.parquet``.
Tokenizers are loaded from ``tokenizer_dir``, or from the ``TOKENIZER_DIR`` environment variable's
directory by default.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.corpus import sanitize_text
from tickloom.llm.jaccard_join import with_near_duplicate_components
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.mixing import mix_sources
from tickloom.llm.packing import pack_sequences
from tickloom.llm.quality import KEEP_THRESHOLD, QualityModel
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.token_counts import with_token_counts
from tickloom.llm.token_store import TokenStore
from tickloom.llm.top_k import BitSlicedIndex
from tickloom.workspace import make_unique_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
STORING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOKEN_LIMIT = 1024
# Phrases whose exact matches are counted in the licence report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``(doc_id, text, lang, source, n_chars)``."""
    return _table(spark, data_dir, "documents")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file on the machine that submits the job."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the classifier's 20% holdout set."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    train_labels = _table(spark, data_dir, "labels").filter(~is_held_out())
    return QualityModel.fit(documents(spark, data_dir), train_labels)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for each vector whose id is a multiple of 50."""
    vectors = _table(spark, data_dir, "embeddings")
    return BitSlicedIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(documents(spark, data_dir))


def token_id_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token ids and read back each document's location, length and checksum."""
    store_path = make_unique_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(STORING_TOKENIZER, tokenizer_dir)
    TokenStore.write(
        documents(spark, data_dir), store_path, tokenizer_path, EOS_TOKEN_ID
    )
    store = TokenStore.open(spark, store_path)
    return store.read(store.index(spark), as_bytes=True).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
        "shard",
        "offset",
        "n_bytes",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and remaining text hash."""
    normalized_text = F.regexp_replace(
        sanitize_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    deduped_docs = remove_repeated_passages(documents(spark, data_dir))
    return deduped_docs.select("doc_id", "n_words", "n_removed", digest)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences and the positions of exact ``BASE_PHRASES`` matches."""
    base_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )
    spans = F.transform(
        "notices",
        lambda notice: F.concat_ws(
            ":", notice["label"], notice["start"], notice["end"]
        ),
    )
    return scan_licenses(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start_word"]).alias("first_word"),
        F.array_max(base_matches["start_word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        F.array_join(spans, ",").alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 1,024-token context limit."""
    tokenizer_path = get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return with_token_counts(documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training on 80% of the labels."""
    predicted = (F.col("score") >= KEEP_THRESHOLD).cast("int").alias("predicted")
    scored = train_quality_model(spark, data_dir).score(documents(spark, data_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate components using four-word shingles and a Jaccard threshold of 0.85."""
    components = with_near_duplicate_components(
        documents(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the bin assignments."""
    tokenizer_path = get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return pack_sequences(with_token_counts(documents(spark, data_dir), tokenizer_path))
