"""Shared helpers for corpus operators: document keys, materialization and row replication."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tickloom.operators.joins import lookup
from tickloom.session import with_default_config
from tickloom.workspace import materialize

_STAGE_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several off-heap copies of each text batch are held during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20,
}
COPIES_PER_TASK = 10_000
BROADCAST_KEYS_SETTING = "spark.tickloom.broadcastKeys"
_DEFAULT_MAX_BROADCAST_KEYS = 1_000_000


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory and release its shuffle files."""
    with with_default_config(df.sparkSession, _STAGE_CONFIG):
        return materialize(df, label)


def broadcast_if_small(df: DataFrame, num_entries: int) -> DataFrame:
    """Add a join hint to a narrow DataFrame of ``num_entries`` keys or intervals.

    Up to the configured limit (one million entries by default), it is broadcast to avoid shuffling
    the texts it is joined with. Above the limit, a sort-merge join is used.
    """
    threshold = int(
        df.sparkSession.conf.get(
            BROADCAST_KEYS_SETTING, str(_DEFAULT_MAX_BROADCAST_KEYS)
        )
    )
    return df.hint("broadcast" if num_entries <= threshold else "merge")


def get_distinct_join_keys(df: DataFrame) -> DataFrame:
    """Return the distinct ``key`` values of ``df`` for a semi-join or anti-join with texts."""
    keys = stored(df.select("key").distinct(), "keys")
    return broadcast_if_small(keys, keys.count())


def replicate_rows(
    df: DataFrame, count_column: str, index_column: str, spread: bool = True
) -> DataFrame:
    """Replicate each row ``count_column`` times, with a zero-based copy index in ``index_column``.

    With ``spread``, large counts are split into batches and repartitioned so that many tasks make
    the copies. This costs a shuffle, which callers can skip if the counts are known to be small.
    """
    df = df.filter(F.col(count_column) > 0)
    first_index = F.lit(0).cast("long")
    last_index = F.col(count_column) - 1
    if not spread:
        return df.withColumn(
            index_column, F.explode(F.sequence(first_index, last_index))
        )
    batch_starts = F.sequence(first_index, last_index, F.lit(COPIES_PER_TASK))
    copy_indices = F.sequence(
        index_column, F.least(last_index, F.col(index_column) + COPIES_PER_TASK - 1)
    )
    batches = df.withColumn(index_column, F.explode(batch_starts))
    batches = batches.repartition(get_shuffle_partitions(df.sparkSession))
    return batches.withColumn(index_column, F.explode(copy_indices))


@dataclass(frozen=True)
class Corpus:
    """Rows with a bigint surrogate key that identifies each document and preserves ``doc_id`` order.

    Rows with the same ``doc_id`` and text are one document. Different texts with the same ID are
    separate documents in a deterministic order, and documents with a null ID sort last.
    """

    rows: DataFrame
    key: str
    has_repeats: bool

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Assign document keys. Unique, non-null integer IDs are used as is; others are ranked."""
        key_column = get_unique_column_name(docs, "key")
        null_or_duplicate_ids = (
            docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
        )
        if (
            isinstance(docs.schema["doc_id"].dataType, IntegralType)
            and null_or_duplicate_ids.isEmpty()
        ):
            return cls(
                docs.withColumn(key_column, F.col("doc_id").cast("long")),
                key_column,
                False,
            )
        natural_key = get_unique_column_name(docs, "name")
        key_fields = (
            F.isnull("doc_id").alias("last"),
            "doc_id",
            F.sha2(sanitize_text(), 256).alias("text"),
        )
        keyed_docs = docs.withColumn(natural_key, F.struct(*key_fields))
        sorted_keys = keyed_docs.select(natural_key).distinct().orderBy(natural_key)
        key_mapping = stored(
            sorted_keys.withColumn(key_column, F.monotonically_increasing_id()),
            "document-keys",
        )
        return cls(
            lookup(keyed_docs, key_mapping, [natural_key], "inner").drop(natural_key),
            key_column,
            True,
        )

    def documents(self) -> DataFrame:
        """Return the rows deduplicated by document key, including the key column."""
        return self.rows.dropDuplicates([self.key]) if self.has_repeats else self.rows

    def texts(self) -> DataFrame:
        """Return one ``(key, doc_id, text)`` row per document."""
        key = F.col(self.key).alias("key")
        return self.documents().select(key, "doc_id", sanitize_text().alias("text"))

    def annotated(self, results: DataFrame) -> DataFrame:
        """Join ``results``, which must have at most one row per ``key``, onto every corpus row."""
        results = results.withColumnRenamed("key", self.key)
        docs = self.rows.drop(*(name for name in results.columns if name != self.key))
        return lookup(docs, results, [self.key]).drop(self.key)

    def without(self, keys: DataFrame) -> DataFrame:
        """Return one row for each document whose ``key`` is not in ``keys``."""
        excluded_keys = get_distinct_join_keys(keys).toDF(self.key)
        return (
            self.documents().join(excluded_keys, self.key, "left_anti").drop(self.key)
        )
