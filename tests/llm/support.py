"""Helpers for building small test corpora. All texts in this module are synthetic."""

import random

import duckdb
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key _key _KEY_ _name _cut _scan _source _table count copy number piece shard draw cluster "
    "removed n_words n_removed n_shingles component component_id n_links digest Score labels "
    "notices statistics label sketch fingerprint shuffle_key n_copies rate size weight start id "
    "values block a.b"
).split()


def generate_unique_text(seed, n_words):
    """Return a list of random words that shares no passage with those from other seeds."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n_words)]


def text(seed, n_words):
    return " ".join(generate_unique_text(seed, n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "  Two\twords\n",
    "İstanbul ǅ ß ΟΔΟΣ é ́x 😀😀 中文 no break\u0085here\x1cand\x00null",
    "It's <|endoftext|> they'll<|endoftext|><|startoftext|> 'S 1234 ''s \n's",
    "a" * 5000,
    text("very long", 60_000),
]


def make_documents_df(spark, rows):
    """Build a documents DataFrame from texts or ``(doc_id, text[, source])`` tuples."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [
        (
            doc_id,
            body,
            "en",
            source[0] if source else "web",
            None if body is None else len(body),
        )
        for doc_id, body, *source in rows
    ]
    return make_df(spark, records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split(body):
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (body or "").encode().split()]


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
