"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents by shingle set, so exact duplicates add no further work.
2. ``pigeonhole`` generates candidates for the distinct sets as inverted index posting lists.
3. ``tiles`` verifies the candidates exactly, and its edges are grouped into connected components.
"""

from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.corpus import Corpus, get_distinct_join_keys, stored
from tickloom.llm.pigeonhole import JaccardSimilarity, build_candidate_lists
from tickloom.llm.tiles import CandidateVerifier, find_connected_components
from tickloom.operators.joins import lookup

SHINGLE_WORDS, THRESHOLD = 5, 0.8
SETS_PER_BLOCK = 512


def _compute_set_digests(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return ``(key, doc_id, n_shingles, digest)``, with a 128-bit digest of each shingle set."""

    @F.arrow_udf("n_shingles long, digest binary")
    def hash_shingle_sets(batch: pa.Array) -> pa.Array:
        sizes, digests = [], []
        for chunk in arrays.iter_chunks(batch):
            shingles, offsets = similarity.shingle_sets(batch[chunk])
            for start, end in pairwise(offsets.tolist()):
                sizes.append(end - start)
                digests.append(xxhash.xxh3_128_digest(shingles[start:end]))
        columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest"])

    return texts.withColumn("set", hash_shingle_sets("text")).select(
        "key", "doc_id", "set.*"
    )


def _prepare_join(
    corpus: Corpus, shingle_words: int, threshold: float, block_sets: int
) -> tuple[DataFrame, DataFrame, CandidateVerifier]:
    """Return the per-document digests, the candidates for the distinct sets, and a verifier."""
    if min(shingle_words, block_sets) < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Sizes must be at least 1, and the threshold must lie in (0, 1]"
        )
    similarity = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    texts = corpus.texts()
    digests = stored(_compute_set_digests(texts, similarity), "shingle-sets")
    sets = digests.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    sets = stored(
        sets.agg(F.min("key").alias("key"), F.count("*").alias("copies")), "sets"
    )
    deduped_texts = texts.join(
        get_distinct_join_keys(digests.join(sets, "key", "left_anti")),
        "key",
        "left_anti",
    )
    candidates = build_candidate_lists(sets, deduped_texts, similarity)
    return digests, candidates, CandidateVerifier(sets, texts, similarity, block_sets)


def with_near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``n_links`` to every row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set
    of shingles; a text shorter than ``shingle_words`` forms a single shingle. Two documents are
    linked if their Jaccard similarity is at least ``threshold``, compared as exact fractions.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and ``n_links`` is the
    number of directly linked documents. In a large near-duplicate cluster, texts close to the
    cluster's consensus are counted in linear time; the rest are compared with all their candidates,
    in tasks of about ``2 * block_sets`` texts.

    Null, empty and blank texts have no shingles and no links. Rows with the same id and text are
    treated as one document and get the same result; different texts with the same id are separate
    documents. Rows with a null id are included, and ``component_id`` is null if every id in the
    component is null. Empty input returns an empty DataFrame.
    """
    corpus = Corpus.of(docs)
    digests, candidates, verifier = _prepare_join(
        corpus, shingle_words, threshold, block_sets
    )
    links = verifier.all_links(candidates)
    link_counts = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    set_components = verifier.sets.join(link_counts, "key", "left").join(
        find_connected_components(links), "key", "left"
    )
    set_components = set_components.select(
        "digest",
        F.coalesce("least", "key").alias("least"),
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
    )
    doc_components = lookup(digests, set_components, ["digest"]).withColumns(
        {"least": F.coalesce("least", "key"), "n_links": F.zeroifnull("n_links")}
    )
    component_ids = digests.select(
        F.col("key").alias("least"), F.col("doc_id").alias("component_id")
    )
    components = lookup(doc_components, component_ids, ["least"], "inner")
    return corpus.annotated(
        components.select("key", "n_shingles", "component_id", "n_links")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` per ``with_near_duplicate_components`` component.

    Link counts are not needed, so even a very large near-duplicate cluster takes linear time.
    """
    corpus = Corpus.of(docs)
    digests, candidates, verifier = _prepare_join(
        corpus, shingle_words, threshold, block_sets
    )
    near_duplicates = find_connected_components(
        verifier.spanning_links(candidates)
    ).filter("key != least")
    exact_duplicates = digests.filter("n_shingles > 0").join(
        verifier.sets, "key", "left_anti"
    )
    return corpus.without(
        near_duplicates.select("key").union(exact_duplicates.select("key"))
    )
