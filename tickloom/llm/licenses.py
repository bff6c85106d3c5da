"""Detect licence notices in documents with fuzzy matching.

A phrase that allows ``k`` edits is split into ``k + 1`` seeds, so at least one seed must match
exactly. A single Aho-Corasick pass finds the seeds of all notices, and only the word spans around
those hits are verified with the ``regex`` library's fuzzy matching. No shuffle is required.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickloom.llm.corpus import get_unique_column_name, sanitize_text


class LicenseNotice(NamedTuple):
    """A phrase that identifies a licence, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# Names and standard wording of common licences. Short phrases require an exact match.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license version 2 0", 2),
    LicenseNotice("apache", "licensed under the apache license", 3),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 3),
    LicenseNotice("cc-by", "cc by", 0),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc0", "cc0 1 0", 0),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "permission is hereby granted free of charge", 3),
    LicenseNotice("mit", "under the mit license", 1),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 2),
    LicenseNotice("reserved", "all rights reserved", 2),
)

_SCAN_SCHEMA = (
    "n_words long, notices array<struct<start_word: long, end_word: long, start: long, end: long,"
    " label: string, phrase: string, edits: int>>"
)
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


def _split_normalized_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class _LicenseScanner:
    """Match notices using a seed automaton and fuzzy patterns, compiled once per task."""

    def __init__(self, notices: Iterable[LicenseNotice]) -> None:
        self._seeds = ahocorasick.Automaton()
        self._patterns = {}
        for notice in notices:
            phrase, n_seeds = notice.phrase, notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed = phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice, end - 1)]
                )
            self._patterns[notice] = [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={n}}}")
                for n in range(n_seeds)
            ]
        self._seeds.make_automaton()

    def _verified(
        self,
        notice: LicenseNotice,
        normalized_text: str,
        word_starts: list[int],
        candidate_starts: Iterable[int],
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(edits, start_word, end_word)`` for each match near a candidate start offset."""

        def find_nearby_words(position: int) -> range:
            low = position - notice.max_edits
            high = position + notice.max_edits
            return range(bisect_left(word_starts, low), bisect_right(word_starts, high))

        patterns = self._patterns[notice]
        for start_word in {
            word_idx
            for start in candidate_starts
            for word_idx in find_nearby_words(start)
        }:
            for end_word in find_nearby_words(
                word_starts[start_word] + len(notice.phrase) + 1
            ):
                span_text = normalized_text[
                    word_starts[start_word] : word_starts[end_word] - 1
                ]
                if patterns[-1].fullmatch(span_text):
                    yield sum(
                        not pattern.fullmatch(span_text) for pattern in patterns
                    ), start_word, end_word

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the text's word count and its matched notices, sorted by position."""
        words = _split_normalized_words(text)
        normalized_text = b" ".join(words).decode()
        candidates = defaultdict(set)
        for position, seed_entries in self._seeds.iter(normalized_text):
            for notice, offset in seed_entries:
                candidates[notice].add(position - offset)
        if not candidates:
            return len(words), []
        word_spans = [
            word.span()
            for word in regex.finditer(
                "[^ ]+", text.translate(_NORMALIZATION_TABLE).decode()
            )
        ]
        word_starts = list(
            accumulate((end - start + 1 for start, end in word_spans), initial=0)
        )
        matches = []
        for notice, candidate_starts in candidates.items():
            matched_words: set[int] = set()
            for edits, start_word, end_word in sorted(
                self._verified(notice, normalized_text, word_starts, candidate_starts)
            ):
                if not edits or matched_words.isdisjoint(range(start_word, end_word)):
                    matched_words.update(range(start_word, end_word))
                    char_span = word_spans[start_word][0], word_spans[end_word - 1][1]
                    matches.append(
                        (
                            start_word,
                            end_word,
                            *char_span,
                            notice.label,
                            notice.phrase,
                            edits,
                        )
                    )
        return len(words), sorted(matches)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Add ``n_words``, ``notices``, ``labels`` and ``score`` to every row.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. A match is a
    sequence of whole words that, joined by spaces, is within the phrase's maximum edit distance.
    Each match has a word span ``[start_word, end_word)``, a character span ``[start, end)``, and
    its ``label``, ``phrase`` and ``edits``. All exact matches are reported; overlapping fuzzy
    matches of a phrase are resolved by fewest edits, then earliest position. ``labels`` are
    distinct and sorted. ``score`` is the highest ``1 - edits / len(phrase)``, or 0 with no matches.

    Each text is scanned in full and independently, so duplicate rows and null ids are preserved.
    Null and empty texts have no words or notices. Empty input returns an empty DataFrame.
    """
    normalized_notices = {
        notice._replace(
            phrase=b" ".join(_split_normalized_words(notice.phrase.encode())).decode()
        )
        for notice in notices
    }
    if not normalized_notices or not all(
        0 <= notice.max_edits < len(notice.phrase) for notice in normalized_notices
    ):
        raise ValueError(
            "Give one notice or more, each with more characters than edits"
        )
    result_type = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(normalized_notices)
        for texts in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in texts], arrow_type)

    scan_col = get_unique_column_name(docs, "scan")
    matches = F.col(scan_col)["notices"]
    match_scores = F.transform(
        matches, lambda notice: 1 - notice["edits"] / F.length(notice["phrase"])
    )
    output_columns = {
        "n_words": F.col(scan_col)["n_words"],
        "notices": matches,
        "labels": F.sort_array(F.array_distinct(matches["label"])),
        "score": F.coalesce(F.array_max(match_scores), F.lit(0.0)),
    }
    scanned = docs.withColumn(scan_col, scan_texts(sanitize_text().cast("binary")))
    return scanned.withColumns(output_columns).drop(scan_col)
