"""Detect licences in documents with a single Aho-Corasick pass over each text.

Phrases are matched on whole words, ignoring ASCII case, ASCII punctuation and line breaks. One of
them is the tag ``SPDX-License-Identifier:``, whose expression is then evaluated.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    flatten,
    size,
    sort_array,
)

from memtide.llm.batches import annotate_documents
from memtide.llm.corpus import read_documents
from memtide.llm.licence_catalog import (
    BASE_PHRASES,
    FAMILIES,
    RESERVED,
    UNKNOWN,
    LicenceFamily,
    LicenceTerms,
)
from memtide.llm.licence_expressions import (
    evaluate_postfix,
    tokenize_expression,
    to_postfix,
)
from memtide.sources.dataset import ensure_min_parallelism

# Confidence that each kind of finding is a licence declaration.
EVIDENCE_WEIGHTS = {"tag": 1.0, "notice": 0.8, "name": 0.5, "broken_tag": 0.3}

_TAG = "spdx license identifier"
_TAG_END = re.compile(rb"identifier[\"' \t]*:[\"' \t]*", re.IGNORECASE)
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_SCAN_SCHEMA = (
    "n_words BIGINT, base_places ARRAY<STRUCT<word: BIGINT, label: STRING>>, "
    "findings ARRAY<STRUCT<word: BIGINT, kind: STRING, wording: STRING, "
    "labels: ARRAY<STRING>, terms: STRING>>, "
    "terms STRING, score DOUBLE"
)


class _Finding(NamedTuple):
    word: int
    kind: str
    wording: str
    families: list[LicenceFamily]
    terms: LicenceTerms


class _LicenceScanner:
    def __init__(self):
        self._phrases = {
            phrase: (kind, family)
            for family in FAMILIES
            for kind, phrases in (("name", family.names), ("notice", family.notices))
            for phrase in phrases
        }
        self._automaton = ahocorasick.Automaton()
        for phrase in (*self._phrases, *BASE_PHRASES, _TAG):
            self._automaton.add_word(f" {phrase} ", phrase)
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        """Scan one text and return a row matching ``_SCAN_SCHEMA``."""
        normalized = text.translate(_WORD_BYTES)
        words = normalized.split()
        matches = sorted(self._matches(words), key=lambda match: (match[0], -match[1]))
        base_matches = [
            (start, BASE_PHRASES[phrase])
            for start, _, phrase in matches
            if phrase in BASE_PHRASES
        ]

        tags = list(
            _parse_spdx_tags(
                text,
                normalized,
                [start for start, _, phrase in matches if phrase == _TAG],
            )
        )
        findings = sorted(
            [*tags, *self._outermost(matches)], key=lambda finding: finding.word
        )
        priority_findings = (
            [finding for finding in tags if finding.kind == "tag"]
            or [finding for finding in findings if finding.families != [RESERVED]]
            or findings
        )
        finding_rows = [
            (
                word_idx,
                kind,
                wording,
                [family.label for family in families],
                terms.name.lower(),
            )
            for word_idx, kind, wording, families, terms in findings
        ]
        strictest = (
            max(finding.terms for finding in priority_findings).name.lower()
            if priority_findings
            else None
        )
        score = max(
            (EVIDENCE_WEIGHTS[finding.kind] for finding in findings), default=0.0
        )
        return len(words), base_matches, finding_rows, strictest, score

    def _matches(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """Yield (start word index, exclusive end word index, phrase) for every match in ``words``."""
        line = b" ".join([b"", *words, b""]).decode("latin-1")
        offset = end = 0
        for match_end, phrase in self._automaton.iter(line):
            end = end + line.count(" ", offset, match_end)
            offset = match_end
            yield end - len(phrase.split()), end, phrase

    def _outermost(self, matches: list[tuple[int, int, str]]) -> Iterator[_Finding]:
        """Yield the name and notice matches that are not contained in a longer one."""
        covered_end = 0
        for start, end, phrase in matches:
            if end > covered_end and phrase in self._phrases:
                kind, family = self._phrases[phrase]
                yield _Finding(start, kind, phrase, [family], family.terms)
                covered_end = end


def scan_licences(docs: DataFrame) -> DataFrame:
    """Annotate each document with the licences detected in its full ``text``, without a shuffle.

    A null text is treated as empty. A tag that cannot be parsed produces a finding with unknown terms.
    All rows are kept, including duplicates, and existing columns with the names below are replaced.

    Returns:
        ``docs`` with ``n_words``; ``base_places``, the word positions of the three most common licence
        names; all ``findings``; the strictest ``terms`` among them, or null; and the highest evidence
        weight as ``score``. Tags take precedence over prose, and any licence over "all rights reserved".
    """

    def make_annotator():
        scanner = _LicenceScanner()
        return lambda texts: zip(*map(scanner.scan, texts))

    return annotate_documents(docs, make_annotator, _SCAN_SCHEMA)


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the word positions of the most common licence names."""
    scanned = scan_licences(ensure_min_parallelism(read_documents(spark, data_dir)))
    base_labels = array_distinct("base_places.label")
    labels = array_union(base_labels, flatten("findings.labels"))
    return scanned.select(
        "doc_id",
        "n_words",
        size("base_places").cast("bigint").alias("n_base"),
        array_min("base_places.word").alias("first_word"),
        array_max("base_places.word").alias("last_word"),
        array_join(sort_array(base_labels), ",").alias("base_labels"),
        array_join(sort_array(labels), ",").alias("labels"),
        "score",
        "terms",
    )


def _parse_spdx_tags(
    text: bytes, normalized: bytes, tag_word_indices: list[int]
) -> Iterator[_Finding]:
    """Evaluate the SPDX tags starting at the given word indices. A tag with no colon is skipped as prose."""
    if not tag_word_indices:
        return
    in_word = np.frombuffer(b" " + normalized, np.uint8) != ord(" ")
    word_starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])
    for word_idx, end in zip(
        tag_word_indices, [*word_starts[tag_word_indices[1:]], len(text)]
    ):
        if colon_match := _TAG_END.match(text, word_starts[word_idx + 2]):
            tokens = list(tokenize_expression(text, colon_match.end(), end))
            try:
                kind, (terms, families) = "tag", evaluate_postfix(to_postfix(tokens))
            except ValueError:
                kind, terms, families = "broken_tag", UNKNOWN.terms, [UNKNOWN]
            yield _Finding(word_idx, kind, " ".join(tokens), families, terms)
