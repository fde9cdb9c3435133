"""Licence detection with a positional index of rare words.

Each template is indexed by its anchors: its words with the highest IDF in the corpus. Texts are
looked up by anchor words only. A template matches where enough of its anchors occur at the expected
relative positions and all of its key phrases appear verbatim.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_join, array_sort

from peerprice.llm.arrays import RaggedArray, offsets_from_lengths
from peerprice.llm.frames import annotate, iter_chunks, map_batches, text_of
from peerprice.llm.license_texts import TEMPLATES, LicenseTemplate
from peerprice.llm.shingles import ALPHANUMERIC, hash_words

_MATCHES_SCHEMA = (
    "array<struct<template: string, label: string, start: long, score: double>>"
)


@dataclass(frozen=True)
class ScanRules:
    """Matching settings: the number of `anchors` per template and their tolerance in words (`slack`).

    The score of a match is the IDF-weighted fraction of anchors found. It must be at least `min_score`.
    """

    anchors: int = 12
    slack: int = 8
    min_score: float = 0.6


@dataclass(frozen=True)
class _IndexEntry:
    """A template's word hashes, with the positions of its key phrases and anchors.

    The first anchor is the rarest word of the first key phrase, so every match contains it.
    """

    template: LicenseTemplate
    words: np.ndarray
    phrases: Sequence[range]
    anchors: np.ndarray
    idf: np.ndarray


def _parse_template(template: LicenseTemplate) -> tuple[np.ndarray, list[range]]:
    parts = hash_words(pa.array(re.split("[{}]", template.text)), ALPHANUMERIC)
    phrases = [range(*parts.bounds[i : i + 2]) for i in range(1, len(parts), 2)]
    if not phrases or not all(phrases):
        raise ValueError(f"the template {template.name!r} needs a key phrase in braces")
    return parts.values, phrases


def _build_index_entry(
    template: LicenseTemplate, idf_by_word: pd.Series, max_anchors: int
) -> _IndexEntry:
    words, phrases = _parse_template(template)
    idf = idf_by_word.loc[words].to_numpy()
    rarest_first = np.argsort(-idf, kind="stable").tolist()
    first_anchor = next(position for position in rarest_first if position in phrases[0])
    rarest_first.remove(first_anchor)
    anchors = np.array([first_anchor, *rarest_first][:max_anchors])
    return _IndexEntry(template, words, phrases, anchors, idf[anchors])


@dataclass(frozen=True)
class _CandidateAlignments:
    """Candidate start positions of a template, each with the word range of the containing text."""

    origins: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def where(self, mask: np.ndarray) -> _CandidateAlignments:
        return _CandidateAlignments(
            self.origins[mask], self.lows[mask], self.highs[mask]
        )

    def meet(self, postings: np.ndarray, position: int, slack: int) -> np.ndarray:
        """Return a mask of the candidates with a posting within `slack` words of a template position."""
        start = np.maximum(self.origins + position - slack, self.lows)
        end = np.minimum(self.origins + position + slack + 1, self.highs)
        return np.searchsorted(postings, start) < np.searchsorted(postings, end)

    def show(
        self, words: np.ndarray, entry: _IndexEntry, phrase: range, slack: int
    ) -> np.ndarray:
        """Return a mask of the candidates with the exact phrase within `slack` words of its position."""
        has_phrase = np.zeros(len(self.origins), bool)
        for shift in range(-slack, slack + 1):
            origins = self.origins + shift
            matching = np.flatnonzero(
                (origins + phrase.start >= self.lows)
                & (origins + phrase.stop <= self.highs)
            )
            for position in phrase:
                matching = matching[
                    words[origins[matching] + position] == entry.words[position]
                ]
            has_phrase[matching] = True
        return has_phrase


class LicenseIndex:
    """An index of templates by their rarest words. Its size depends on the templates, not the corpus."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], idf: pd.Series, rules: ScanRules
    ) -> None:
        self._rules = rules
        self._entries = [
            _build_index_entry(template, idf, rules.anchors) for template in templates
        ]
        anchor_words = [entry.words[entry.anchors] for entry in self._entries]
        self._anchors = pd.Index(np.unique(np.concatenate(anchor_words)))
        self._anchor_numbers = [
            self._anchors.get_indexer(words) for words in anchor_words
        ]

    def _postings(self, words: np.ndarray) -> list[np.ndarray]:
        """Return the sorted positions of each anchor word in the batch."""
        ids = self._anchors.get_indexer(words)
        positions = np.flatnonzero(ids >= 0)
        ids = ids[positions]
        counts = np.bincount(ids, minlength=len(self._anchors))
        return list(
            RaggedArray(
                positions[np.argsort(ids, kind="stable")], offsets_from_lengths(counts)
            )
        )

    def _match(
        self, entry: _IndexEntry, postings: Sequence[np.ndarray], words: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch offset of each match's first key phrase, and the match's score."""
        rules = self._rules
        rows = words.row_at(postings[0])
        origins = postings[0] - entry.anchors[0]
        candidates = _CandidateAlignments(
            origins, words.bounds[rows], words.bounds[rows + 1]
        )
        unmatched_idf = sum(
            idf * ~candidates.meet(positions, anchor, rules.slack)
            for positions, anchor, idf in zip(postings, entry.anchors, entry.idf)
        )
        scores = 1 - unmatched_idf / entry.idf.sum()
        is_match = scores >= rules.min_score
        for phrase_index, phrase in enumerate(entry.phrases):
            slack = rules.slack if phrase_index else 0
            if is_match.any():
                is_match[is_match] = candidates.where(is_match).show(
                    words.values, entry, phrase, slack
                )
        return candidates.origins[is_match] + entry.phrases[0].start, scores[is_match]

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's word count and its matches, sorted by start position."""
        words = hash_words(texts, ALPHANUMERIC)
        postings = self._postings(words.values)
        matches = [[] for _ in range(len(texts))]
        for entry, anchor_ids in zip(self._entries, self._anchor_numbers):
            if len(postings[anchor_ids[0]]):
                starts, scores = self._match(
                    entry, [postings[i] for i in anchor_ids], words
                )
                rows = words.row_at(starts)
                for row, start, score in zip(rows, starts - words.bounds[rows], scores):
                    matches[row].append(
                        (entry.template.name, entry.template.label, start, score)
                    )
        return words.lengths, [
            sorted(row_matches, key=lambda match: match[2]) for row_matches in matches
        ]


def build_license_index(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    rules: ScanRules = ScanRules(),
    text_col: str = "text",
) -> LicenseIndex:
    """Index the templates by IDF over all of `docs`. If `docs` is empty, all words get equal weight."""
    vocabulary = pd.Index(
        np.unique(np.concatenate([_parse_template(t)[0] for t in templates]))
    )

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        # One slot per word for its document frequency, plus a last slot for the total number of texts.
        totals = np.zeros(len(vocabulary) + 1, np.int64)
        for texts in (
            chunk for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            words = hash_words(texts, ALPHANUMERIC)
            word_ids = vocabulary.get_indexer(words.values)
            known_words = RaggedArray(word_ids, words.bounds).keep(word_ids >= 0)
            doc_word_keys = pd.unique(
                known_words.owners() * len(totals) + known_words.values
            )
            np.add.at(totals, doc_word_keys % len(totals), 1)
            totals[-1] += len(texts)
        yield [np.arange(len(totals)), totals]

    partial_counts = map_batches(
        docs.select(text_of(text_col).alias("text")),
        count_doc_frequencies,
        "word long, docs long",
    )
    word_ids, counts = map(
        np.asarray, partial_counts.groupBy("word").sum("docs").toArrow()
    )
    totals = np.zeros(len(vocabulary) + 1)
    totals[word_ids] = counts
    idf = 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))
    return LicenseIndex(templates, pd.Series(idf, vocabulary), rules)


def scan_licenses(
    docs: DataFrame, index: LicenseIndex, text_col: str = "text"
) -> DataFrame:
    """Add `n_words` and `license_matches`, which lists every template match in the full text.

    A match has a `template`, `label`, `score` and `start`, the zero-based word offset of its first key
    phrase. Words are runs of ASCII letters, digits and characters of other scripts, with A-Z
    lower-cased. Matches may overlap, and those with the same start are listed in template order.

    A null or empty text has no words and no matches. All rows are preserved, including duplicates,
    and existing columns with these two names are replaced. Empty input gives empty output.
    """
    return annotate(
        docs,
        text_of(text_col),
        index.scan,
        f"n_words long, license_matches {_MATCHES_SCHEMA}",
    )


def license_labels(matches: Column) -> Column:
    """Return the distinct labels of `matches` as a sorted, comma-separated string."""
    return array_join(array_sort(array_distinct(matches["label"])), ",")
