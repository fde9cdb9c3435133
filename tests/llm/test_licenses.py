"""Tests for license scanning on synthetic files."""

import random
import re

import pyarrow as pa
import pytest

from peerprice.llm import queries
from peerprice.llm.license_texts import LICENSE_NOTICES, LicenseTemplate
from peerprice.llm.licenses import ScanRules, build_license_index, scan_licenses
from tests.llm.corpus import (
    lower_ascii,
    prose,
    make_df,
    collect_tuples,
    with_extra_columns,
)

LICENSE_FAMILIES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def get_notice_text(label):
    return " ".join(re.sub("[{}]", "", LICENSE_NOTICES[label]).split())


@pytest.fixture(scope="module")
def index(spark):
    return build_license_index(
        make_df(spark, [(n, "the of and to is in this or") for n in range(9)])
    )


def scan_license_scores(index, *texts):
    return [
        {name: score for name, _, _, score in row}
        for row in index.scan(pa.array(texts))[1]
    ]


@pytest.mark.parametrize("label", LICENSE_NOTICES)
def test_detects_notice_in_code_comment(index, label):
    commented = get_notice_text(label).upper().replace(" ", "\n * ")
    (matches,) = scan_license_scores(
        index, f"{prose(40, 1)} /* {commented} */ {prose(40, 2)}"
    )
    assert {name: s for name, s in matches.items() if "notice" in name} == {
        f"{label} notice": 1.0
    }


def test_small_edits_lower_score_and_key_phrases_are_required(index):
    text = get_notice_text("mit")
    edited = text.replace("any person obtaining", "all those who may ever get")
    negated = text.replace("without restriction", "with one restriction")
    phrases_only = (
        "Permission is hereby granted, free of charge "
        + prose(20, 1)
        + " without restriction"
    )
    edited_scores, negated_scores, phrases_only_scores = scan_license_scores(
        index, edited, negated, phrases_only
    )
    assert (
        0.6 < edited_scores["mit notice"] < 1
        and negated_scores == phrases_only_scores == {}
    )


def test_no_match_spans_two_texts(index):
    prefix, suffix = get_notice_text("mit").split("associated")
    assert scan_license_scores(index, "the MIT", "License", prefix, suffix) == [{}] * 4


def test_uses_rare_corpus_words_as_anchors(spark):
    templates = [LicenseTemplate("own", "own", "common usual {grant} scarce unusual")]
    corpus = make_df(spark, [(1, "common usual"), (2, "usual common")])
    index = build_license_index(corpus, templates, ScanRules(anchors=3, min_score=1.0))
    assert scan_license_scores(index, "grant scarce unusual", "common usual grant") == [
        {"own": 1.0},
        {},
    ]


def test_fuzzy_scan_matches_sliding_window_reference(spark):
    # With an empty corpus all words have equal weight, so the pivot is the first word of the first key phrase.
    template = LicenseTemplate("own", "own", "a {b c} d e {f g} h")
    rules = ScanRules(slack=2, min_score=0.7)
    index = build_license_index(make_df(spark, []), [template], rules)
    rng = random.Random(1)

    def reference_scan(tokens):
        def occurs_near(phrase, pos, slack=rules.slack):
            starts = range(max(pos - slack, 0), pos + slack + 1)
            return any(
                tokens[start : start + len(phrase)] == [*phrase] for start in starts
            )

        for offset in range(-1, len(tokens)):
            score = (
                sum(
                    occurs_near(word, offset + pos)
                    for pos, word in enumerate("abcdefgh")
                )
                / 8
            )
            if (
                occurs_near("bc", offset + 1, 0)
                and occurs_near("fg", offset + 5)
                and score >= rules.min_score
            ):
                yield offset + 1, score

    def add_noise(word):
        return rng.choices(
            [[word], [], [word, "x"], ["x", "x", rng.choice("abcdefgh")]], [12, 1, 1, 1]
        )[0]

    texts = [
        [token for word in "abcdefgh" * (n % 4) for token in add_noise(word)]
        for n in range(1000)
    ]
    matches = index.scan(pa.array([*map(" ".join, texts)]))[1]
    assert [[match[2:] for match in row] for row in matches] == [
        [*reference_scan(text)] for text in texts
    ]
    assert len({match[3] for row in matches for match in row}) == 3


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        build_license_index(
            make_df(spark, []), [LicenseTemplate("bare", "bare", "no braces")]
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "CC BY-NC"),
        (None, "CC BY-NC"),
        (3, "x " * 200_000 + "CC BY-NC"),
    ]
    docs = with_extra_columns(make_df(spark, rows), "n_words")
    scanned = scan_licenses(docs, build_license_index(docs)).select(
        "n_words", "license_matches.start"
    )
    assert collect_tuples(scanned) == [
        (0, []),
        (0, []),
        (3, [0]),
        (3, [0]),
        (200_003, [200_000]),
    ]
    assert scan_licenses(docs.limit(0), build_license_index(docs.limit(0))).count() == 0


def test_license_report_matches_brute_force_search(spark, tmp_path):
    rng = random.Random(1)
    parts = "MIT mit License license licenses Apache general public general_public é ſ 2".split()
    texts = [
        "".join(
            rng.choice(parts) + rng.choice([" ", " ", "-", "\n", "\xa0", ""])
            for _ in range(n % 30)
        )
        for n in range(600)
    ]
    rows = list(enumerate([*texts, None]))
    expected = []
    for doc_id, text in rows:
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        matches = {
            start: label
            for phrase, label in LICENSE_FAMILIES.items()
            for start in range(len(tokens))
            if tokens[start : start + len(phrase.split())] == phrase.split()
        }
        start_bounds = (f(matches, default=None) for f in (min, max))
        labels = ",".join(sorted({*matches.values()}))
        expected.append(
            (
                doc_id,
                len(tokens),
                len(matches),
                *start_bounds,
                labels,
                labels,
                float(bool(matches)),
            )
        )
    make_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        sorted(collect_tuples(queries.license_report(spark, str(tmp_path)))) == expected
    )
