"""Tests for toxicity scoring. All insults and their obfuscated variants are synthetic test data."""

import random
import re
from itertools import cycle, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

import corpus_pipeline
from peerprice.llm import queries
from peerprice.llm.toxicity import THRESHOLD, Lexicon, fold, score_toxicity
from peerprice.llm.toxicity_training import fit_lexicon
from tests.llm.corpus import prose, make_df, collect_tuples, with_extra_columns, words

LABEL_SCHEMA = "doc_id long, toxic int"


def matches(text, lexicon=Lexicon()):
    return [weight for _, weight in lexicon.matches(fold(pa.array([text]))[0])]


def score_text(text, lexicon=Lexicon()):
    return lexicon.scores(*lexicon.measure(pa.array([text]))[1:])[0]


@pytest.mark.parametrize(
    "disguised",
    [
        "LOSER",
        "l0s3r",
        "1oser",
        "lo$er",
        "lоsеr",
        "ｌｏｓｅｒ",
        "𝐥𝐨𝐬𝐞𝐫",
        "lösér",
        "lo\u200bser",
        "loser!!!",
    ]
    + ["@loser", "loser$$$", "(loser)"],
)
def test_normalizes_obfuscated_spellings(disguised):
    assert matches(f"what a {disguised} indeed") == matches("loser") == [0.6]


def test_ignores_numbers_and_substrings_of_longer_words():
    lexicon = Lexicon({"ass": 1.0})
    assert matches("room 455 of the class assembly", lexicon) == []
    assert matches("an a55", lexicon) == [1.0]


def test_normalizes_homoglyphs_and_preserves_other_non_latin_letters():
    assert matches("MOROΝ") == [0.9]
    assert matches("바보 부부", Lexicon({"바보": 1.0})) == [1.0]


def test_allowlisted_phrase_suppresses_only_matches_within_it():
    assert matches("the trash can is full") == []
    assert matches("trash, trash can, idiot") == [0.4, 0.9]


@pytest.mark.parametrize(
    "text",
    [
        "what an @sshole",
        "you are an !diot",
        "what an @$$hole!",
        "such a dumba$$!",
        "you $tupid",
    ]
    + [
        "You are trash. Can you leave",
        "You are trash, can you leave",
        "You are trash!\nCan you leave",
    ],
)
def test_detects_abuse_despite_edge_symbols_or_allowlisted_phrase_across_clauses(text):
    assert len(matches(text)) == 1 and score_text(text) > 0.2


@pytest.mark.parametrize(
    "text", ["the trash can", "@name", "!important", "$455", "It was shut. Up we go"]
)
def test_benign_symbols_and_phrases_score_zero(text):
    assert score_text(text, Lexicon({**Lexicon().weights, "ass": 1.0})) == 0


SMALL_LEXICON = Lexicon(
    {"as": 0.3, "sia": 0.5, "ao*": 0.4, "as it": 0.8}, ["as to", "o sia o"]
)


def reference_matches(text):
    """Return the `SMALL_LEXICON` match weights by trying every entry at every token of each clause."""
    max_weights = {}
    allowlisted = set()
    leet_table = str.maketrans("01457@$!l", "oiastasii")
    clauses = re.split(r"[.,\n]|!+(?![\w@$!])", text.lower())
    tokens = [
        (n, word)
        for n, clause in enumerate(clauses)
        for word in re.findall(r"[\w@$!]+", clause)
    ]
    tokens = [(n, word) for n, word in tokens if word.strip("@$!")]
    for preprocess in (lambda word: word.strip("@$!"), str):
        normalized = [
            preprocess(w).translate(leet_table) if re.search("[a-z]", w) else "#"
            for _, w in tokens
        ]
        for entry, weight in [
            *SMALL_LEXICON.weights.items(),
            *dict.fromkeys(SMALL_LEXICON.exceptions).items(),
        ]:
            size = len(entry.split())
            for start in range(len(tokens) - size + 1):
                match = re.fullmatch(
                    entry.replace("*", ".+"), " ".join(normalized[start : start + size])
                )
                if match and tokens[start][0] == tokens[start + size - 1][0]:
                    max_weights[start] = max(weight or 0, max_weights.get(start, 0))
                    allowlisted.update(() if weight else range(start, start + size))
    return [max_weights[start] for start in sorted(max_weights.keys() - allowlisted)]


@settings(deadline=None, max_examples=2000)
@given(
    st.lists(
        st.sampled_from(
            [*"aAsSilto057@$!.,-\n", *" " * 8, "as ", " sia ", " to", " it", "o "]
        )
    )
)
def test_automaton_matches_reference_implementation(fragments):
    assert matches("".join(fragments), SMALL_LEXICON) == reference_matches(
        "".join(fragments)
    )


def test_each_word_counts_once_with_max_weight():
    lexicon = Lexicon({"zork*": 0.3, "zorked": 0.8, "zorked out": 0.5})
    assert matches("zork zorks zorked out zorked", lexicon) == [0.3, 0.8, 0.8]
    assert matches("anything", Lexicon({}, ())) == []


def test_scores_are_normalized_by_length():
    toxic_text = "you stupid idiot "
    assert (
        score_text(toxic_text)
        > score_text(toxic_text + prose(30, 1))
        > THRESHOLD
        > score_text(toxic_text + prose(3000, 1))
        > 0
    )


def test_repeated_term_scores_lower_than_distinct_terms():
    lexicon = Lexicon({"zork*": 0.4})
    filler = prose(400, 1)
    repeated_score = score_text("zorks " * 30 + filler, lexicon)
    distinct_score = score_text(
        "".join(f"zork{suffix} " for suffix in words(30, 2)) + filler, lexicon
    )
    assert (
        score_text(f"zorks {filler}", lexicon)
        < repeated_score
        < THRESHOLD
        < distinct_score
    )


@pytest.mark.parametrize("length", [2_000, 20_000, 200_000])
def test_same_match_density_gives_same_classification_at_any_length(length):
    lexicon = Lexicon({"zork*": 0.6})
    filler = list(enumerate(words(length, 1)))
    sparse = " ".join(word if n % 500 else f"zork{word}" for n, word in filler)
    dense = " ".join(word if n % 50 else f"zork{word[0]}" for n, word in filler)
    assert score_text(sparse, lexicon) < THRESHOLD < score_text(dense, lexicon)


@pytest.mark.parametrize("place", [0, 9_990, 20_000])
def test_detects_toxic_passage_anywhere_in_long_text(place):
    tokens = words(20_000, 1)
    tokens[place:place] = [f"zork{suffix}" for suffix in words(25, 2)]
    assert score_text(" ".join(tokens), Lexicon({"zork*": 0.9})) > THRESHOLD


def test_handles_edge_case_rows(spark):
    long_text = prose(100_000, 2) + " moron"
    rows = [
        (1, None),
        (2, ""),
        (None, "idiot"),
        (4, "idiot"),
        (4, "idiot"),
        (5, long_text),
    ]
    docs = with_extra_columns(make_df(spark, rows), "toxicity")
    scored_df = score_toxicity(docs)
    assert scored_df.columns == [
        "doc_id",
        "text",
        "a.b",
        "row",
        "toxicity",
        "toxic_matches",
    ]
    assert collect_tuples(
        scored_df.select(col("toxicity") >= THRESHOLD, "toxic_matches")
    ) == [
        *[(False, 0)] * 2,
        *[(True, 1)] * 3,
        (False, 1),
    ]
    assert score_toxicity(docs.limit(0)).count() == 0


def test_fit_learns_new_toxic_terms_and_ignores_benign_words_in_near_duplicates(spark):
    rng = random.Random(3)
    benign_words = words(300, 3)

    def make_text(*extra):
        return " ".join(
            rng.sample([*rng.sample(benign_words, 60), *extra], 60 + len(extra))
        )

    def make_toxic_terms():
        return [f"grawl{rng.choice(benign_words)}" for _ in range(3)]

    toxic_text = make_text(*make_toxic_terms(), "teapot", "saucer", "spoon")
    examples = [(make_text(), 0) for _ in range(300)] + [
        (make_text(*make_toxic_terms()), 1) for _ in range(40)
    ]
    examples += [(f"{toxic_text} {word}", 1) for word in benign_words[:60]] + [
        (None, 0),
        ("", None),
        ("teapot", 7),
    ]
    docs = make_df(
        spark, [*((i, text) for i, (text, _) in enumerate(examples)), (None, "x")]
    )
    labels = make_df(
        spark,
        [(i, label) for i, (_, label) in enumerate(examples)] * 2 + [(None, 1)],
        LABEL_SCHEMA,
    )
    lexicon = fit_lexicon(
        with_extra_columns(docs, "toxic", "draw"), with_extra_columns(labels, "text")
    )
    assert (
        min(score_text(make_text(*make_toxic_terms()), lexicon) for _ in range(50))
        >= THRESHOLD
    )
    assert max(score_text(make_text(), lexicon) for _ in range(50)) < THRESHOLD
    assert matches("teapot saucer spoon", lexicon) == []
    assert matches("idiot", lexicon) == [0.9]


def test_fit_learns_stem_from_few_toxic_examples_despite_benign_uses(spark):
    def make_text(seed, num_variants):
        return " ".join(
            [
                prose(80, seed),
                *(f"grawl{suffix}" for suffix in words(num_variants, -1 - seed)),
            ]
        )

    variant_counts = [12] * 4 + [1] * 6 + [0] * 90
    docs = make_df(
        spark,
        [(i, make_text(1000 + i, count)) for i, count in enumerate(variant_counts)],
    )
    labels = make_df(
        spark,
        [(i, int(count > 1)) for i, count in enumerate(variant_counts)],
        LABEL_SCHEMA,
    )
    lexicon = fit_lexicon(docs, labels)
    assert (
        score_text(make_text(5000, 1), lexicon)
        < THRESHOLD
        <= score_text(make_text(6000, 10), lexicon)
    )
    assert fit_lexicon(docs.repartition(5), labels) == lexicon


def test_fit_retains_all_discriminative_terms(spark):
    toxic_terms = [f"{word}u{word}" for word in words(30_000, 1)]
    texts = [
        " ".join(random.Random(n).sample(toxic_terms, len(toxic_terms)))
        for n in range(8)
    ]
    texts += [f"{prose(300, n)} " * 2000 for n in range(4)]
    labels = make_df(spark, [(n, int(n < 8)) for n in range(12)], LABEL_SCHEMA)
    weights = fit_lexicon(make_df(spark, enumerate(texts)), labels).weights
    assert len(weights) > 100_000 and weights.keys() >= set(toxic_terms)


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_fit_returns_seed_lexicon_when_either_class_is_missing(spark, labels):
    assert (
        fit_lexicon(
            make_df(spark, [(1, "some words")]), make_df(spark, labels, LABEL_SCHEMA)
        )
        == Lexicon()
    )


def test_held_out_precision_and_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = {
        (t, p): n
        for t, p, n in predictions_df.groupBy("toxic", "predicted").count().collect()
    }
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix.get((1, 0), 0), confusion_matrix.get((0, 1), 0)
    )


def test_drop_toxic_keeps_only_clean_long_held_out_texts(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    predictions_df = (
        queries.toxicity_scores(spark, data_dir)
        .join(labels, "doc_id")
        .join(docs, "doc_id")
    )
    correct_predictions = (
        predictions_df.where("held_out and predicted = toxic")
        .orderBy("doc_id")
        .collect()
    )
    rows = []
    for group_key in [(lang, toxic) for lang in ("de", "es", "fr") for toxic in (0, 1)]:
        combined_text = " ".join(
            row.text or ""
            for row in correct_predictions
            if (row.lang, row.toxic) == group_key
        )
        rows.append(
            (*group_key, " ".join(islice(cycle(combined_text.split()), 20_000)))
        )
    short_texts = [
        "what an @sshole",
        "you are an !diot",
        "You are trash. Can you leave",
    ]
    rows += [("en", 1, text) for text in short_texts] + [
        ("en", 0, "@name, the trash can")
    ]
    long_docs = make_df(spark, rows, "lang string, toxic int, text string")
    filtered_df = corpus_pipeline.drop_toxic(spark, long_docs, data_dir)
    assert sorted(collect_tuples(filtered_df.select("lang", "toxic"))) == [
        ("de", 0),
        ("en", 0),
        ("es", 0),
        ("fr", 0),
    ]
