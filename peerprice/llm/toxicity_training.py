"""Train a toxicity lexicon and calibrate its length normalisation on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from peerprice.llm.arrays import find_runs
from peerprice.llm.frames import (
    annotate,
    iter_chunks,
    map_batches,
    stored,
    text_of,
    hash_to_unit_interval,
)
from peerprice.llm.minhash import MinHash
from peerprice.llm.shingles import hash_shingles
from peerprice.llm.toxicity import (
    Lexicon,
    fold,
    normalize_terms,
    passage_features,
    normalize_word_separators,
    get_text_variants,
)

NUM_FOLDS = 4
STEM_LENGTH_RANGE = range(4, 10)
MIN_WEIGHT = 0.25
MIN_TOXIC_TEXTS = 3

_WILSON_Z_SCORE = 2.5
_PRIOR_STRENGTH = 1.0
_DEDUP_MINHASH = MinHash(permutations=8, band_rows=2)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents, returning `text`, `toxic`, a pseudorandom `draw` and a MinHash sketch."""
    valid_labels = labels.where(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
    candidates = valid_labels.where(
        hash_to_unit_interval(xxhash64("doc_id")) * valid_labels.count()
        <= 2 * max_examples
    )
    sample = candidates.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.join(broadcast(sample), "doc_id")
    texts = texts.select("text", "toxic", xxhash64("doc_id", "text").alias("draw"))

    def compute_sketches(batch: pa.Array) -> list:
        shingles = hash_shingles(batch, _DEDUP_MINHASH.width)
        return [shingles.lengths, _DEDUP_MINHASH.bands(shingles)]

    with_sketches = annotate(
        texts, col("text"), compute_sketches, "size long, bands array<long>"
    )
    return stored(with_sketches, "examples")


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would otherwise make every word of a widely copied toxic text look toxic."""
    bands = examples.select("draw", "toxic", explode("bands").alias("band"))
    bucket_minima = bands.groupBy("toxic", "band").agg(F.min("draw").alias("draw"))
    band_count = _DEDUP_MINHASH.permutations // _DEDUP_MINHASH.band_rows
    representatives = (
        bucket_minima.groupBy("draw").count().where(col("count") == band_count)
    )
    return examples.join(
        broadcast(stored(representatives, "originals")), "draw", "left_semi"
    )


def _unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    starts, counts = find_runs(values)
    return values[starts], counts


def _evidence_weight(form_counts: np.ndarray) -> np.ndarray:
    """Weight a text's evidence for a term by its number of distinct word forms, adding 1 per doubling.

    This lets a stem be learnt from a few toxic texts that each use several forms of it. Weights are
    rounded to multiples of 1/16 so that sums are exact in any order.
    """
    return 1 + np.round(16 * np.log2(form_counts)) / 16


def _aggregate_by_group(
    terms: pa.Array,
    term_ids: np.ndarray,
    group_ids: np.ndarray,
    evidence: np.ndarray | None = None,
) -> list:
    """Return the observed terms, their total evidence per group, and their toxic text counts per fold."""
    flat_indices = group_ids * len(terms) + term_ids
    shape = (2 * NUM_FOLDS, len(terms))
    evidence_sums, text_counts = (
        np.bincount(flat_indices, w, np.prod(shape)).reshape(shape)
        for w in (evidence, None)
    )
    seen = text_counts.any(axis=0)
    return [terms.filter(seen), *evidence_sums[:, seen], *text_counts[1::2, seen]]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Aggregate the evidence for each word and stem in a batch by `group`, which encodes fold and label."""
    for batch in batches:
        folded = [text for texts in iter_chunks(batch["text"]) for text in fold(texts)]
        folded = [
            normalize_word_separators(get_text_variants(text)[0]) for text in folded
        ]
        tokens = pc.split_pattern(pa.array(folded, pa.string()), " ")
        words = tokens.flatten().dictionary_encode()
        num_texts = len(folded)
        word_ids = np.asarray(words.indices, np.int64)
        text_ids = np.asarray(tokens.value_parent_indices())
        word_ids, text_ids = np.divmod(
            _unique_with_counts(word_ids * num_texts + text_ids)[0], num_texts
        )
        groups = np.asarray(batch["group"])
        word_lengths = np.asarray(pc.utf8_length(words.dictionary))
        yield _aggregate_by_group(words.dictionary, word_ids, groups[text_ids])
        for stem_length in STEM_LENGTH_RANGE:
            has_suffix = word_lengths[word_ids] > stem_length
            word_ids = word_ids[has_suffix]
            text_ids = text_ids[has_suffix]
            stems = pc.utf8_slice_codeunits(
                words.dictionary, 0, stem_length
            ).dictionary_encode()
            pairs, form_counts = _unique_with_counts(
                np.asarray(stems.indices, np.int64)[word_ids] * num_texts + text_ids
            )
            wildcards = pc.binary_join_element_wise(stems.dictionary, "*", "")
            yield _aggregate_by_group(
                wildcards,
                pairs // num_texts,
                groups[pairs % num_texts],
                _evidence_weight(form_counts),
            )


def _has_min_support(folds: Sequence[int]) -> Column:
    return sum(col(f"toxic_texts{fold_id}") for fold_id in folds) >= MIN_TOXIC_TEXTS


def _estimate_term_weight(folds: Sequence[int], base_rate: float) -> Column:
    """Clamp a term's `prior` weight to the confidence interval estimated from `folds`.

    This is the Wilson interval for the toxic share of the term's evidence, rescaled so that the base
    rate maps to 0 and always toxic maps to 1. Raising a weight requires at least `MIN_TOXIC_TEXTS`
    toxic texts, because any long text also contains many forms of harmless stems.
    """
    clean, toxic = (
        sum(col(f"n{2 * fold_id + label}") for fold_id in folds) for label in (0, 1)
    )
    z, total = _WILSON_Z_SCORE, clean + toxic
    margin = z * sqrt(toxic * clean / greatest(total, lit(1)) + z * z / 4)
    lower, upper = (
        ((toxic + z * z / 2 + sign * margin) / (total + z * z) - base_rate)
        / (1 - base_rate)
        for sign in (-1, 1)
    )
    return greatest(when(_has_min_support(folds), lower), least(upper, "prior"))


def _fit_fold_lexicons(
    examples: DataFrame, seed: Lexicon, base_rate: float
) -> list[Lexicon]:
    """Fit one lexicon per fold with that fold held out, followed by one on all folds."""
    count_cols = [f"n{group}" for group in range(2 * NUM_FOLDS)]
    count_cols += [f"toxic_texts{fold_id}" for fold_id in range(NUM_FOLDS)]
    schema = ", ".join(["term string", *(f"{name} double" for name in count_cols)])
    counts = map_batches(examples.select("text", "group"), _count_terms, schema)
    seed_table = pa.table(
        {"term": normalize_terms([*seed.weights]), "prior": [*seed.weights.values()]}
    )
    priors = examples.sparkSession.createDataFrame(
        seed_table, "term string, prior double"
    )
    totals = (
        counts.unionByName(priors, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            F.max("prior").alias("prior"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .fillna(0)
    )
    training_folds = [
        [fold_id for fold_id in range(NUM_FOLDS) if fold_id != held_out]
        for held_out in range(NUM_FOLDS + 1)
    ]
    weights = array(
        *(_estimate_term_weight(folds, base_rate) for folds in training_folds)
    ).alias("weights")
    # Filter on support first: it removes most terms and is much cheaper than computing their weights.
    weighted = totals.where(
        _has_min_support(range(NUM_FOLDS)) | (col("prior") > 0)
    ).select("term", weights)
    terms = sorted(weighted.where(array_max("weights") >= MIN_WEIGHT).collect())
    return [
        replace(
            seed,
            weights={
                term: fold_weights[i]
                for term, fold_weights in terms
                if fold_weights[i] >= MIN_WEIGHT
            },
        )
        for i in range(NUM_FOLDS + 1)
    ]


def _fit_calibration(
    examples: DataFrame, lexicons: Sequence[Lexicon], prior: Sequence[float]
) -> tuple:
    """Fit a logistic regression on out-of-fold matches, regularised towards `prior`."""

    def measure_out_of_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for group in range(2 * NUM_FOLDS):
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["group"], group))
                ):
                    _, weights, _, word_counts = lexicons[group // 2].measure(texts)
                    yield [weights, word_counts, np.full(len(word_counts), group % 2)]

    match_stats = map_batches(
        examples.select("text", "group"),
        measure_out_of_fold,
        "weight double, words long, toxic long",
    )
    table = match_stats.where(col("weight") > 0).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in match_stats.columns])
    weights, word_counts, labels = map(np.asarray, sorted_table)
    features = passage_features(weights, word_counts)
    coefficients = np.array(prior, float)
    # Scale the penalty per feature. Otherwise a few examples could undo the length normalisation.
    penalty = _PRIOR_STRENGTH * np.maximum(
        (features**2).sum(axis=0) / max(len(features), 1), 1
    )
    # Newton steps with this upper bound on the Hessian never overshoot, even if the classes are separable.
    hessian_bound = features.T @ features / 4 + np.diag(penalty)
    step = np.inf
    while np.abs(step).max() > 1e-4:
        errors = (1 + np.tanh(features @ coefficients / 2)) / 2 - labels
        gradient = features.T @ errors + penalty * (coefficients - prior)
        step = np.linalg.solve(hessian_bound, gradient)
        coefficients -= step
    return tuple(coefficients.tolist())


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon | None = None,
    max_examples: int = 100_000,
) -> Lexicon:
    """Extend and reweight the `seed` lexicon using `docs` (doc_id, text) and `labels` (doc_id, toxic).

    At most `max_examples` labelled documents are used, sampled by a hash of their ids. A word or stem
    in any language is added if texts that contain it are toxic significantly more often than the base
    rate. There is no limit on the number of terms.

    Null ids and labels other than 0 and 1 are ignored. A document with conflicting labels counts as
    toxic. If either class has no examples, as with empty input, the seed is returned unchanged.
    """
    seed = seed or Lexicon()
    texts = docs.select("doc_id", text_of("text").alias("text"))
    labels = labels.select("doc_id", col("toxic").try_cast("int").alias("toxic"))
    examples = _deduplicate_examples(_sample_examples(texts, labels, max_examples))
    toxic_share = try_divide(F.sum(col("size") * col("toxic")), F.sum("size"))
    base_rate = examples.agg(toxic_share).first()[0]
    if base_rate in (None, 0, 1):
        return seed
    examples = examples.withColumn(
        "group", pmod("draw", lit(NUM_FOLDS)) * 2 + col("toxic")
    )
    *fold_lexicons, final_lexicon = _fit_fold_lexicons(examples, seed, base_rate)
    return replace(
        final_lexicon,
        calibration=_fit_calibration(examples, fold_lexicons, seed.calibration),
    )
