"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with follow-the-regularised-leader under an elastic-net penalty (McMahan et
al., "Ad Click Prediction: a View from the Trenches", 2013). Shards of the examples are trained in
parallel and their states averaged after each pass. Temperature scaling, fitted on held-out examples,
then calibrates the probabilities (Guo et al., "On Calibration of Modern Neural Networks").

A language has weights only for the n-grams that occur in its own examples. These cells are the model's
support. The training state and the model scale with the support, not with features times languages.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, floor, lit, pmod, xxhash64

from peerprice.llm.arrays import (
    SPACE,
    RaggedArray,
    ragged_from_lists,
    find_runs,
    map_and_pad_characters,
    concat_ranges,
    collapse_spaces,
)
from peerprice.llm.frames import (
    annotate,
    iter_chunks,
    map_batches,
    text_of,
    hash_to_unit_interval,
)
from peerprice.operators.relational import top_n_rows

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
# A column with more distinct values than this is assumed not to hold language labels and is rejected.
MAX_LANGUAGES = 1000

_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    At most `examples_per_language` labelled documents are sampled by a hash of their ids, and
    `calibration_share` of them are held out to fit the temperature. `rate`, `damping`, `l1` and `l2`
    are the alpha, beta and the two penalties of FTRL-Proximal.
    """

    examples_per_language: int = 1000
    calibration_share: float = 0.2
    shards: int = 4
    passes: int = 4
    batch_size: int = 8
    rate: float = 4.0
    damping: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


def count_ngrams(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the hashed n-grams and their counts for each text in a chunk from `iter_chunks`.

    Letters are lower-cased, and the characters between words are collapsed into one space.
    """
    code_points = collapse_spaces(map_and_pad_characters(texts, _normalize_character))
    row_prefixes = code_points.owners(np.uint32) << FEATURE_BITS
    hashes = np.zeros(len(row_prefixes) + 1, np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + code_points.values[offset:]
        ) * _GOLDEN_RATIO
        within_text = row_prefixes[: len(hashes)] == row_prefixes[offset:]
        keys.append((row_prefixes[offset:] | hashes >> 32 - FEATURE_BITS)[within_text])
    keys = np.concatenate(keys)
    keys.sort()
    starts, counts = find_runs(keys)
    keys = keys[starts]
    bounds = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    )
    return RaggedArray((keys & NUM_FEATURES - 1).astype(np.intp), bounds), counts


def tf_idf(texts: pa.Array, idf: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's feature indices and L2-normalised TF-IDF values, using sublinear TF."""
    features, counts = count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features.values]
    norms = np.sqrt(RaggedArray(values * values, features.bounds).sums())
    return features, values / np.repeat(norms, features.lengths)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix that stores `values` at the sorted, row-major flat indices in `cells`."""

    shape: tuple[int, int]
    cells: np.ndarray
    values: np.ndarray

    def rows(self) -> Iterator[np.ndarray]:
        """Yield each row as a dense array."""
        num_rows, num_cols = self.shape
        for start, end in pairwise(
            np.searchsorted(self.cells, np.arange(num_rows + 1) * num_cols)
        ):
            row = np.zeros(num_cols, self.values.dtype)
            row[self.cells[start:end] % num_cols] = self.values[start:end]
            yield row


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with sorted `languages`, per-feature `idf` and per-language `weights`."""

    languages: Sequence[str]
    idf: np.ndarray
    weights: SparseMatrix
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return uncalibrated logits, with one row per text and one column per language."""
        features, values = tf_idf(texts, self.idf)
        terms = (
            RaggedArray(row[features.values] * values, features.bounds)
            for row in self.weights.rows()
        )
        return np.column_stack(
            [language_terms.sums() for language_terms in terms]
        ).astype(float)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        probabilities = _softmax(self.logits(texts) / self.temperature)
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        predictions = pa.array(self.languages).take(probabilities.argmax(axis=1))
        scores = probabilities.max(axis=1) * np.asarray(has_letter)
        return pc.if_else(has_letter, predictions, UNDETERMINED), scores


@dataclass(frozen=True)
class FtrlState:
    """FTRL-Proximal optimiser state: adjusted gradient sums `z` and squared gradient sums `n`.

    Both have one value for each entry of the `support`, which lists the languages of each feature.
    """

    support: RaggedArray
    languages: int
    z: np.ndarray
    n: np.ndarray
    training: TrainingConfig

    @classmethod
    def untrained(
        cls, cells: np.ndarray, shape: tuple[int, int], config: TrainingConfig
    ) -> FtrlState:
        """Create a zeroed state from sorted flat indices into a feature-by-language matrix."""
        num_features, num_languages = shape
        bounds = np.searchsorted(cells, np.arange(num_features + 1) * num_languages)
        support = RaggedArray((cells % num_languages).astype(np.int16), bounds)
        return cls(
            support, num_languages, *np.zeros((2, len(cells)), np.float32), config
        )

    def weights(self, entries: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far. The L1 penalty zeroes many."""
        z = self.z[entries]
        n = self.n[entries]
        config = self.training
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - config.l1, 0)
        return -thresholded_z / (
            (config.damping + np.sqrt(n)) / config.rate + config.l2
        )

    def by_language(self) -> SparseMatrix:
        """Return the non-zero weights as a sparse matrix with one row per language."""
        shape = (self.languages, len(self.support))
        weights = self.weights()
        nonzero = np.flatnonzero(weights)
        cells = np.ravel_multi_index(
            (self.support.values[nonzero], self.support.row_at(nonzero)), shape
        )
        order = np.argsort(cells)
        return SparseMatrix(shape, cells[order], weights[nonzero[order]])

    def learn(
        self, features: RaggedArray, values: np.ndarray, labels: np.ndarray
    ) -> None:
        """Run one training step on a mini-batch, updating only the features present in it."""
        active, columns = np.unique(features.values, return_inverse=True)
        inputs = np.zeros((len(labels), len(active)), np.float32)
        inputs[features.owners(), columns] = values
        starts = self.support.bounds[active]
        counts = self.support.bounds[active + 1] - starts
        entries = concat_ranges(starts, counts)
        cells = (
            np.repeat(np.arange(len(active)) * self.languages, counts)
            + self.support.values[entries]
        )
        dense_weights = np.zeros((len(active), self.languages), np.float32)
        dense_weights.ravel()[cells] = weights = self.weights(entries)
        errors = _softmax(inputs @ dense_weights)
        errors[np.arange(len(labels)), labels] -= 1
        gradient = (inputs.T @ errors).ravel()[cells]
        old_n = self.n[entries]
        self.n[entries] = new_n = old_n + gradient * gradient
        sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self.training.rate
        self.z[entries] += gradient - sigma * weights


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature over all of `docs`."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for texts in iter_chunks(batch["text"]):
                np.add.at(totals, count_ngrams(texts)[0].values, 1)
        yield [np.flatnonzero(totals), totals[totals > 0]]

    partial_counts = map_batches(
        docs.select("text"), count_doc_frequencies, "feature long, docs long"
    )
    features, counts = map(
        np.asarray, partial_counts.groupBy("feature").sum("docs").toArrow()
    )
    frequencies = np.zeros(NUM_FEATURES)
    frequencies[features] = counts
    # Every text is padded with spaces, so the maximum document frequency is the number of texts.
    return (1 + np.log((1 + frequencies.max()) / (1 + frequencies))).astype(np.float32)


def _find_nonzero_cells(examples: DataFrame, num_languages: int) -> np.ndarray:
    """Return the sorted flat indices of the (feature, language) pairs that occur in `examples`."""

    def extract_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows in iter_chunks(batch.sort_by("label").to_struct_array()):
                features, _ = count_ngrams(rows.field("text"))
                labels = np.repeat(np.asarray(rows.field("label")), features.lengths)
                yield [pc.unique(features.values * num_languages + labels)]

    cells = map_batches(examples.select("text", "label"), extract_cells, "cell long")
    return np.sort(np.asarray(cells.distinct().toArrow()["cell"]))


def _averaged_pass(examples: DataFrame, idf: np.ndarray, start: FtrlState) -> FtrlState:
    """Train a copy of `start` on each partition for one pass and average the resulting states."""
    config = start.training

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        state = replace(start, z=start.z.copy(), n=start.n.copy())
        for batch in batches:
            for offset in range(0, len(batch), config.batch_size):
                mini_batch = batch.slice(offset, config.batch_size)
                state.learn(
                    *tf_idf(mini_batch["text"], idf), np.asarray(mini_batch["label"])
                )
        changed = np.flatnonzero((state.z != start.z) | (state.n != start.n))
        yield [
            changed,
            state.z[changed] - start.z[changed],
            state.n[changed] - start.n[changed],
        ]

    deltas = map_batches(
        examples, train_partition, "entry long, z float, n float"
    ).groupBy("entry")
    entries, z, n = map(np.asarray, deltas.sum("z", "n").toArrow())
    averaged_state = replace(start, z=start.z.copy(), n=start.n.copy())
    averaged_state.z[entries] += z / config.shards
    averaged_state.n[entries] += n / config.shards
    return averaged_state


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss, by bisection on its derivative.

    The log temperature has a standard normal prior, so that a perfectly classified sample does not
    push every confidence to 1. Returns 1 if there are no examples.
    """
    targets = np.eye(logits.shape[1])[labels]
    low, high = 1e-3, 1e3
    while high / low > 1.0001:
        mid = (low * high) ** 0.5
        is_overconfident = (
            (_softmax(logits / mid) - targets) * logits
        ).sum() / mid > np.log(mid)
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


def _calibrate_model(model: LanguageModel, examples: DataFrame) -> LanguageModel:
    scored = annotate(
        examples,
        col("text"),
        lambda texts: [list(model.logits(texts))],
        "logits array<double>",
    )
    logits, labels = scored.select("logits", "label").toArrow()
    logit_matrix = ragged_from_lists(logits).values.reshape(-1, len(model.languages))
    return replace(model, temperature=fit_temperature(logit_matrix, np.asarray(labels)))


def _sample_and_shard_examples(
    labelled_docs: DataFrame, doc_counts: Mapping[str, int], config: TrainingConfig
) -> DataFrame:
    """Sample each language's texts by lowest `draw` hash, add `label`, and repartition by shard."""
    languages = sorted(doc_counts)
    sample_size = config.examples_per_language
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    doc_count = lit([doc_counts[language] for language in languages])[label]
    candidates = labelled_docs.where(
        hash_to_unit_interval(col("draw")) * doc_count <= 2 * sample_size
    )
    deduplicated = candidates.groupBy(label.alias("label"), "draw").agg(
        F.min("text").alias("text")
    )
    rank = col("position")
    holdout_fraction = config.calibration_share
    return (
        top_n_rows(deduplicated, ["draw"], sample_size, ["label"])
        .repartitionById(config.shards, pmod("draw", lit(config.shards)).cast("int"))
        .sortWithinPartitions(xxhash64("draw"), "label")
        .withColumn(
            "calibrates",
            floor(rank * holdout_fraction) > floor((rank - 1) * holdout_fraction),
        )
    )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language classifier on `docs` (doc_id, text, lang).

    Rows with a null `lang` or no letters are ignored. Document frequencies are counted over all
    remaining rows, and the weights are fitted on a sample limited by `config`. Duplicate ids yield one
    example. The model does not depend on partitioning, and has no languages if there are no examples.
    Raises ValueError if `lang` has more than `MAX_LANGUAGES` distinct values.
    """
    labelled_docs = docs.select(
        xxhash64("doc_id").alias("draw"),
        text_of("text").alias("text"),
        col("lang").cast("string"),
    ).where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    doc_counts = dict(labelled_docs.groupBy("lang").count().head(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    idf = _compute_idf(labelled_docs)
    if not languages:
        return LanguageModel(
            languages,
            idf,
            SparseMatrix((0, NUM_FEATURES), np.empty(0, int), np.empty(0)),
        )

    examples = _sample_and_shard_examples(labelled_docs, doc_counts, config).persist()
    try:
        train_examples = examples.where(~col("calibrates"))
        cells = _find_nonzero_cells(train_examples, len(languages))
        state = FtrlState.untrained(cells, (NUM_FEATURES, len(languages)), config)
        for _ in range(config.passes):
            state = _averaged_pass(train_examples, idf, state)
        model = LanguageModel(languages, idf, state.by_language())
        return _calibrate_model(model, examples.where("calibrates"))
    finally:
        examples.unpersist()


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full text, and its probability `lang_score`.

    Null texts and texts without letters get 'und' with score 0, as do all texts if the model has no
    languages. Ties go to the first language in sort order. All rows are preserved, including
    duplicates, and existing columns with these two names are replaced. Empty input gives empty output.
    """
    return annotate(
        docs, text_of(text_col), model.predict, "lang_pred string, lang_score double"
    )
