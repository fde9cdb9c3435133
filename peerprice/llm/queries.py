"""Queries that run the corpus operators with production settings on full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from peerprice.llm import alignment, bit_sliced, bpe, toxicity
from peerprice.llm.extraction import extract_main_text
from peerprice.llm.frames import stored, text_of
from peerprice.llm.jaccard_join import jaccard_components
from peerprice.llm.language import LanguageModel, fit_language_model, identify_language
from peerprice.llm.licenses import build_license_index, license_labels, scan_licenses
from peerprice.llm.lookups import left_join_lookup
from peerprice.llm.merkle import build_manifest
from peerprice.llm.minhash import (
    as_hex,
    estimate_jaccard,
    find_near_duplicates,
    with_signatures,
)
from peerprice.llm.packing import pack_documents
from peerprice.llm.pieces import load_sentencepiece_codec
from peerprice.llm.sharding import assign_shards, get_shard_id
from peerprice.llm.substrings import remove_repeats
from peerprice.llm.toxicity_training import fit_lexicon

NUM_SHARDS = 24
MIN_REPEAT_WORDS = 35
# Templates whose matches are counted separately in the licence report.
BASE_LICENSE_NAMES = ("mit license", "apache license", "general public license")


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Fit the toxicity lexicon on document labels, holding out a quarter of the documents."""
    train_labels = read_table(spark, data_dir, "labels").where(~_in_fold(2, 4))
    return fit_lexicon(read_table(spark, data_dir), train_labels)


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit the language identification model, holding out a third of the documents."""
    return fit_language_model(read_table(spark, data_dir).where(~_in_fold(1, 3)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir), toxicity_lexicon(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "toxic_matches",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and holdout flag."""
    predictions = identify_language(
        read_table(spark, data_dir), language_model(spark, data_dir)
    )
    return predictions.select(
        "doc_id",
        _in_fold(1, 3).alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document, with match positions for the three base licences."""
    docs = read_table(spark, data_dir)
    matches = col("license_matches")
    base_matches = F.filter(
        matches, lambda match: match["template"].isin(*BASE_LICENSE_NAMES)
    )
    return scan_licenses(docs, build_license_index(docs)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        license_labels(base_matches).alias("base_labels"),
        license_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th vector by quantised inner product, excluding self-matches."""
    vectors = stored(
        bit_sliced.quantize(read_table(spark, data_dir, "embeddings")), "vectors"
    )
    index = stored(bit_sliced.build_index(vectors), "index")
    return bit_sliced.top_k(index, vectors.where(col("vec_id") % 50 == 0), k=5)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(read_table(spark, data_dir), bpe.load_codec()).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus the shard it would map to after adding one shard."""
    content = coalesce("text", lit(""))
    docs = read_table(spark, data_dir).select(
        "doc_id",
        (octet_length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(docs, NUM_SHARDS).withColumn(
        "grown_shard", get_shard_id("doc_id", NUM_SHARDS + 1)
    )


def piece_report(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return packed pieces with token ids replaced by a checksum, followed by any `extra_cols`."""
    checksum = crc32("packed_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and report the position of each piece."""
    return piece_report(pack_documents(read_table(spark, data_dir), bpe.load_codec()))


def fingerprint_report(docs: DataFrame, versions: DataFrame) -> DataFrame:
    """Fingerprint each text in `versions` and estimate its similarity to `edited_text` and `next_text`.

    `component_id` comes from an LSH band join over all of `docs`, verified by Jaccard similarity.
    """
    duplicates = find_near_duplicates(docs).where(col("doc_id") != col("component_id"))
    text_cols = {"own": "text", "edited": "edited_text", "next": "next_text"}
    with_components = left_join_lookup(
        versions.select("doc_id", *text_cols.values()), duplicates, "doc_id"
    )
    return with_signatures(with_components, text_cols).select(
        "doc_id",
        length(text_of("text")).cast("long").alias("n_chars"),
        sha2("edited_text", 256).alias("edited_sha256"),
        as_hex("own").alias("fingerprint"),
        as_hex("edited").alias("edited_fingerprint"),
        estimate_jaccard("own", "edited").alias("near_edited"),
        estimate_jaccard("own", "next").alias("near_next"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def trigram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component from an exact word-trigram Jaccard join at threshold 0.9."""
    return jaccard_components(read_table(spark, data_dir), width=3, threshold=0.9)


def audit_report(docs: DataFrame, later_snapshot: DataFrame) -> DataFrame:
    """Report each document's entry in the Merkle manifest of `docs` and verify its row in `later_snapshot`."""
    siblings = transform("proof", lambda step: concat(step["left"], step["right"]))
    proof_digest = sha2(array_join(siblings, ""), 256).alias("proof_sha256")
    audited = build_manifest(docs).audit(later_snapshot)
    return audited.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report link frequency statistics."""
    docs = read_table(spark, data_dir)
    aligner = alignment.Aligner(
        bpe.load_codec(match_specials=False), load_sentencepiece_codec()
    )
    summary_cols = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = alignment.align(docs, aligner).select(
        *summary_cols, "links", digest.alias("groups_sha256")
    )
    return alignment.with_support(aligned).select(
        *summary_cols, "n_best", "count_sum", "groups_sha256"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 35 words and report per-document word counts and a digest of the remaining text."""
    deduplicated = remove_repeats(read_table(spark, data_dir), MIN_REPEAT_WORDS)
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)
