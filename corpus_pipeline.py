"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. The language and toxicity filters are trained on the
labelled `documents` and `labels` tables in the data folder. All stages process full texts and accept
empty input. All but the last preserve their input columns, regardless of column names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from peerprice.llm import queries, toxicity
from peerprice.llm.bpe import load_codec
from peerprice.llm.frames import filter_by_annotation
from peerprice.llm.jaccard_join import drop_near_duplicates
from peerprice.llm.language import identify_language
from peerprice.llm.packing import pack_documents
from peerprice.session import build_session
from peerprice.sources.tables import write_table
from peerprice.workspace import make_rolling_materializer

MIN_LANGUAGE_SCORE = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language score is at least `MIN_LANGUAGE_SCORE`.

    The score depends only on the text, so duplicate rows get the same result. Null texts and texts
    without letters are dropped. Raises `ValueError` if there is text to classify but no language
    labels to train on, since every document would otherwise be dropped.
    """
    model = queries.language_model(spark, sf_dir)
    if not model.languages and not docs.where(col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError(f"no document in {sf_dir} has a language to learn from")
    is_known_language = col("lang_score") >= MIN_LANGUAGE_SCORE
    return filter_by_annotation(
        docs, lambda df: identify_language(df, model), is_known_language
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold.

    The score depends only on the text, so duplicate rows get the same result. Null and empty texts are kept.
    """
    lexicon = queries.toxicity_lexicon(spark, sf_dir)
    is_clean = col("toxicity") < toxicity.THRESHOLD
    return filter_by_annotation(
        docs, lambda df: toxicity.score_toxicity(df, lexicon), is_clean
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Clusters use five-word shingles and a Jaccard similarity threshold of 0.8. Rows with the same id
    and text count as one document. Null and empty texts never match other documents.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning one row per piece with its position and token ids.

    A null or empty text yields only the separator token. Null ids sort first, and duplicate rows are kept.
    """
    return queries.piece_report(pack_documents(docs, load_codec()), "packed_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is kept as Parquet until the next is complete."""
    docs = queries.read_table(spark, sf_dir)
    materialize_stage = make_rolling_materializer("stage")
    for _, stage in STAGES:
        docs = materialize_stage(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the `pieces` table."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the documents and labels tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder that the pieces table goes into"
    )
    args = parser.parse_args()
    write_table(run(build_session(), args.data), f"{args.output}/pieces")


if __name__ == "__main__":
    main()
