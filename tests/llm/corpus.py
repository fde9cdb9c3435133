"""Synthetic documents and brute-force reference implementations for the corpus tests."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_df(spark, rows, schema_ddl="doc_id long, text string"):
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_extra_columns(df, *names):
    """Add dummy columns with the given names, plus two whose names are awkward to reference."""
    return df.select(
        "*", *(lit("clutter").alias(name) for name in (*names, "a.b", "row"))
    )


def run_duckdb_query(sql, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        return sorted(connection.execute(sql).fetchall())


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfghjkmnpqrvwxz", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def prose(count, seed):
    return " ".join(words(count, seed))


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def shingles(text, shingle_size):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def make_near_duplicate_docs(seed):
    """Generate near-duplicate clusters by chaining random edits, so many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(8):
        variants = [words(rng.choice([12, 40, 120]), 100 * seed + cluster_id)]
        for _ in range(rng.choice([3, 12, 40])):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2)):
                position = rng.randrange(len(variant))
                variant[position : position + rng.randint(0, 1)] = rng.choices(
                    "xyz", k=rng.randint(0, 2)
                )
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return [(7 * index - 50, text) for index, text in enumerate(texts)]


def components(rows, shingle_size, threshold):
    """Map each document id to its connected component, using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and len(shingle_sets[a] & shingle_sets[b]) >= Fraction(
            str(threshold)
        ) * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels
