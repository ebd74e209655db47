"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each is written as Parquet to the shared
state folder and read back as the next one's input, so a lost executor or a
failed stage never costs the work of the stages before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontaminate import find_benchmark_passages
from tarmac.llm.language import UNKNOWN, identify_languages, learn_languages
from tarmac.llm.near_duplicates import near_duplicate_components
from tarmac.llm.packing import load_tokenizer_ranks, pack_documents
from tarmac.llm.personal_data import learn_spans, mask_personal_data
from tarmac.llm.texts import corpus_table, join_small, staged


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_text_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a column that is equal for equal texts, and return its name: ids may be missing or repeated with other texts."""
    key = unused_name(docs, "text_key")
    return docs.withColumn(key, F.md5(F.coalesce("text", F.lit("")).cast("binary"))), key


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no identifiable language: null texts and those without letters."""
    keyed, key = with_text_key(docs)
    found = identify_languages(keyed, learn_languages(docs), id_column=key)
    rejected = staged(found.filter(F.col("lang_pred") == UNKNOWN).select(F.col("doc_id").alias(key)).distinct(), "rejected")
    return join_small(keyed, rejected, key, "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, or any if none has an id."""
    # Rows are numbered and written, since ids may be missing or repeated and the numbers must not change.
    row = unused_name(docs, "row_id")
    rows = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    found = near_duplicate_components(rows, shingle_words=3, max_distance=2, id_column=row)
    found = staged(found.select(F.col("doc_id").alias(row), F.col("component_id").alias("component")), "components")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))
    first = found.join(rows.select(row, "doc_id"), row).groupBy("component").agg(F.min(order).alias("first"))
    surplus = staged(found.select(row).join(first.select(F.col("first.row").alias(row)), row, "left_anti"), "surplus")
    return join_small(rows, surplus, row, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exactly or nearly."""
    keyed, key = with_text_key(docs)
    found = find_benchmark_passages(keyed, corpus_table(spark, data_dir, "benchmark"), id_column=key)
    leaks = staged(found.select(F.col("doc_id").alias(key)).distinct(), "leaks")
    return join_small(keyed, leaks, key, "left_anti").select(docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count characters anew."""
    masked = mask_personal_data(docs, learn_spans(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into training sequences of 2,048 tokens."""
    ranks = load_tokenizer_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pack_documents(docs, ranks)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_leaks),
    ("personal data", mask_personal),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
