"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a table that is written as
Parquet and read again as the next stage's docs.  All but the last return the
columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pvlake.llm.mixing import mixed
from pvlake.llm.near_copies import one_of_each_group
from pvlake.llm.packing import packed, token_pieces, vocabulary_file
from pvlake.llm.quality import keep_good_documents
from pvlake.llm.storage import read_table, stored
from pvlake.llm.surrogates import EXAMPLE_KEY, remeasured, replace_personal_data


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return one_of_each_group(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data gives way to surrogates."""
    return remeasured(replace_personal_data(docs, EXAMPLE_KEY)).select(*docs.columns)


def domain_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeat or go so that the domains reach their target shares."""
    return mixed(docs, read_table(spark, sf_dir, "labels"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as token ids, placed in sequences of 2048."""
    return packed(stored(token_pieces(docs.select("doc_id", "text"), vocabulary_file())))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("near_copies", near_copies),
    ("personal_data", personal_data),
    ("domain_mix", domain_mix),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
