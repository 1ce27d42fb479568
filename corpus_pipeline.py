"""From raw documents to training sequences: clean, deduplicate, mix and pack.

``run(spark, folder)`` applies the stages in order to the documents of a data
folder.  Each stage gets what the one before has kept, reread from Parquet in the
shared work folder, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import jaccard_join, line_dedup, packing, quality_rules, source_mix
from starloom.llm.tokens import default_tokenizer
from starloom.operators.materialize import materialize
from starloom.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the headers and footers of every source, and the lines that a large share of its documents repeat."""
    return line_dedup.without_boilerplate(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share."""
    return source_mix.repeat_by_mix(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document, cut where it is too long, in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_to_target_weights),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
