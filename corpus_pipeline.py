"""From raw documents to token ids, in five stages.

Every stage takes the documents that the one before it kept, as (spark, docs,
data_dir), and its result is written before the next one reads it.  All but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answerlens.llm.bpe import encode_documents
from answerlens.llm.decontamination import remove_leaks
from answerlens.llm.host_rules import keep_good_documents
from answerlens.llm.jaccard_join import keep_one_of_each
from answerlens.llm.language_id import fit_language_model, keep_known_languages
from answerlens.llm.queries import tokenizer_spec
from answerlens.session import fresh_folder
from answerlens.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_known_languages(docs, fit_language_model(docs))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a condemned source."""
    return keep_good_documents(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return remove_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left: ``doc_id, n_tokens, ids``."""
    return encode_documents(docs, tokenizer_spec("word_bpe_49k.json"))


STAGES = [
    ("language_id", known_language),
    ("quality_rules", good_quality),
    ("near_duplicates", without_copies),
    ("decontamination", without_benchmark),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder, docs = fresh_folder(spark, "corpus"), spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
