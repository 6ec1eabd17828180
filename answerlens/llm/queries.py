"""The operators applied to whole tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerlens.llm.bpe import encode_documents
from answerlens.llm.decontamination import find_leaks
from answerlens.llm.host_rules import judge_documents
from answerlens.llm.jaccard_join import join_similar
from answerlens.llm.language_id import fit_language_model, identify_languages, is_held_out
from answerlens.llm.license_scan import scan_licenses
from answerlens.llm.quality_model import fit_quality_model, score_quality
from answerlens.llm.token_files import read_token_files, write_token_files
from answerlens.llm.url_filter import filter_urls, fit_url_model
from answerlens.session import fresh_folder
from answerlens.sources.tables import table_path

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    return filter_urls(_read(spark, data_dir, "pages"), URL_RULES, fit_url_model(spark))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(_read(spark, data_dir, "documents"))


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read each document's place and checksum back."""
    path = fresh_folder(spark, "token-files")
    write_token_files(_read(spark, data_dir, "documents"), tokenizer_spec("word_bpe_49k.json"), path)
    return read_token_files(spark, path)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests stand for ids and text."""
    found = encode_documents(_read(spark, data_dir, "documents"), tokenizer_spec("word_bpe_49k.json"), decode=True)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and the keep verdict of every document, its source taken as host."""
    return judge_documents(_read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the ids that aren't held out."""
    docs = _read(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    found = identify_languages(docs, model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    model = fit_quality_model(docs, labels.where(~is_held_out(F.col("doc_id"))))
    found = score_quality(docs, model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicate documents that each document belongs to."""
    return join_similar(_read(spark, data_dir, "documents"))
