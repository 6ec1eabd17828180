"""Streamed features on made-up answer files: repeats across files, edits,
late rows, a stop after one micro-batch and a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from answerlens.functions.text import text_hash
from answerlens.operators import grammar
from answerlens.operators.prepare import prepare_answers
from answerlens.schemas import KEY, RESPONSES
from answerlens.sources.store import FeatureStore
from answerlens.streaming import features as streaming

WORDS = ["the", "a", "and", "of"]
DAY = dt.datetime(2024, 3, 1)

# Three deliveries of made-up answers, one file each.
DELIVERIES = [
    [(1, 10, 94, "the cat and the dog", DAY),
     (2, 11, 224, "  a plan of action ", DAY),
     (3, None, 94, "", DAY),
     (4, 12, 225, None, DAY),
     (5, 13, 7, "the other question", DAY),
     (6, None, 94, "null applicant and a text", DAY)],
    [(1, 10, 94, "the cat and the dog", DAY),                          # re-delivered
     (2, 11, 224, "a new plan , , of the day", DAY + dt.timedelta(5)),  # edited
     (7, 14, 94, "late row of the month", DAY - dt.timedelta(30)),      # late
     (6, None, 94, "null applicant and a text ", DAY)],                 # same text, padded
    [(2, 11, 224, "  a plan of action ", DAY),                          # old text again
     (8, 15, 225, "   ", DAY),
     (9, 16, 94, "Their answer: i do ... !!", DAY)],
]


def write_deliveries(spark, folder):
    for rows in DELIVERIES:
        spark.createDataFrame(rows, RESPONSES).coalesce(1).write.mode("append").parquet(folder)


def drain_with_restart(spark, scratch, start):
    src = f"{scratch}/input"
    write_deliveries(spark, src)
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    start(streaming.read_answer_stream(spark, src, max_files_per_trigger=1), sink, ckpt, max_batches=1)
    # The first run ends at a batch boundary after exactly one stored batch.
    assert FeatureStore(spark, sink, streaming.STOP_WORD_SINK).run_ids() == [
        streaming.batch_run_id(streaming.stream_id(spark, ckpt), 0)]
    start(streaming.read_answer_stream(spark, src, max_files_per_trigger=1), sink, ckpt)
    return sink


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def all_rows(spark):
    return spark.createDataFrame([r for d in DELIVERIES for r in d], RESPONSES)


def test_restart_replays_nothing(spark, scratch):
    words = spark.createDataFrame([(w,) for w in WORDS], "word string")

    def start(stream, sink, ckpt, **kw):
        return streaming.stream_stop_word_features(stream, words, sink, ckpt, **kw)

    sink = drain_with_restart(spark, scratch, start)
    before = rows(FeatureStore(spark, sink, streaming.STOP_WORD_SINK).read_batches())
    start(streaming.read_answer_stream(spark, f"{scratch}/input"), sink, f"{scratch}/ckpt")
    assert rows(FeatureStore(spark, sink, streaming.STOP_WORD_SINK).read_batches()) == before


def test_grammar_stream_recomputes_edits(spark, scratch):
    rules_df = spark.createDataFrame(
        [("R1", "PUNCTUATION", r",\s*,"), ("R2", "CASING", r"^\p{Ll}")],
        "rule_id string, category string, pattern string")
    sink = drain_with_restart(
        spark, scratch, lambda s, p, c, **kw: streaming.stream_grammar_features(s, rules_df, p, c, **kw))
    got = FeatureStore(spark, sink, streaming.schemas.GRAMMAR_FEATURES).read()
    prepared = prepare_answers(all_rows(spark)).withColumn("text_hash", text_hash("answer_text"))
    expected = grammar.issue_pivot(prepared, grammar.load_rules(rules_df), keep=[*KEY, "text_hash"])
    assert rows(got) == rows(expected.select(*got.columns))
    # Both texts of the edited answer are scored, each once.
    assert got.where((F.col("id") == 2)).count() == 2


def test_stop_word_stream_removes_repeats_without_their_texts(spark, scratch, monkeypatch):
    write_deliveries(spark, f"{scratch}/input")
    seen = []
    monkeypatch.setattr(streaming, "run_feature_stream", lambda stream, *_, prepare=streaming.prepare_stream, **__: seen.append(prepare(stream)))
    words = spark.createDataFrame([(w,) for w in WORDS], "word string")
    streaming.stream_stop_word_features(streaming.read_answer_stream(spark, f"{scratch}/input"), words, f"{scratch}/sink", f"{scratch}/ckpt")
    assert seen[0].columns == [*KEY, "text_hash", "stop_word_ct"]
