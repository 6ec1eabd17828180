"""Per-answer features over a Structured Streaming source.

Answers arrive as files in a folder (or any streaming source).  The stream
is prepared like the batch jobs (filter, trim) and de-duplicated on the key
and a hash of the text by Spark's streaming ``dropDuplicates``: the keys
already seen live in the state store (RocksDB on executors' disks, with
its changes checkpointed to the shared folder), so each micro-batch costs
work in proportion to its own rows, never to the size of the sink.  The
features of the new rows are appended to the sink as one batch named
after the micro-batch id.

Exactly-once: stream progress and de-duplication state live in the
checkpoint folder, and every micro-batch writes one atomically published
batch folder.  If a run stops after publishing a batch but before
committing its progress, the restarted query replays that micro-batch,
which brings its state up to date, finds the batch folder already published
and leaves it as it is; so a restart never loses or repeats rows.  Folder
names hold the stream's own id, so several streams may fill one sink.  No watermark is used:
a late answer is computed whenever it arrives, and a repeat is recognised
however late it comes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerlens import schemas
from answerlens.functions.text import stop_word_count, text_hash
from answerlens.operators import grammar
from answerlens.operators.pending import pending_rows
from answerlens.operators.prepare import DEFAULT_QUESTIONS, usable_answers
from answerlens.operators.spelling import unknown_words
from answerlens.schemas import KEY
from answerlens.sources.store import FeatureStore
from answerlens.sources.tables import small_values


def read_answer_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet answer files under ``path`` with the declared schema."""
    reader = spark.readStream.schema(schemas.RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class BatchLimitReached(RuntimeError):
    """Raised inside a micro-batch to end a run that has done its share."""


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when its checkpoint folder was new."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def batch_run_id(stream: str, batch_id: int) -> str:
    return f"batch-{stream}-{batch_id:010d}"


def prepare_stream(stream: DataFrame, questions: Sequence[int] = DEFAULT_QUESTIONS) -> DataFrame:
    """Prepared answers of a stream, each ``(key, text)`` passed on once ever.

    Same rows as the batch preparation (null and empty texts dropped, text
    trimmed), plus ``text_hash``.  The streaming de-duplication keeps one
    state entry per distinct ``(key, text_hash)``; without a watermark no
    entry expires, because a re-delivery may come at any time.
    """
    df = usable_answers(stream, questions)
    return df.withColumn("text_hash", text_hash("answer_text")).dropDuplicates([*KEY, "text_hash"])


def run_feature_stream(stream: DataFrame, compute: Callable[[DataFrame], DataFrame],
                       sink: FeatureStore, checkpoint: str, marker: str,
                       compare: Sequence[str] = (*KEY, "text_hash"),
                       prepare: Callable[[DataFrame], DataFrame] = prepare_stream,
                       until_drained: bool = True, max_batches: int | None = None):
    """Start (and, with ``until_drained``, drain) a feature stream into ``sink``.

    ``prepare`` turns the raw stream into the de-duplicated rows to compute.
    Where the sink holds batches of other streams or writers, rows whose
    ``compare`` columns are stored already are dropped too; this reads the
    sink's keys every micro-batch, so its cost grows with the sink.
    ``max_batches`` ends the run after that many micro-batches, which lets a
    caller bound one run's work; the next start resumes from the checkpoint.
    The run ends at a batch boundary: the next micro-batch is refused
    before it reads any state or writes anything, so it is left uncommitted
    and replayed by the next start.
    """
    handled = {"n": 0, "limit_reached": False}

    def each(batch: DataFrame, batch_id: int) -> None:
        if max_batches is not None and handled["n"] >= max_batches:
            handled["limit_reached"] = True
            raise BatchLimitReached(f"stopped before micro-batch {batch_id}")
        own = stream_id(sink.spark, checkpoint)
        run_id = batch_run_id(own, batch_id)
        # Kept so that no later step evaluates the de-duplication again.
        todo = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            todo.count()  # every partition commits its state, also when the batch is replayed
            if sink.slice_done(run_id, 0):
                return
            if any(not run.startswith(f"batch-{own}-") for run in sink.run_ids()):
                todo = pending_rows(todo, sink.read(), list(compare), marker)
            sink.append(compute(todo).where(F.col(marker).isNotNull()), run_id)
        finally:
            batch.unpersist()
        handled["n"] += 1

    query = (prepare(stream).writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    if until_drained:
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if not handled["limit_reached"]:
                raise
    return query


STOP_WORD_SINK = schemas.feature_schema(T.StructField("text_hash", T.StringType()),
                                        T.StructField("stop_word_ct", T.LongType()))
SPELLING_SINK = schemas.feature_schema(
    T.StructField("text_hash", T.StringType()),
    T.StructField("result", T.ArrayType(T.StringType())),
    T.StructField("misspelled", T.ArrayType(T.StringType())),
    T.StructField("misspelled_ct", T.LongType()))


def stream_stop_word_features(stream: DataFrame, stop_words: DataFrame, sink_path: str,
                              checkpoint: str, **kw):
    """Distinct stop-word counts of every new prepared answer, appended once.

    An answer whose key and text the stream has already passed on is
    skipped; the sink keeps the text hash so an edited answer is still
    counted.  Counting is cheap, so it comes first, and the de-duplication
    shuffles and keeps no texts.
    """
    words = small_values(stop_words, "word", 100_000)
    sink = FeatureStore(stream.sparkSession, sink_path, STOP_WORD_SINK)

    def counted(s: DataFrame) -> DataFrame:
        rows = usable_answers(s).select(*KEY, text_hash("answer_text").alias("text_hash"),
                                        stop_word_count("answer_text", words).alias("stop_word_ct"))
        return rows.dropDuplicates([*KEY, "text_hash"])

    return run_feature_stream(stream, lambda p: p, sink, checkpoint, "stop_word_ct", prepare=counted, **kw)


def stream_spelling_features(stream: DataFrame, lexicon: DataFrame, sink_path: str,
                             checkpoint: str, **kw):
    """Spelling tokens and unknown words of every new prepared answer, once."""
    sink = FeatureStore(stream.sparkSession, sink_path, SPELLING_SINK)

    def compute(p: DataFrame) -> DataFrame:
        found = unknown_words(p, lexicon, keys=[*KEY, "text_hash"])
        return found.select(*KEY, "text_hash", "result", "misspelled", "misspelled_ct")

    return run_feature_stream(stream, compute, sink, checkpoint, "misspelled", **kw)


def stream_grammar_features(stream: DataFrame, rules: DataFrame, sink_path: str,
                            checkpoint: str, **kw):
    """Writing-issue counts per ``(key, text_hash)``; an edit is computed again."""
    rule_list = grammar.load_rules(rules)
    sink = FeatureStore(stream.sparkSession, sink_path, schemas.GRAMMAR_FEATURES)

    def compute(p: DataFrame) -> DataFrame:
        return grammar.issue_pivot(p, rule_list, keep=[*KEY, "text_hash"])

    return run_feature_stream(stream, compute, sink, checkpoint, "mistakes", **kw)
