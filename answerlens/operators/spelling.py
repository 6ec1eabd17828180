"""Unknown-word detection against a lexicon table."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from answerlens.functions import text as T
from answerlens.schemas import KEY
from answerlens.sources.tables import is_small

# Largest lexicon that is broadcast to every task (about 40 MB of words).
MAX_BROADCAST_WORDS = 2_000_000


def build_lexicon(samples: DataFrame, text: str = "text", id_col: str = "sample_id",
                  min_docs: int = 2) -> DataFrame:
    """Derive a lexicon: lower-cased spelling tokens found in ``min_docs`` samples.

    Tokens of digits only are skipped.  Each sample counts once per word.
    Partial aggregation collapses repeats inside each task before the
    shuffle on ``word``.
    """
    words = (samples.where(F.col(text).isNotNull())
             .select(id_col, F.explode(F.array_distinct(
                 F.transform(T.spelling_tokens(text), lambda t: F.lower(t)))).alias("word"))
             .where(~T.digits_only("word")))
    return (words.groupBy("word").agg(F.count_distinct(id_col).alias("doc_count"))
            .where(F.col("doc_count") >= min_docs))


def normalise_lexicon(lexicon: DataFrame, word: str = "word") -> DataFrame:
    """Lower-cased distinct lexicon words; case and repeats do not matter."""
    return lexicon.select(F.lower(word).alias("_w")).where(F.col("_w").isNotNull()).distinct()


def _outside(known: DataFrame) -> Callable[[Column], Column]:
    """The words of an array that a small one-column table doesn't hold, looked up one Arrow batch at a time."""
    listed = known.sparkSession.sparkContext.broadcast(known.toArrow().column(0).combine_chunks())

    @F.arrow_udf(ArrayType(StringType()))
    def outside(words: pa.Array) -> pa.Array:
        each = words.flatten().dictionary_encode()
        unknown = pc.invert(pc.is_in(each.dictionary, value_set=listed.value.cast(each.dictionary.type))).take(each.indices)
        row = pc.filter(pc.list_parent_indices(words), unknown)
        starts = np.searchsorted(row.to_numpy(zero_copy_only=False), np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), each.filter(unknown).dictionary_decode())

    return outside


def words_outside(df: DataFrame, words: str, known: DataFrame, out: str, max_words: int = MAX_BROADCAST_WORDS) -> DataFrame:
    """Add ``out``: those of the words in the array ``words`` that the one-column table ``known`` doesn't hold, sorted, repeats kept.

    A table of up to ``max_words`` words is sent to every task, which looks the
    words of each row up where the row is: nothing is exploded, shuffled or
    regrouped.  A larger one is joined.  Then rows are told apart by a digest of their
    words, and only the words themselves travel.
    """
    none = F.array().cast("array<string>")
    if is_small(known, max_words):
        return df.withColumn(out, F.sort_array(F.coalesce(_outside(known)(F.col(words)), none)))
    rows = df.withColumns({"_w1": F.xxhash64(words), "_w2": F.xxhash64(F.lit("answerlens"), words)})
    found = (rows.select("_w1", "_w2", F.explode(words).alias("_word")).distinct()
             .join(known.toDF("_known"), F.col("_word") == F.col("_known"), "left_anti")
             .groupBy("_w1", "_w2").agg(F.collect_set("_word").alias(out)))
    unknown = F.filter(F.coalesce(words, none), lambda w: F.array_contains(F.coalesce(out, none), w))
    return rows.join(found, ["_w1", "_w2"], "left").select(*df.columns, F.sort_array(unknown).alias(out))


@F.arrow_udf(ArrayType(StringType()))
def _checked_words(tokens: pa.Array) -> pa.Array:
    """Each different token of a batch is lower-cased and tested once; rows then hold numbers of words."""
    import unicodedata

    each = tokens.flatten().dictionary_encode()
    lowered = [w.lower() for w in each.dictionary.to_pylist()]
    words = sorted({w for w in lowered if any(unicodedata.category(c)[0] != "N" for c in w)})
    number = {w: i for i, w in enumerate(words)}
    of_token = np.array([number.get(w, -1) for w in lowered], np.int64)[each.indices.to_numpy(zero_copy_only=False)]
    row = pc.list_parent_indices(tokens).to_numpy(zero_copy_only=False).astype(np.int64)
    found = np.unique((row * len(words) + of_token)[of_token >= 0])
    starts = np.searchsorted(found, np.arange(len(tokens) + 1) * len(words))
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(words, pa.string()).take(pa.array(found % max(len(words), 1))))


def checked_words(tokens: str | Column) -> Column:
    """The distinct lower-cased tokens that a lexicon is asked for, sorted: all but those of digits only."""
    return _checked_words(F.col(tokens) if isinstance(tokens, str) else tokens)


def unknown_words(df: DataFrame, lexicon: DataFrame, text: str = "answer_text",
                  keys: list[str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """Key plus ``result`` (spelling tokens), ``misspelled`` and ``misspelled_ct``.

    ``misspelled`` holds the distinct lower-cased tokens, sorted by code
    point, that are not digits only and whose lower case is in no lexicon
    word; ``[]`` when there are none.  Each row of ``df`` gives one row, with
    a 128-bit digest of its text (``_h1``, ``_h2``) that tells texts under equal keys apart.
    The lexicon is looked up by :func:`words_outside`.

    ``carry`` names further columns of ``df`` that are passed on unchanged, so a
    caller needs no join to put them next to the spelling result.
    """
    keys, carry = keys or KEY, carry or []
    rows = df.select(*keys, *T.text_digest(text), T.spelling_tokens(text).alias("result"), checked_words(T.spelling_tokens(text)).alias("_words"), *carry)
    found = words_outside(rows, "_words", normalise_lexicon(lexicon), "misspelled")
    return found.select(*keys, "_h1", "_h2", "result", "misspelled", F.size("misspelled").cast("bigint").alias("misspelled_ct"), *carry)


def changed_unknown_words(found: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Rows of earlier spelling results whose unknown words are others under ``lexicon``, brought up to date.

    ``found`` holds the key, ``result``, ``misspelled`` and ``misspelled_ct``; the
    tokens in ``result`` are looked up again, so no answer text is read.
    """
    now = words_outside(found.withColumn("_words", checked_words("result")), "_words", normalise_lexicon(lexicon), "_now")
    changed = now.where(F.col("_now") != F.sort_array("misspelled"))
    return changed.withColumns({"misspelled": F.col("_now"), "misspelled_ct": F.size("_now").cast("bigint")}).select(found.columns)
