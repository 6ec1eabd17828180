"""Chat formatting with loss masks aligned to token offsets.

A conversation is rendered as one text, turn after turn:

    <|turn|>ROLE<|says|>TEXT<|end|>

It is encoded once, with the offsets of every token.  Which tokens count for
the loss follows from two sorted lists, the spans of the turns' texts and the
spans of the tokens, by binary search.  The three markers are tokens of their
own, so no token reaches over the edge of a text.

Roles and texts that hold ``<|`` get a backslash inside it (one more where there
are some already), so nothing that a user types can open or close a turn, and
taking one backslash away restores every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
FORMATTED = "text string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more into those that have some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[dict], learn_roles: tuple[str, ...]) -> tuple[str, list[int], list[int]]:
    """The formatted text, and the sorted starts and ends of the texts to learn from."""
    parts, starts, ends, at = [], [], [], 0
    for turn in turns:
        head, text = TURN + escape(turn["role"] or "") + SAYS, escape(turn["text"] or "")
        if turn["role"] in learn_roles:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(text))
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(parts), starts, ends


def loss_tokens(token_starts: np.ndarray, token_ends: np.ndarray, starts: list[int], ends: list[int]) -> np.ndarray:
    """True for tokens that overlap a span; both lists are sorted and spans don't overlap."""
    edge = np.zeros(len(token_starts) + 1, np.int64)
    np.add.at(edge, np.searchsorted(token_ends, starts, side="right"), 1)
    np.add.at(edge, np.searchsorted(token_starts, ends, side="left"), -1)
    return np.cumsum(edge[:-1]) > 0


def formatted_rows(batches: Iterator, spec: str, learn_roles: tuple[str, ...]) -> Iterator:
    """Arrow batches of (key, turns) -> formatted conversations."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    import pyarrow as pa
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # offsets keep leading blanks
    tokenizer.add_special_tokens([AddedToken(t, normalized=False) for t in (TURN, SAYS, END)])
    kinds = [pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_())]
    for batch in batches:
        for row in range(batch.num_rows):  # a conversation at a time bounds memory
            text, starts, ends = render(batch.column(1)[row].as_py() or [], learn_roles)
            found = tokenizer.encode(text, add_special_tokens=False)
            spans = np.array(found.offsets, np.int32).reshape(-1, 2)
            loss = loss_tokens(spans[:, 0], spans[:, 1], starts, ends)
            values = [text, found.ids, spans[:, 0], spans[:, 1], loss]
            yield pa.RecordBatch.from_arrays([batch.column(0)[row:row + 1], *[pa.array([v], k) for v, k in zip(values, kinds)]],
                                             ["key", "text", "ids", "starts", "ends", "loss"])


def format_conversations(turns: DataFrame, spec: str, *, learn_roles: tuple[str, ...] = ("assistant",), id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation: id, formatted ``text``, token ``ids``, their ``starts`` and ``ends``, and ``loss``.

    ``spec`` is the JSON text of a byte-level tokenizer file.  Turns are ordered by
    ``turn_col`` (null first), then by role and text.  A null role or text counts as
    empty; repeated rows stay as turns of their own; rows with a null id form one
    conversation; an empty table gives none.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    whole = turns.groupBy(F.col(id_col).alias("key")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")))).alias("turns"))
    return whole.mapInArrow(partial(formatted_rows, spec=spec, learn_roles=tuple(learn_roles)),
                            f"key {kind}, {FORMATTED}").withColumnRenamed("key", id_col)


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation."""
    return [tuple(map(unescape, turn.removeprefix(TURN).split(SAYS))) for turn in text.split(END)[:-1]]


def learned_texts(text: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> list[str]:
    """The texts under the loss mask, one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], loss.astype(np.int8), [0]])))
    return [unescape(text[starts[a]:ends[b - 1]]) for a, b in edges.reshape(-1, 2)]


def digest_rows(batches: Iterator) -> Iterator:
    """Formatted conversations -> sizes and digests of what reads back from them."""
    import pyarrow as pa

    for batch in batches:
        rows = []
        for row in range(batch.num_rows):
            text = batch.column("text")[row].as_py()
            starts, ends, loss = (np.array(batch.column(c)[row].as_py()) for c in ("starts", "ends", "loss"))
            turns, learned = read_turns(text), "".join(learned_texts(text, starts, ends, loss))
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        columns = list(zip(*rows)) if rows else [()] * 5
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                         ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(formatted: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """Check values of formatted conversations: turns and learned texts as read back from them."""
    kind = formatted.schema[id_col].dataType.simpleString()
    return (formatted.select(F.col(id_col).alias("key"), "text", "starts", "ends", "loss")
            .mapInArrow(digest_rows, f"key {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                     "formatted_chars long").withColumnRenamed("key", id_col))
