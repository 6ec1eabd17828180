"""Exact byte-pair encoding by backtracking, and decoding by an offset table.

A merge-based encoder applies merges one by one.  This one scans a word for
vocabulary tokens with an Aho-Corasick automaton, takes the longest token at
each position and keeps it only when it is *compatible* with the token before
it, that is when merging their texts would leave exactly these two tokens.
Otherwise it tries the next shorter token, or takes the previous one back.  A
token sequence whose neighbours are all compatible is the one that merging
gives, and no position is tried twice, so time stays linear in the word.

Decoding looks up each id's bytes in one buffer through a table of offsets and
gathers a whole text at once.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerlens.llm.worker_state import lasting

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    for n, b in enumerate(b for b in range(256) if b not in letters):
        letters[b] = chr(256 + n)
    return [letters[b] for b in range(256)]


class BacktrackingEncoder:
    """Encodes and decodes texts with a word-level BPE vocabulary.

    ``spec`` is the JSON text of a tokenizer file that normalises by NFC, white
    space and lower case, splits by :data:`SPLIT`, and marks word ends.
    ``cache_size`` bounds each of the tables that remember words and pairs.
    """

    def __init__(self, spec: str, cache_size: int = 250_000):
        import ahocorasick
        import regex

        tokenizer = json.loads(spec)
        model = tokenizer["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        split = next(p["pattern"]["Regex"] for p in tokenizer["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        if split.replace("[\\p{L}]", "\\p{L}").replace("[\\p{N}]", "\\p{N}") != SPLIT or tokenizer["decoder"] or not end:
            raise ValueError("the tokenizer file has another way to split words")
        self.pieces = regex.compile(SPLIT).findall
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.special_ids = special
        self.split_special = regex.compile("(" + "|".join(regex.escape(s) for s in sorted(special, key=len, reverse=True)) + ")").split if special else None
        self.cache_size = cache_size

        # The last letter of a word has a symbol of its own, so that a word is a plain string of symbols.
        letters = byte_letters()
        self.letters = letters
        self.final = {letters[b]: chr(0x2000 + b) for b in range(256)}
        ids = {(t[:-len(end) - 1] + self.final[t[-len(end) - 1]] if t.endswith(end) and len(t) > len(end) else t): i for t, i in vocab.items()}
        names = {i: s for s, i in ids.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for n, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            left, right = vocab[a], vocab[b]
            self.rank[left, right] = n
            self.halves.setdefault(ids[names[left] + names[right]], (n, left, right))
        self.automaton = ahocorasick.Automaton()
        for text, i in ids.items():
            if len(text) == 1 or i in self.halves:  # others can't arise by merging
                self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()
        self.sizes = {i: n for n, i in self.automaton.values()}

        # Without a decoder in the file, ids read as their vocabulary strings, joined by blanks.
        shown = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for t, i in [*vocab.items(), *special.items()]:
            shown[i] = b" " + t.encode()
        self.offsets = np.concatenate([[0], np.cumsum([len(x) for x in shown])])
        self.bytes = np.frombuffer(b"".join(shown), np.uint8)
        self.words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the texts of both tokens leaves just these two.

        Merges happen in order of rank.  Going back in time, the token next to
        the boundary that was made last is split again; a merge across the
        boundary would have happened if it ranks before the merges that
        used up its two sides.
        """
        rank, halves = self.rank, self.halves
        until_a = until_b = 1 << 60
        while True:
            across = rank.get((a, b))
            if across is not None and across < until_a and across <= until_b:
                return False
            made_a, made_b = halves.get(a), halves.get(b)
            if made_b is not None and (made_a is None or made_b[0] >= made_a[0]):
                until_b, b = made_b[0], made_b[1]
            elif made_a is not None:
                until_a, a = made_a[0], made_a[2]
            else:
                return True

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one word or mark as little-endian unsigned 32-bit integers."""
        letters = "".join(map(self.letters.__getitem__, piece.encode()))
        word = letters[:-1] + self.final[letters[-1]]
        at: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, (n, token) in self.automaton.iter(word):
            at[end + 1 - n].append((n, token))
        size, pairs = len(word), self.pairs
        for found in at:
            found.sort(reverse=True)
        tokens: list[int] = []
        tried: list[int] = []  # which of the tokens at its start each one is
        closed = bytearray(size + 1)
        start = choice = 0
        while start < size:
            found = at[start]
            while choice < len(found):
                n, token = found[choice]
                if not closed[start + n]:
                    if not tokens:
                        break
                    pair = (tokens[-1], token)
                    fits = pairs.get(pair)
                    if fits is None:
                        if len(pairs) >= self.cache_size:
                            pairs.clear()
                        fits = pairs[pair] = self.compatible(*pair)
                    if fits:
                        break
                choice += 1
            else:  # no token goes on from here: take the last one back
                closed[start] = 1
                if not tokens:
                    raise ValueError("a character has no token")
                token, choice = tokens.pop(), tried.pop()
                start -= self.sizes[token]
                choice += 1
                continue
            tokens.append(token)
            tried.append(choice)
            start, choice = start + n, 0
        return np.array(tokens, "<u4").tobytes()

    def encode_word(self, word: str) -> bytes:
        """Ids of a text without blanks and without special tokens."""
        out = []
        normal = unicodedata.normalize("NFC", word)
        lowered = normal.lower() if normal.isascii() else "".join(map(str.lower, normal))
        for piece in self.pieces(lowered):
            ids = self.known.get(piece)
            if ids is None:
                ids = self.encode_piece(piece)
                if len(piece) <= 40 and len(self.known) < self.cache_size:
                    self.known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, special tokens in it included."""
        parts = self.split_special(text) if self.split_special else [text]
        out, words = [], self.words
        for n, part in enumerate(parts):
            if n % 2:
                out.append(self.special_ids[part].to_bytes(4, "little"))
                continue
            for word in part.replace("\n", " ").split(" "):
                ids = words.get(word)
                if ids is None:
                    ids = self.encode_word(word)
                    if len(word) <= 40 and len(words) < self.cache_size:  # frequent words come early
                        words[word] = ids
                out.append(ids)
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text that the ids stand for."""
        if not len(ids):
            return b""
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        take = np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)
        return self.bytes[take].tobytes()[1:]


def encoded_rows(batches: Iterator, spec: str, decode: bool, cache_size: int) -> Iterator:
    """Arrow batches of (key, text) -> ids and, if asked for, the text that they decode to."""
    import pyarrow as pa

    encoder = lasting(("backtracking", spec, cache_size), lambda: BacktrackingEncoder(spec, cache_size))
    for batch in batches:
        for at in range(0, batch.num_rows, 256):  # small batches bound the memory for ids
            some = batch.slice(at, 256)
            ids = [encoder.encode(text.as_py() or "") for text in some.column(1)]
            columns = [some.column(0), pa.array([i.tobytes() for i in ids], pa.binary())]
            if decode:
                columns.append(pa.array([encoder.decode(i).decode("utf-8") for i in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "decoded"][:len(columns)])


def encode_documents(docs: DataFrame, spec: str, *, id_col: str = "doc_id", text_col: str = "text", decode: bool = False,
                     cache_size: int = 250_000) -> DataFrame:
    """Encode every whole text: id, ``n_tokens`` and ``ids``, and with ``decode`` also ``decoded``.

    ``ids`` holds little-endian unsigned 32-bit integers, ready for
    ``numpy.frombuffer``.  A null text counts as empty: no tokens.  Rows are
    independent, so repeated rows repeat and an empty table gives an empty one.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).mapInArrow(
        partial(encoded_rows, spec=spec, decode=decode, cache_size=cache_size),
        f"key {kind}, ids binary" + ", decoded string" * decode)
    return found.select(F.col("key").alias(id_col), (F.length("ids") / 4).cast("long").alias("n_tokens"), *found.columns[1:])
