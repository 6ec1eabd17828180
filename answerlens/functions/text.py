"""Column expressions for cleaning and tokenising answer text.

Everything here returns a :class:`pyspark.sql.Column`.  Most are built from Spark
SQL functions and run inside whole-stage code generation on the executors.
:func:`nfkd` is a vectorised (Arrow) pandas UDF, because Spark SQL has no Unicode
normalisation function.  :func:`cleaned_words`, :func:`spelling_tokens`,
:func:`stop_word_count` and :func:`edit_distance` are Arrow functions too, as they
take many times longer as SQL expressions.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

# Python's notion of white space, written as a Java character class: ASCII
# control white space, the information separators, NEL and every Unicode
# separator (no-break space, ideographic space, line/paragraph separators).
WS = r"\t-\r\x1c-\x1f\x85\p{Z}"
WS_CLASS = f"[{WS}]"
NON_WS_RUN = f"[^{WS}]+"
# A word character: any letter, any number, or the underscore.
WORD = r"\p{L}\p{N}_"
WORD_CLASS = f"[{WORD}]"
WORD_RUN = f"{WORD_CLASS}+"
# A word for stop-word removal: word runs joined by single inner hyphens.
HYPHENATED_WORD = f"{WORD_RUN}(?:-{WORD_RUN})*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only (tabs, newlines stay)."""
    return F.trim(_col(c))


def split_hyphens(c: Column | str) -> Column:
    """Replace a hyphen between two ASCII letters with a space.

    Matches are found left to right without overlap, so ``a-b-c`` becomes
    ``a b-c``; a hyphen next to a non-ASCII letter (``café-bar``) stays.
    """
    return F.regexp_replace(_col(c), "([A-Za-z])-([A-Za-z])", "$1 $2")


def fill_text(c: Column | str) -> Column:
    """Turn a null text into the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def lowercase(c: Column | str) -> Column:
    return F.lower(_col(c))


def collapse_whitespace(c: Column | str) -> Column:
    """Collapse every run of Unicode white space to one space and trim."""
    return F.trim(F.regexp_replace(_col(c), WS_CLASS + "+", " "))


@F.pandas_udf(StringType())
def nfkd(texts: pd.Series) -> pd.Series:
    """Unicode compatibility decomposition (NFKD), one Arrow batch at a time."""
    import pyarrow as pa
    import pyarrow.compute as pc

    arr = pa.array(texts, type=pa.string(), from_pandas=True)
    return pc.utf8_normalize(arr, "NFKD").to_pandas()


def fold_diacritics(c: Column | str) -> Column:
    """Remove accents: NFKD, then drop combining marks, then ``ß`` -> ``ss``.

    ``Café`` gives ``Cafe``; text without marks is unchanged, and folding is
    idempotent.  Only the decomposition runs in Python; the mark removal and
    the ``ß`` replacement are JVM expressions.
    """
    decomposed = nfkd(_col(c))
    return F.replace(F.regexp_replace(decomposed, r"\p{M}+", ""), F.lit("ß"), F.lit("ss"))


def _quote(word: str) -> str:
    return "".join(ch if ch.isalnum() or ch == "_" else "\\" + ch for ch in word)


def stop_word_pattern(words: Iterable[str]) -> str | None:
    """A Java regex that matches a whole hyphen-joined word from ``words``.

    A word is a maximal run of letters, digits and ``_``, joined by single
    inner hyphens, so ``a-z`` is one word and the ``a`` in it is kept.  List
    entries that cannot be such a word (``don't``) can never match and are
    left out.  Returns ``None`` for an empty list.
    """
    shape = re.compile(r"^[^\W]+(?:-[^\W]+)*$")
    usable = sorted({w for w in words if w and shape.match(w)}, key=lambda w: (-len(w), w))
    if not usable:
        return None
    alternatives = "|".join(_quote(w) for w in usable)
    return (f"(?<!{WORD_CLASS})(?<!{WORD_CLASS}-)(?:{alternatives})"
            f"(?!{WORD_CLASS})(?!-{WORD_CLASS})")


def remove_stop_words(c: Column | str, words: Sequence[str]) -> Column:
    """Delete every whole word equal to a stop word; keep all other characters.

    Spaces around a deleted word are not collapsed: ``the cat, and. a`` with
    stop words ``the, and, a`` gives `` cat, . ``.
    """
    pattern = stop_word_pattern(words)
    if pattern is None:
        return _col(c)
    return F.regexp_replace(_col(c), pattern, "")


def replace_punctuation(c: Column | str) -> Column:
    """Replace each run of ASCII punctuation (including ``_``) with a space."""
    return F.regexp_replace(_col(c), r"\p{Punct}+", " ")


def strip_brackets(c: Column | str) -> Column:
    """Delete ``{``, ``}``, ``(`` and ``)``."""
    return F.translate(_col(c), "{}()", "")


Step = Callable[[Column], Column]


def default_clean_steps(stop_words: Sequence[str]) -> list[Step]:
    """The bag-of-words cleaning steps, in order."""
    return [
        split_hyphens,
        fill_text,
        lowercase,
        collapse_whitespace,
        fold_diacritics,
        lambda c: remove_stop_words(c, stop_words),
        replace_punctuation,
        strip_brackets,
    ]


def clean_text(c: Column | str, steps: Sequence[Step]) -> Column:
    """Apply the cleaning steps in order, as one composed expression."""
    out = _col(c)
    for step in steps:
        out = step(out)
    return out


def word_tokens(c: Column | str) -> Column:
    """Maximal runs of letters, digits and ``_``, in order, repeats kept."""
    return F.regexp_extract_all(fill_text(c), F.lit(WORD_RUN), 0)


def whitespace_tokens(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters; a blank text gives []."""
    return F.regexp_extract_all(fill_text(c), F.lit(NON_WS_RUN), 0)


@lru_cache(maxsize=16)
def _cleaned_words(stop_words: tuple[str, ...]) -> Callable[[Column], Column]:
    hyphen, joined, word = re.compile("([A-Za-z])-([A-Za-z])"), re.compile(r"\w+(?:-\w+)*"), re.compile(r"[^\W_]+")
    listed = frozenset(stop_words)

    def clean(piece: str) -> list[str]:
        piece = hyphen.sub(r"\1 \2", piece).lower()
        if not piece.isascii():
            marked = unicodedata.normalize("NFKD", piece)
            piece = "".join(c for c in marked if unicodedata.category(c)[0] != "M").replace("ß", "ss")
        return [w for j in joined.findall(piece) if j not in listed for w in word.findall(j)]

    @F.arrow_udf(ArrayType(StringType()))
    def words(texts: pa.Array) -> pa.Array:
        """No cleaning step looks across white space, so each different piece of a batch is cleaned once."""
        import numpy as np
        import pyarrow.compute as pc

        pieces = pc.ascii_split_whitespace(texts.fill_null(""))
        each = pieces.flatten().dictionary_encode()
        found = [clean(raw.decode("utf-8", "replace")) for raw in each.dictionary.cast(pa.binary()).to_pylist()]
        number, sizes = each.indices.to_numpy(zero_copy_only=False), np.array([len(f) for f in found], np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes[number])])
        place = np.repeat((np.cumsum(sizes) - sizes)[number] - ends[:-1], sizes[number]) + np.arange(ends[-1])
        starts = pieces.offsets.to_numpy(zero_copy_only=False)
        return pa.ListArray.from_arrays(pa.array(ends[starts - starts[0]], pa.int32()),
                                        pa.array([w for f in found for w in f], pa.string()).take(pa.array(place)))

    return words


def cleaned_words(c: Column | str, stop_words: Sequence[str]) -> Column:
    """The :func:`word_tokens` of a text after the :func:`default_clean_steps`, found several times faster."""
    return _cleaned_words(tuple(sorted(set(stop_words))))(_col(c))


@F.arrow_udf(ArrayType(StringType()))
def _spelling_tokens(texts: pa.Array) -> pa.Array:
    other = re.compile(r"[^\w\s]+")
    ascii_other = bytes(i for i in range(128) if other.match(chr(i)) and chr(i) != "-")
    spaced = bytes.maketrans(b"-", b" ")

    def tokens(raw: bytes | None) -> list[str]:
        if not raw:
            return []
        if raw.isascii():
            return raw.translate(spaced, ascii_other).decode("ascii").split()
        return other.sub("", raw.decode("utf-8", "replace").replace("-", " ")).split()

    return pa.array([tokens(raw) for raw in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.string()))


def spelling_tokens(c: Column | str) -> Column:
    """Spelling tokens: every ``-`` becomes a space, other characters that are
    not letters, digits, ``_`` or white space are deleted, then split on
    white space.  Case, accents and repeats are kept (``don't`` -> ``dont``).
    """
    return _spelling_tokens(_col(c))


@lru_cache(maxsize=16)
def _listed_count(words: tuple[str, ...]) -> Callable[[Column], Column]:
    listed = frozenset(words)

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(listed.intersection(raw.decode("utf-8", "replace").split())) if raw else 0
                         for raw in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return count


def stop_word_count(c: Column | str, words: Sequence[str]) -> Column:
    """Number of distinct whitespace tokens equal (case-sensitively) to a stop word."""
    return _listed_count(tuple(sorted(set(words))))(_col(c))


@F.arrow_udf(LongType())
def _edit_distance(texts: pa.Array, others: pa.Array) -> pa.Array:
    """Myers' bit-parallel distance, over many texts at once.

    The texts that are compared with the same other text are laid end to end, one bit for
    each character and a free one after each text, in Python integers of any length.  Each
    character of the other text then takes a dozen operations on all of them together.
    """
    import numpy as np

    block = 400_000  # characters, so that the integers stay in the processor's cache

    def distances(some: list[str], other: str) -> list[int]:
        sizes = np.array([len(t) for t in some])
        ends = np.cumsum(sizes + 1) - 1
        codes = np.frombuffer("\0".join([*some, ""]).encode("utf-32-le"), np.uint32)
        is_text = np.ones(len(codes), bool)
        is_text[ends] = False
        begins = np.zeros(len(codes), bool)
        begins[(ends - sizes)[sizes > 0]] = True
        bits = lambda flags: int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
        flags = lambda n: np.unpackbits(np.frombuffer(n.to_bytes(len(codes) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(codes)].astype(np.int64)
        full, first = bits(is_text), bits(begins)
        equal = {c: bits((codes == ord(c)) & is_text) for c in set(other)}
        up, down = full, 0  # where the distance grows or shrinks by one from a text's character to the next
        for c in other:
            same = equal[c]
            diagonal = ((((same & up) + up) ^ up) & full) | same | down
            right_up = ((down | (full ^ (diagonal | up))) << 1) | first
            right_down = ((diagonal & up) << 1) & full
            up, down = right_down | (full ^ ((diagonal | right_up) & full)), right_up & diagonal
        return (len(other) + np.add.reduceat(flags(up) - flags(down), ends - sizes)).tolist()

    out: list[int | None] = [None] * len(texts)
    rows: dict[bytes, list[int]] = {}
    texts, others = texts.cast(pa.binary()).to_pylist(), others.cast(pa.binary()).to_pylist()
    for i, (text, other) in enumerate(zip(texts, others)):
        if text is not None and other is not None:
            rows.setdefault(other, []).append(i)
    for other, places in rows.items():
        some, size = [], 0
        for n, i in enumerate(places, 1):
            some.append(texts[i].decode("utf-8", "replace"))
            size += len(some[-1])
            if size >= block or n == len(places):
                for j, d in zip(places[n - len(some):n], distances(some, other.decode("utf-8", "replace"))):
                    out[j] = d
                some, size = [], 0
    return pa.array(out, pa.int64())


def edit_distance(a: Column | str, b: Column | str) -> Column:
    """Levenshtein distance in Unicode code points, unit costs, case-sensitive.

    Fastest where many rows share the same ``b``.
    """
    return _edit_distance(_col(a), _col(b))


def text_hash(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(_col(c), 256)


def text_digest(c: Column | str) -> list[Column]:
    """Two independent 64-bit hashes of the text (``_h1``, ``_h2``).

    Together they identify a text within a key compactly, so exploded rows
    and joins carry 16 bytes instead of the whole text.
    """
    col = _col(c)
    return [F.xxhash64(col).alias("_h1"), F.xxhash64(F.lit("answerlens"), col).alias("_h2")]


def row_digest(columns: Sequence[Column | str], name: str = "_d") -> list[Column]:
    """A 128-bit digest of several columns in two (``_d1``, ``_d2``); a null counts by its place."""
    parts = [part for c in map(_col, columns) for part in (F.isnull(c), c)]
    return [F.xxhash64(*parts).alias(f"{name}1"), F.xxhash64(F.lit("answerlens"), *parts).alias(f"{name}2")]


def has_letter(c: Column | str) -> Column:
    """True when the text holds at least one Unicode letter."""
    return F.coalesce(_col(c).rlike(r"\p{L}"), F.lit(False))


def digits_only(c: Column | str) -> Column:
    return _col(c).rlike(r"^\p{N}+$")
