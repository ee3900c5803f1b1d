"""Words and shingles of a text, as Spark expressions and as helpers inside Python tasks.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Both forms split alike.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import or_

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"[ \t-\r]+"

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Words are hashed in pieces of eight bytes, longer ones than this many bytes one by one.
_LONG = 32
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL.

    Most texts have no other white space than spaces and line feeds. They are split at single
    spaces, which takes far less time than a pattern.
    """
    text = F.coalesce(text, F.lit(""))
    other = reduce(or_, (F.contains(text, F.lit(space)) for space in "\t\v\f\r"))
    plain = F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")
    return F.array_remove(F.when(other, F.split(text, WHITESPACE)).otherwise(plain), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes, so that Python tasks receive it undecoded."""
    return F.encode(F.coalesce(text, F.lit("")), "UTF-8")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def lower_words(data: bytes) -> list[bytes]:
    """The words of UTF-8 ``data`` with A-Z in lower case."""
    return data.translate(_LOWER).split()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; a bijection."""
    values = (values ^ (values >> _SHIFT)) * _FACTOR
    return values ^ (values >> _SHIFT)


def word_hashes(data: bytes) -> np.ndarray:
    """Hashes of the words of :func:`lower_words` in order, all computed together."""
    data = b" " + data.translate(_LOWER) + b" " * 8
    blank = _BLANK[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    # The eight bytes from every place on, as one number.
    pieces = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashed = mix(mix(lengths.astype(np.uint64)) + (pieces[starts] & _FIRST_BYTES[np.minimum(lengths, 8)]))
    longest = int(lengths.max(initial=0))
    for done in range(8, min(longest, _LONG), 8):
        more = np.flatnonzero(lengths > done)
        piece = pieces[starts[more] + done] & _FIRST_BYTES[np.minimum(lengths[more] - done, 8)]
        hashed[more] = mix(hashed[more] + piece)
    for k in np.flatnonzero(lengths > _LONG) if longest > _LONG else []:
        hashed[k] = xxhash.xxh3_64_intdigest(data[starts[k] : starts[k] + lengths[k]])
    return hashed


def shingle_hashes(data: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles.

    A text with fewer words than ``width`` has its whole word sequence as the only
    shingle; a text without words has none.
    """
    hashed = word_hashes(data)
    if not len(hashed):
        return hashed
    span = min(width, len(hashed))
    windows = len(hashed) - span + 1
    result = np.full(windows, span, np.uint64)
    for k in range(span):
        result = mix(result + hashed[k : k + windows])
    result.sort()
    return result[np.concatenate([[True], result[1:] != result[:-1]])]
