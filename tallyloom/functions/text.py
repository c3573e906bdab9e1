"""Expressions for tokenising text and formatting output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName

CHUNK_SIZE = 100


def split_lines(text: ColumnOrName) -> Column:
    """The lines of a document, cut at line feeds and carriage returns."""
    return F.split(text, r"[\n\r]")


def split_words(line: ColumnOrName) -> Column:
    """Split a line on single spaces into raw words, preserving case, punctuation and empty strings."""
    return F.split(line, " ")


def tokenise(line: ColumnOrName) -> Column:
    """Lowercase the line and extract each maximal run of a-z as a token."""
    return F.regexp_extract_all(F.lower(line), F.lit("[a-z]+"), 0)


def chunk_tokens(tokens: ColumnOrName, size: Column | int = CHUNK_SIZE) -> Column:
    """Split tokens into consecutive chunks of ``size``. The last may be shorter, and empty input gives no chunks.

    Pass a precomputed token column, because an expression would be re-evaluated for every chunk.
    """
    starts = F.sequence(F.lit(1), F.size(tokens), F.lit(size))
    chunks = F.transform(starts, lambda start: F.slice(tokens, start, size))
    return F.when(F.size(tokens) > 0, chunks).otherwise(F.array())


def pair_with_next_token(tokens: ColumnOrName) -> Column:
    """Pair each token (``w1``) with the next one (``w2``), which is null for the last token."""
    next_tokens = F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(0)))
    return F.arrays_zip(tokens, next_tokens).cast(
        "array<struct<w1: string, w2: string>>"
    )


def to_bigrams(tokens: ColumnOrName) -> Column:
    """Return the n - 1 bigrams ``(w1, w2)`` of an array of n tokens."""
    return F.slice(
        pair_with_next_token(tokens), 1, F.greatest(F.size(tokens) - 1, F.lit(0))
    )


def quoted(word: ColumnOrName) -> Column:
    """Wrap a word in single quotes, escaping any single quotes and backslashes with a backslash."""
    quote, backslash = F.lit("'"), F.lit("\\")
    for special_char in (backslash, quote):
        word = F.replace(word, special_char, F.concat(backslash, special_char))
    return F.concat(quote, word, quote)


def format_tuple(*fields: ColumnOrName) -> Column:
    """Format fields as a tuple string, such as ``('word', 3)``."""
    return F.concat(F.lit("("), F.concat_ws(", ", *fields), F.lit(")"))


def format_score(name: ColumnOrName, score: ColumnOrName) -> Column:
    """Format a report line as ``name: score``, with the score to three decimal places."""
    return F.format_string("%s: %.3f", name, score)
