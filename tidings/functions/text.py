"""Tokenizers and text cleaning as column expressions (JVM-side but for HTML entities)."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters the sentiment tokenizer splits off words, one token each.
PUNCTUATION = ".,;:!?()[]{}`'\"@#$^&*+-|=~_"

_PUNCT_CLASS = "".join("\\" + c if c in "[]^-\\" else c for c in PUNCTUATION)


def whitespace_tokens(text: Column | str, lower: bool = True) -> Column:
    """Split on runs of white space and drop empty tokens; lower-case first by default."""
    c = F.col(text) if isinstance(text, str) else text
    if lower:
        c = F.lower(c)
    return F.filter(F.split(c, r"\s+"), lambda t: t != F.lit(""))


def word_punct_tokens(text: Column | str) -> Column:
    """Runs of letters, digits and underscore, or runs of other non-space characters."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit(r"([\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_\s]+)"), 1)


def ascii_letters_only(token: Column) -> Column:
    return token.rlike(r"^[A-Za-z]+$")


def collapse_spaces(text: Column) -> Column:
    """Collapse white-space runs to one space and trim the ends."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def strip_space(text: Column) -> Column:
    """Remove white space of every kind from both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def replace_non_ascii(text: Column, repl: str = "?") -> Column:
    """Replace every non-ASCII character (code point) with ``repl``."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", repl)


def sentiment_tokens(text: Column, faces: list[str]) -> Column:
    """Lower-cased tokens for lexicon sentiment.

    ``n't`` is split off as its own token, every punctuation character of
    :data:`PUNCTUATION` is a token of its own, a word is a maximal run of other
    non-space characters, and a listed face standing between white space
    stays whole.
    """
    face_alt = "|".join(_regex_escape(f.lower()) for f in sorted(faces, key=len, reverse=True))
    pattern = (
        rf"((?<!\S)(?:{face_alt})(?!\S)|n't|[{_PUNCT_CLASS}]"
        rf"|[^\s{_PUNCT_CLASS}]+?(?=n't|[\s{_PUNCT_CLASS}]|$))"
    )
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 1)


def _regex_escape(s: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in s)


def regexp_tokens(text: Column | str, pattern: str, gaps: bool = False) -> Column:
    """Tokens matching ``pattern``, or, with ``gaps``, the non-empty pieces between matches."""
    c = F.col(text) if isinstance(text, str) else text
    if gaps:
        return F.filter(F.split(c, pattern), lambda t: t != F.lit(""))
    return F.regexp_extract_all(c, F.lit(f"({pattern})"), 1)


# Treebank tokens that may begin inside a run of other characters.
_TREEBANK_MARKS = "|".join([
    "``|''",                                              # quotes
    r"\.{3}|--",                                          # ellipses and dashes
    r"[?!;@#$%&\[\](){}<>]|[,:](?!\d)",                   # not as in 3,000 or 10:30
    r"\.(?=(?:''|[\s)\]}>])*+$)",                         # the period that ends the text
    r"(?i:n't|'(?:s|d|m|ll|re|ve))(?![\p{L}\p{Nd}])",     # clitics
    r"'(?=\s|$|[?!;@#$%&\[\](){}<>]|[,:](?!\d))",         # as in "the dogs' owner"
    r"(?i:(?<=\bcan)not|(?<=\b(?:gon|wan))na|(?<=\bgot)ta|(?<=\b(?:gim|lem))me)\b",
])


def treebank_tokens(text: Column | str) -> Column:
    """Treebank-style tokens: punctuation split off, a text-final period split off,
    double quotes as ``` `` ``` and ``''``, and clitics (``n't``, ``'s``, ``'re``,
    ``'ve``, ``'ll``, ``'d``, ``'m``) and the halves of ``cannot``, ``gonna`` and the
    like as tokens of their own.  Numbers keep their inner commas and colons,
    abbreviations their periods."""
    c = F.col(text) if isinstance(text, str) else text
    opened = F.regexp_replace(c, r'(?<![^\s(\[{<])"', "``")
    quoted = F.regexp_replace(opened, '"', "''")
    word = rf"(?:(?!{_TREEBANK_MARKS})\S)++"
    return F.regexp_extract_all(quoted, F.lit(f"(?U)({_TREEBANK_MARKS}|{word})"), 1)


@F.pandas_udf(StringType())
def decode_entities(texts: pd.Series) -> pd.Series:
    """Replace HTML entities by their characters."""
    return texts.map(html.unescape, na_action="ignore")


# Social-text token classes, tried in this order.
_SOCIAL = "|".join([
    r"https?://\S+",                       # links
    # Faces: up to four characters between white space that start or end with eyes.
    r"(?<!\S)[:;=][^\s\p{L}\p{Nd}]{0,2}[^\s\p{Nd}](?!\S)",
    r"(?<!\S)[^\s\p{L}\p{Nd}]{1,3}[:;=](?!\S)",
    r"<3",                                  # heart
    r"\d+(?:\.\d+)+",                       # numbers like 3.88
    r"@\w+",                              # mentions
    r"#\w+",                              # hashtags
    r"[\p{L}\p{Nd}_]+(?:['\-][\p{L}\p{Nd}_]+)*",  # words, with inner ' and -
    r"\.{2,}",                              # ellipses
    r"[^\s\p{L}\p{Nd}_]",                  # any other single symbol
])


def social_tokens(text: Column | str, strip_handles: bool = False,
                  reduce_len: bool = False) -> Column:
    """Tokens of social text: links, faces, mentions and hashtags stay whole.

    HTML entities are decoded first, in Python workers that can import this package.
    ``reduce_len`` cuts runs of one character to three; ``strip_handles``
    drops mentions.
    """
    c = F.col(text) if isinstance(text, str) else text
    c = decode_entities(c)
    if reduce_len:
        c = F.regexp_replace(c, r"(.)\1{3,}", "$1$1$1")
    toks = F.regexp_extract_all(c, F.lit(f"(?U)({_SOCIAL})"), 1)
    if strip_handles:
        toks = F.filter(toks, lambda t: ~t.startswith("@"))
    return toks


# Words, amounts of dollars, or whatever else stands between white space.
WORD_OR_AMOUNT = r"(?U)[\p{L}\p{Nd}_]+|\$[\d.]+|\S+"

TOKENIZERS = {
    "regexp": lambda c: regexp_tokens(c, WORD_OR_AMOUNT),
    "whitespace": lambda c: whitespace_tokens(c, lower=False),
    "word_punct": word_punct_tokens,
    "treebank": treebank_tokens,
    "social": social_tokens,
}
