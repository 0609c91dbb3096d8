"""Line splitting and the two tokenizers, as JVM-side column expressions.

Word tokens are maximal runs of ASCII letters, ASCII digits and underscore; every other
character separates, so accented letters and CJK text split words apart. Whitespace tokens
are the non-empty pieces between runs of space, tab, LF, CR and form feed; vertical tab,
no-break space and punctuation stay inside tokens. Both keep case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at LF, CRLF or a lone CR.
LINE_BREAK = r"\r\n|\r|\n"
# A word token: a maximal run of ASCII letters, digits and underscore.
WORD_TOKEN = r"[A-Za-z0-9_]+"
# A whitespace token: a maximal run of characters other than space, tab, LF, CR, form feed.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"

TOKEN_PATTERNS = {"words": WORD_TOKEN, "whitespace": WHITESPACE_TOKEN}


def first_line(text: Column) -> Column:
    """Text before the first LF; a CR before it stays, a lone CR does not cut."""
    return F.substring_index(text, "\n", 1)


def line_parts(body: Column) -> Column:
    """All pieces of ``body`` between line breaks, a trailing empty piece included."""
    return F.split(body, LINE_BREAK, -1)


def tokens(text: Column, kind: str = "words") -> Column:
    """Array of the tokens of ``text`` in order (``kind`` is ``words`` or ``whitespace``)."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERNS[kind]), 0)
