"""Word extraction from free text.

Tokens are maximal runs of characters other than space, tab, line feed,
carriage return and form feed (vertical tab and no-break space are not
separators). A token's word is the token with every character outside ASCII
letters, digits and underscore removed; it may be ''. Case is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_SEPARATORS = r"[ \t\n\r\f]+"
NON_WORD_CHARACTER = r"[^A-Za-z0-9_]"


def token_array(text: Column) -> Column:
    """Tokens of a text in order (empty pieces at either end dropped)."""
    return F.filter(F.split(text, TOKEN_SEPARATORS), lambda t: t != "")


def word_of_token(token: Column) -> Column:
    """The word of one token."""
    return F.regexp_replace(token, NON_WORD_CHARACTER, "")


def word_array(text: Column) -> Column:
    """Words of a text in order, '' words included."""
    return F.transform(token_array(text), word_of_token)


def nonempty_word_array(text: Column) -> Column:
    """Words of a text in order, '' words removed."""
    return F.filter(word_array(text), lambda w: w != "")
