"""Text cleaning expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Unicode composition (NFC) has no SQL function; it is done on the JVM with the ICU normalizer that
Spark ships for collations, called through `reflect`. A string made only of Latin-1 characters is
already composed (Latin-1 holds no combining marks and no characters that NFC replaces), so the
normalizer runs only for the rare values with characters beyond U+00FF, such as decomposed
letters.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from brokerlake.schemas import BUY_TYPE, SELL_TYPE

# White space characters, as Unicode defines them: ASCII controls and spaces, no-break space, the
# typographic spaces U+2000 to U+200A, line and paragraph separators, and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_space(c: Column) -> Column:
    """Remove surrounding white space of any kind (a built-in trim, no regular expression)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def clean_text(c: Column) -> Column:
    """Trim a text field; '' and '-' mean no value."""
    t = trim_space(c)
    return F.when(~t.isin("", "-"), t)


def nfc(c: Column) -> Column:
    """Compose a string to Unicode NFC; Latin-1 strings are already composed."""
    safe = F.coalesce(c, F.lit(""))
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), safe, F.lit(False))
    return F.when(c.rlike(r"[^\x00-\xFF]"), composed).otherwise(c)


def type_key(c: Column) -> Column:
    """Comparable form of a transaction type: trimmed, upper-cased, composed."""
    return nfc(F.upper(trim_space(c)))


# Each type as one composed string and as letters with combining marks: built-in comparisons on
# both take the place of composing every row's text, so filters and projections can be merged.
_BUY = [unicodedata.normalize(form, BUY_TYPE.upper()) for form in ("NFC", "NFD")]
_SELL = [unicodedata.normalize(form, SELL_TYPE.upper()) for form in ("NFC", "NFD")]


def trade_side(transaction_type: Column) -> Column:
    """'buy', 'sell' or NULL, comparing types without regard to case, spaces or composition."""
    kind = F.upper(trim_space(transaction_type))
    return F.when(kind.isin(_BUY), "buy").when(kind.isin(_SELL), "sell")


def is_trade(transaction_type: Column) -> Column:
    """True for buys and sells, false otherwise (NULL types included)."""
    return F.coalesce(F.upper(trim_space(transaction_type)).isin(_BUY + _SELL), F.lit(False))
