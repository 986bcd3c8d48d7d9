"""Text clean-up expressions shared by every cleaning step.

All helpers return JVM-side ``Column`` expressions, so they fuse into the
scan's whole-stage code generation and never leave the executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Labels that replace a missing value during cleaning (Portuguese, as the
# statements themselves are written).
CATEGORY_FALLBACK = "Não categorizado"
MERCHANT_FALLBACK = "Não informado"
HOLDER_FALLBACK = "Desconhecido"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    ``F.trim`` only removes ASCII spaces, so tabs and no-break spaces would
    survive it; ``btrim`` with the explicit character set removes them
    without a regular expression.
    """
    return F.btrim(col_of(c), F.lit(UNICODE_WHITESPACE))
