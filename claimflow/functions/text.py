"""Column expressions that clean and parse claim text.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() treats as white space: the Unicode
# White_Space set plus the ASCII information separators 0x1C-0x1F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Standard drug codes (NDCs) are 11 characters once cleaned.
NDC_WIDTH = 11


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (the full Unicode set)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: str | Column) -> Column:
    """NULL when the value is NULL, empty or only white space; else unchanged."""
    c = _col(c)
    return F.when(F.length(strip_ws(c)) > 0, c)


def std_text(c: str | Column) -> Column:
    """Trimmed text, with empty text turned into NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def std_diagnosis(c: str | Column) -> Column:
    """Trimmed, upper-cased diagnosis code with every '.' removed; empty is NULL."""
    return F.nullif(F.upper(F.replace(strip_ws(c), F.lit("."), F.lit(""))), F.lit(""))


def std_name(c: str | Column) -> Column:
    """Trimmed, lower-cased name or email; empty is NULL."""
    return F.nullif(F.lower(strip_ws(c)), F.lit(""))


def clean_ndc(c: str | Column) -> Column:
    """The standard drug-code cleaning.

    Strip outer white space, delete every '-', then left-pad with '0' to 11
    characters when shorter. Longer values are never truncated, no digit check
    is made and NULL stays NULL. Cleaning twice equals cleaning once, unless
    deleting a dash uncovers white space at an end of a code of 11 or more
    characters.
    """
    s = F.replace(strip_ws(c), F.lit("-"), F.lit(""))
    return F.when(F.length(s) >= NDC_WIDTH, s).otherwise(F.lpad(s, NDC_WIDTH, "0"))


def is_ndc11(c: str | Column) -> Column:
    """True when the value is exactly 11 ASCII digits (NULL gives false)."""
    return F.coalesce(_col(c).rlike(r"\A[0-9]{11}\z"), F.lit(False))


def proper_ndc(c: str | Column) -> Column:
    """Read a drug code by its dash groups.

    4-4-2, 5-3-2 and 5-4-1 groups get a '0' in front of the short group, 5-4-2
    groups are joined as they are, plain digits up to 11 long are left-padded
    with '0'. Anything else is NULL.
    """
    t = strip_ws(c)

    def grp(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    p442 = r"\A([0-9]{4})-([0-9]{4})-([0-9]{2})\z"
    p532 = r"\A([0-9]{5})-([0-9]{3})-([0-9]{2})\z"
    p541 = r"\A([0-9]{5})-([0-9]{4})-([0-9])\z"
    p542 = r"\A([0-9]{5})-([0-9]{4})-([0-9]{2})\z"
    return (
        F.when(t.rlike(p442), F.concat(F.lit("0"), grp(p442, 1), grp(p442, 2), grp(p442, 3)))
        .when(t.rlike(p532), F.concat(grp(p532, 1), F.lit("0"), grp(p532, 2), grp(p532, 3)))
        .when(t.rlike(p541), F.concat(grp(p541, 1), grp(p541, 2), F.lit("0"), grp(p541, 3)))
        .when(t.rlike(p542), F.concat(grp(p542, 1), grp(p542, 2), grp(p542, 3)))
        .when(t.rlike(r"\A[0-9]{1,11}\z"), F.lpad(t, NDC_WIDTH, "0"))
    )


def parse_claim_date(c: str | Column) -> Column:
    """Parse a claim date, or NULL.

    Accepted after trimming: M/D/YY (month and day of one or two digits, the
    year read as 20YY) and YYYY-MM-DD. The date must be a real calendar day, so
    '2/30/15', '13/1/16' and '31/12/2015' give NULL.
    """
    t = strip_ws(c)
    return F.when(t.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"), F.try_to_date(t, "M/d/yy")).when(
        t.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd")
    )


def parse_amount(c: str | Column) -> Column:
    """Parse a dollar amount into decimal(12,2), or NULL.

    Trimmed and without one leading '$', the text must be an optional '-',
    digits, and optionally '.' with one or two digits.
    """
    t = F.regexp_replace(strip_ws(c), r"\A\$", "")
    return F.when(t.rlike(r"\A-?[0-9]+(\.[0-9]{1,2})?\z"), t.try_cast("decimal(12,2)"))


def parse_quantity(c: str | Column) -> Column:
    """Parse a dispensed quantity (optional '-', digits, optional fraction) as decimal(12,3)."""
    t = strip_ws(c)
    return F.when(t.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), t.try_cast("decimal(12,3)"))


def parse_days_supply(c: str | Column) -> Column:
    """Parse days of supply (digits only) as int, or NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("int"))
