"""Text cleaning and lenient parsing as JVM-side column expressions.

Every function here returns a :class:`~pyspark.sql.Column` built only from
built-in Spark functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: what "trim white space"
# removes from both ends of a CSV field (tab, no-break space, ideographic
# space and the rest, not only the ASCII space that ``F.trim`` handles).
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Values that mean "missing" in the raw CSV extracts, after trimming.
MISSING_TOKENS = ("", "NA")

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.  Anything else ("1,5", "n/a", "5f",
# "Inf", "0x1A") is not a number.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

INT_MIN = -2147483648
INT_MAX = 2147483647

# Letters folded to more than one ASCII letter, and quote marks folded to the
# ASCII apostrophe.
MULTI_LETTER_FOLDS = {"ß": "ss", "æ": "ae", "œ": "oe"}
QUOTE_FOLDS = {"’": "'", "‘": "'"}

# Latin letters with a stroke have no canonical decomposition; they fold to
# the letter under the stroke.
STROKE_FOLDS = {"ø": "o", "đ": "d", "ł": "l", "ħ": "h", "ŧ": "t", "ı": "i"}


def _accent_folds() -> dict[str, str]:
    """Lower-case accented Latin letters (U+00C0 to U+024F, U+1E00 to U+1EFF) to their base letter.

    The table is derived from the Unicode canonical decomposition: a letter
    whose decomposition is one ASCII letter followed by combining marks folds
    to that letter.
    """
    table = {}
    for code_point in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        char = chr(code_point)
        if char != char.lower():
            continue
        base = unicodedata.normalize("NFD", char)
        if len(base) > 1 and base[0].isascii() and base[0].isalpha():
            if all(unicodedata.combining(mark) for mark in base[1:]):
                table[char] = base[0]
    table.update(STROKE_FOLDS)
    return table


ACCENT_FOLDS = _accent_folds()
_FOLD_FROM = "".join(ACCENT_FOLDS) + "".join(QUOTE_FOLDS)
_FOLD_TO = "".join(ACCENT_FOLDS.values()) + "".join(QUOTE_FOLDS.values())


def ascii_fold(col: Column) -> Column:
    """Lower-case and fold to ASCII with one fixed transliteration table.

    Accented Latin letters become their base letter, ``ß``/``æ``/``œ`` become
    ``ss``/``ae``/``oe``, curly quotes become ``'`` and every other non-ASCII
    character is deleted.  White space is kept.  Folding is idempotent and the
    result holds only ASCII characters.
    """
    out = F.translate(F.lower(col), _FOLD_FROM, _FOLD_TO)
    for src, dst in MULTI_LETTER_FOLDS.items():
        out = F.replace(out, F.lit(src), F.lit(dst))
    return F.regexp_replace(out, r"[^\x00-\x7F]", "")


def fold_python(text: str | None) -> str | None:
    """The same fold as :func:`ascii_fold`, for driver-side constants and tests."""
    if text is None:
        return None
    out = text.lower().translate(str.maketrans(_FOLD_FROM, _FOLD_TO))
    for src, dst in MULTI_LETTER_FOLDS.items():
        out = out.replace(src, dst)
    return re.sub(r"[^\x00-\x7F]", "", out)


def trim_whitespace(col: Column) -> Column:
    """Trim Unicode white space (tabs, no-break spaces, ...) from both ends."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def missing_to_null(col: Column) -> Column:
    """Turn the missing-value tokens (empty text, ``NA``) into NULL."""
    return F.when(~col.isin(*MISSING_TOKENS), col)


def clean_field(col: Column) -> Column:
    """A raw CSV field as clean text: trimmed, with missing tokens as NULL."""
    return missing_to_null(trim_whitespace(col))


def is_plain_number(col: Column) -> Column:
    """True when the text is a plain decimal number (see :data:`PLAIN_NUMBER`)."""
    return col.rlike(PLAIN_NUMBER)


# Characters a plain decimal number is made of.
NUMBER_CHARS = "0123456789.eE+-"


def lenient_double(col: Column) -> Column:
    """Text to DOUBLE; anything that is not a plain decimal number gives NULL.

    Spark's own cast accepts more (``5f``, ``Infinity``, ``NaN``, hexadecimal
    floats) and raises under ANSI mode.  Every one of those extras contains a
    character outside :data:`NUMBER_CHARS`, and over those characters the
    cast accepts exactly the plain-number grammar, so a character-set guard
    (one ``translate``, cheaper than a regular expression) followed by
    ``try_cast`` gives the same result as :data:`PLAIN_NUMBER`.  The input is
    referenced in the guard and the cast only, which code generation shares.
    """
    return F.when(F.translate(col, NUMBER_CHARS, "") == "", col.try_cast("double"))


def lenient_int(col: Column) -> Column:
    """Text to INT through DOUBLE: ``"2002.7"`` gives 2002, ``"008"`` gives 8.

    The value is truncated toward zero; NULL when it is not a plain number or
    falls outside the INT range after truncation (``try_cast`` of the double).
    """
    return lenient_double(col).try_cast("int")


def trimmed_double(col: Column) -> Column:
    """``lenient_double(trim_whitespace(col))`` for a raw field, several times faster.

    Trimming costs more than all the rest, and a field made of number characters alone has
    nothing to trim.
    """
    plain = F.translate(col, NUMBER_CHARS, "") == ""
    return F.when(plain, col.try_cast("double")).otherwise(lenient_double(trim_whitespace(col)))


_CAMEL_LOWER_UPPER = re.compile(r"([a-z0-9])([A-Z])")
_CAMEL_RUN_END = re.compile(r"([A-Z]+)([A-Z][a-z])")
_SEPARATORS = re.compile(r"[_ .]+")


def clean_name(raw: str) -> str:
    """One header in snake_case: ``TotalNoOfValidLines`` -> ``total_no_of_valid_lines``.

    Splits at underscores, spaces and dots, between a lower-case letter or
    digit and a following upper-case letter, and before the last upper-case
    letter of an upper-case run that is followed by a lower-case letter.
    """
    spaced = _CAMEL_RUN_END.sub(r"\1_\2", _CAMEL_LOWER_UPPER.sub(r"\1_\2", raw))
    parts = [part.lower() for part in _SEPARATORS.split(spaced) if part]
    return "_".join(parts)


def clean_names(raw_names: list[str]) -> list[str]:
    """Clean a whole header; a name already taken gets the first free of ``_2``, ``_3``..."""
    out: list[str] = []
    for raw in raw_names:
        base = name = clean_name(raw)
        number = 1
        while name in out:
            number += 1
            name = f"{base}_{number}"
        out.append(name)
    return out
