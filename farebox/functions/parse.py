"""Strict and lenient parsers for text answers.

A strict parser fails the job with a clear message on bad input instead of
silently producing null.  Each parser returns a :class:`Checked` triple: the
parsed value (null where the input is bad), a boolean ``bad`` flag and an
error message.  :func:`guarded` folds any number of checks into one
``CASE WHEN bad THEN raise_error(...) ... ELSE value END``.  The conditions of
a ``CASE`` are evaluated one after another, so every check fires even where
the value itself is an arithmetic expression that would skip an operand after
a null.  Nothing here depends on the session's ANSI setting: casts are
``try_cast`` and failures are explicit.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


#: A decimal number with an optional exponent; no type suffix, hexadecimal digits or infinity.
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_NOT_A_NUMBER = r"^\s*[+-]?[nN][aA][nN]\s*$"


def _text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shown(c: Column) -> Column:
    """Printable form of a text value for error messages."""
    return F.coalesce(F.concat(F.lit("'"), c, F.lit("'")), F.lit("NULL"))


@dataclass(frozen=True)
class Checked:
    """A parsed value with the condition under which its input fails the job."""

    value: Column
    bad: Column
    message: Column

    def column(self) -> Column:
        """The value, failing the job on bad input."""
        return guarded(self.value, self)


def guarded(value: Column, *checks: Checked) -> Column:
    """``value``, failing the job where any of ``checks`` is bad."""
    expr = None
    for check in checks:
        fail = F.raise_error(check.message)
        expr = F.when(check.bad, fail) if expr is None else expr.when(check.bad, fail)
    return value if expr is None else expr.otherwise(value)


def require(value: Column, ok: Column, message: Column | str) -> Column:
    """``value`` where ``ok`` is true; fail the job where it is false or null."""
    msg = F.lit(message) if isinstance(message, str) else message
    return guarded(value, Checked(value, ~F.coalesce(ok, F.lit(False)), msg))


def integer_text(text: Column | str, what: str, data_type: str = "int") -> Checked:
    """Integer read from text; null stays null, any other non-integer text fails."""
    t = _text(text)
    v = t.try_cast(data_type)
    return Checked(
        v,
        t.isNotNull() & v.isNull(),
        F.concat(F.lit(f"{what}: not an integer: "), shown(t)),
    )


def whole_number(text: Column | str, what: str) -> Checked:
    """Integer (bigint) read through a decimal number that must be whole.

    ``1985.0`` gives 1985; ``1985.5`` or text that is no number fails.
    """
    t = _text(text)
    d = F.when(t.rlike(_NUMBER), t.try_cast("double"))
    whole = d.isNotNull() & (F.abs(d) < F.lit(9.0e18)) & (d == F.floor(d))
    return Checked(
        F.when(whole, d.cast("bigint")),
        t.isNotNull() & ~F.coalesce(whole, F.lit(False)),
        F.concat(F.lit(f"{what}: not a whole number: "), shown(t)),
    )


def decimal_number(text: Column | str, what: str) -> Checked:
    """Double read from text; null text and not-a-number give null.

    Zero is kept.  Text that is no number fails the job.
    """
    t = _text(text)
    d = F.when(t.rlike(_NUMBER), t.try_cast("double"))
    return Checked(
        d,
        t.isNotNull() & d.isNull() & ~t.rlike(_NOT_A_NUMBER),
        F.concat(F.lit(f"{what}: not a number: "), shown(t)),
    )


def route_before_suffix(name: Column | str, suffix_length: int = 3) -> Checked:
    """Route number from a pattern name: drop the last characters, read an integer.

    ``510101`` gives 510.  Fails when nothing, or no integer, is left.
    """
    t = _text(name)
    head = F.left(t, F.length(t) - F.lit(suffix_length))
    v = head.try_cast("bigint")
    return Checked(
        v,
        v.isNull(),
        F.concat(
            F.lit(f"route name without its last {suffix_length} characters is no integer: "),
            shown(t),
        ),
    )


def route_after_prefix(code: Column | str, start: int = 2, length: int = 3) -> Checked:
    """Route number from fixed character positions (1-based) of a surveyed code.

    ``1007N`` gives 7.  Fails on a null code or when the slice is no integer.
    """
    t = _text(code)
    v = F.substring(t, start, length).try_cast("bigint")
    return Checked(
        v,
        v.isNull(),
        F.concat(
            F.lit(f"route code characters {start}-{start + length - 1} are no integer: "),
            shown(t),
        ),
    )


def route_from_token(
    code: Column | str,
    aliases: Sequence[tuple[str, str]],
    separator: str = "_",
    position: int = 3,
) -> Checked:
    """Route number from one token of a separated code, after text replacements.

    Each ``(text, number)`` alias is replaced anywhere in the code, case
    sensitive, before splitting.  Fails on a null code, too few tokens or a
    token that is no integer.
    """
    t = _text(code)
    replaced = t
    for old, new in aliases:
        replaced = F.replace(replaced, F.lit(old), F.lit(new))
    token = F.split_part(replaced, F.lit(separator), F.lit(position))
    v = token.try_cast("bigint")
    return Checked(
        v,
        v.isNull(),
        F.concat(F.lit(f"route token {position} of the code is no integer: "), shown(t)),
    )


def _digits(pattern: str) -> str:
    """The texts that a date pattern stands for: as many digits as letters, one or two for a single letter."""
    letters = re.sub(r"([a-zA-Z])\1*", lambda run: f"[0-9]{{{len(run[0])}}}" if len(run[0]) > 1 else "[0-9]{1,2}", pattern)
    return f"^{letters}$"


def first_timestamp(
    text: Column | str,
    formats: Sequence[str],
    strict: bool,
    what: str,
) -> Checked:
    """Timestamp from the first of ``formats`` that reads the text.

    Impossible calendar dates never read.  Null text gives null.  When
    ``strict``, any other text that no format reads fails the job; otherwise
    it gives null.
    """
    t = _text(text)
    parsed = F.coalesce(*[F.when(t.rlike(_digits(f)), F.try_to_timestamp(t, F.lit(f))) for f in formats])
    bad = (t.isNotNull() & parsed.isNull()) if strict else F.lit(False)
    return Checked(parsed, bad, F.concat(F.lit(f"{what}: not a date: "), shown(t)))
