"""Column expressions used across the jobs.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and can be pushed into scans where Spark allows.
"""

from __future__ import annotations

import datetime as dt
import sys
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salary band labels, in Portuguese as the HR reports print them:
# below 5000, below 10000, and everything else (a NULL salary included).
BAND_LABELS = ("Júnior", "Pleno", "Sênior")
BAND_BOUNDS = (5000.0, 10000.0)


def salary_band(
    salary: Column,
    bounds: Sequence[float] = BAND_BOUNDS,
    labels: Sequence[str] = BAND_LABELS,
    null_label: str | None = None,
) -> Column:
    """First band whose upper bound exceeds the value, else the last label.

    ``labels`` has one more entry than ``bounds``.  A NULL value fails every
    test and gets the last label, unless ``null_label`` names its own.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels must have one more entry than bounds")
    expr = None
    if null_label is not None:
        expr = F.when(salary.isNull(), F.lit(null_label))
    for bound, label in zip(bounds, labels):
        cond = salary < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def job_key(job_code: Column) -> Column:
    """Numeric job id named by a text job code, or NULL.

    The code matches when, trimmed of spaces, it is a whole number: ' 7' and
    '07' both name job 7, while legacy codes that are not numbers name none.
    ``try_cast`` keeps out-of-range digit strings from raising.
    """
    trimmed = F.trim(job_code)
    return F.when(trimmed.rlike("^[0-9]+$"), trimmed.try_cast("bigint"))


def trim_whitespace(text: Column) -> Column:
    """Text without surrounding white space (tabs, line breaks and no-break spaces included)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def normalised_status(status: Column) -> Column:
    """Order status compared without case or surrounding white space."""
    return F.lower(trim_whitespace(status))


def normalised_email(email: Column) -> Column:
    """E-mail address compared without case or surrounding spaces."""
    return F.lower(F.trim(email))


def _accent_table() -> tuple[str, str]:
    """Accented letters of all alphabets, and their base letters in the same order.

    Derived by rule: a letter qualifies when its canonical decomposition is one
    letter followed only by combining marks.
    """
    source, target = [], []
    for ch in map(chr, range(0x80, sys.maxunicode + 1)):
        base, *marks = unicodedata.normalize("NFD", ch)
        if marks and base.isalpha() and all(unicodedata.category(m).startswith("M") for m in marks):
            source.append(ch)
            target.append(base)
    return "".join(source), "".join(target)


_ACCENTED, _BASE = _accent_table()


def strip_accents(text: Column) -> Column:
    """Text with accents removed: precomposed letters map to their base
    letter and stray combining marks are dropped."""
    return F.regexp_replace(F.translate(text, _ACCENTED, _BASE), r"\p{M}+", "")


def city_key(city: Column) -> Column:
    """City name compared without case, accents or surrounding white space."""
    return strip_accents(F.lower(trim_whitespace(city)))


def hired_after_year(hire_date: Column, year: int) -> Column:
    """Hired in a later year than ``year``.  Written as a range so that the
    predicate reaches the Parquet scan, unlike ``year(hire_date) > year``."""
    return hire_date >= F.lit(dt.date(year + 1, 1, 1))


def hired_in_decade(hire_date: Column, first_year: int) -> Column:
    """Hired in the ten years starting with ``first_year``, as a half-open range."""
    return (hire_date >= F.lit(dt.date(first_year, 1, 1))) & (hire_date < F.lit(dt.date(first_year + 10, 1, 1)))


def full_name(first: Column, last: Column) -> Column:
    """First name and surname joined by one space; a NULL part is skipped."""
    return F.concat_ws(" ", first, last)


def days_between(later: Column, earlier: Column) -> Column:
    """Fractional days from ``earlier`` to ``later`` (negative when earlier is later).

    Zone-less timestamps are subtracted as they are: a clock change in the
    session's time zone makes no day longer or shorter.
    """
    return seconds_between(later, earlier).cast("double") / F.lit(86_400.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` with six decimals, whatever the session's time zone."""
    return (later - earlier).cast("interval second").cast("decimal(20,6)")
