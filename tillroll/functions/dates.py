"""Dates and batch-day labels as column expressions.

Batch days appear in folder names as ``ddMMyyyy`` labels; inside zones they
are ISO dates so that they sort and prune as dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_FORMAT = "ddMMyyyy"
ISO_MS = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
# Sale dates rendered in one ISO form, in UTC.
ISO_UTC_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSS'+00:00'"


def label_of(path: Column) -> Column:
    """The eight digits after ``SalesDump_`` in a landing path ('' when absent)."""
    return F.regexp_extract(path, r"SalesDump_([0-9]{8})", 1)


def label_to_day(label: Column) -> Column:
    """A ``ddMMyyyy`` label to its date; impossible labels give NULL."""
    return F.to_date(F.try_to_timestamp(label, F.lit(LABEL_FORMAT)))


def day_to_label(day: Column) -> Column:
    return F.date_format(day, LABEL_FORMAT)


def batch_day_of(path: Column) -> Column:
    """The batch day named by a landing file's folder."""
    return label_to_day(label_of(path))


def parse_sale_date(text: Column) -> Column:
    """Sale date text to an instant.

    ``yyyy-MM-dd`` is midnight UTC, ``yyyy-MM-dd HH:mm:ss`` is UTC, and ISO
    text with milliseconds and an offset is that instant; anything else,
    including impossible dates, is NULL. Every form is rewritten to the ISO
    form with an explicit offset first, so the session time zone plays no part.
    """
    iso = (
        F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
               F.concat(text, F.lit("T00:00:00.000+00:00")))
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
              F.concat(F.regexp_replace(text, " ", "T"), F.lit(".000+00:00")))
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"
                         r"([+-][0-9]{2}:[0-9]{2}|Z)$"), text)
    )
    return F.try_to_timestamp(iso, F.lit(ISO_MS))


def iso_utc_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-dd'T'HH:mm:ss.SSS+00:00`` (the session zone must be UTC)."""
    return F.date_format(ts, ISO_UTC_TEXT)
