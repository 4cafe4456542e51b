"""Labels of cube members and text blocks of documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def member_label(*parts) -> Column:
    """Concatenate parts; any NULL part makes the whole label NULL.

    Plain strings are literal separators, Columns are values:
    ``member_label(F.col("value"), " ", F.col("name"))``.
    """
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def document_label(number, date) -> Column:
    """``4711 (07.07.2016)``: document number and day-first date."""
    return F.concat(_col(number), F.lit(" ("), F.date_format(_col(date), "dd.MM.yyyy"), F.lit(")"))


def id_text(c) -> Column:
    """An id written as decimal text (members labelled by their id)."""
    return _col(c).cast("string")


def contact_name(greeting, title, first, last) -> Column:
    """Non-NULL parts joined by single spaces and trimmed; ``''`` when all are NULL."""
    return F.trim(F.concat_ws(" ", _col(greeting), _col(title), _col(first), _col(last)))


def contact_line(name, phone) -> Column:
    """``name / phone`` when both are present (an empty name still passes)."""
    return F.concat(_col(name), F.lit(" / "), _col(phone))


def address_line(*parts) -> Column:
    """Non-NULL address parts joined by a comma and a space, without a trailing comma."""
    return F.trim(F.concat_ws(", ", *[_col(p) for p in parts]))


def blank_if_null(c, suffix: str = "") -> Column:
    """NULL becomes ``''``; a present value gets ``suffix`` appended."""
    return F.coalesce(F.concat(_col(c), F.lit(suffix)), F.lit(""))


def status_stamp(status) -> Column:
    """Label key of the stamp printed on a draft or invalid document, else NULL."""
    s = _col(status)
    return F.when(s == "DR", F.lit("draft")).when(s == "IN", F.lit("invalid"))


def hide_placeholder(c, placeholder) -> Column:
    """NULL when the value equals the placeholder (``'-'`` phone, ``''`` bank field)."""
    return F.nullif(_col(c), F.lit(placeholder))


def labelled(label: str, c) -> Column:
    """``label`` followed by the value, or NULL when the value is NULL."""
    return F.concat(F.lit(label), _col(c))
