"""Sale date parsing: exact ISO layouts, lenient or strict."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: yyyy-MM-dd (midnight) and yyyy-MM-dd HH:mm:ss, nothing else.
# \z anchors at the very end, so a trailing line break is not accepted.
ACCEPTED_DATE_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_date(c: str | Column) -> Column:
    """Timestamp (without time zone) of valid date text, else NULL.

    The layout is checked first, then the calendar: '2023-02-30' and
    '2024-01-01 25:00:00' have the layout but are not valid, and become NULL.
    """
    text = _col(c)
    return F.when(text.rlike(ACCEPTED_DATE_TEXT), text.try_cast("timestamp_ntz"))


def parse_sale_date_strict(c: str | Column) -> Column:
    """As :func:`parse_sale_date`, but non-null text that does not parse fails the job."""
    text = _col(c)
    parsed = parse_sale_date(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("invalid sale date: "), text))
                   .cast("timestamp_ntz"))
    )


# Day-first layout that some store systems export: dd/MM/yyyy.
DAY_FIRST_DATE_TEXT = "^([0-9]{2})/([0-9]{2})/([0-9]{4})\\z"


def parse_any_sale_date(c: str | Column) -> Column:
    """As :func:`parse_sale_date`, also reading dd/MM/yyyy; only text of that layout is turned round."""
    text = _col(c)
    iso = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    return F.coalesce(parse_sale_date(text), F.when(text.rlike(DAY_FIRST_DATE_TEXT), iso.try_cast("timestamp_ntz")))
