"""Album release dates written as YYYY-MM-DD, YYYY-MM or YYYY."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORM = r"^\d{4}-\d{2}-\d{2}$"
MONTH_FORM = r"^\d{4}-\d{2}$"
YEAR_FORM = r"^\d{4}$"
ZERO_YEAR = "0000"


def release_date_form(text: Column) -> Column:
    """'day', 'month', 'year', 'zero', 'null' or 'other'."""
    return (F.when(text.isNull(), F.lit("null"))
            .when(text == ZERO_YEAR, F.lit("zero"))
            .when(text.rlike(DAY_FORM), F.lit("day"))
            .when(text.rlike(MONTH_FORM), F.lit("month"))
            .when(text.rlike(YEAR_FORM), F.lit("year"))
            .otherwise(F.lit("other")))


def release_date(text: Column) -> Column:
    """Date of a release text; partial dates padded to the first day.

    ``0000``, year zero and text of any other form give NULL.
    """
    padded = (F.when(text.rlike(DAY_FORM), text)
              .when(text.rlike(MONTH_FORM), F.concat(text, F.lit("-01")))
              .when(text.rlike(YEAR_FORM), F.concat(text, F.lit("-01-01"))))
    return F.when(F.substring(text, 1, 4) != ZERO_YEAR,
                  F.try_to_date(padded, "yyyy-MM-dd"))
