"""Column expressions over passenger text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five numeric passenger fields: age and four amounts billed.
NUMERIC_COLUMNS = ["Age", "RoomService", "FoodCourt", "ShoppingMall", "Spa"]
# Job A's seven categories, in feature order.
CATEGORY_COLUMNS = [
    "HomePlanet", "CryoSleep", "Destination", "VIP", "Cabin_1", "Cabin_2", "Cabin_3",
]
# The gold table's four encoded categories, in gold order.
GOLD_CATEGORIES = ["HomePlanet", "CryoSleep", "Destination", "VIP"]
# Columns a silver row must have.
SILVER_REQUIRED = ["PassengerId", "Name", "Cabin"]

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Validation rules of the landed manifest.
ID_PATTERN = r"^[0-9]{8}_[0-9]{2}\z"
CABIN_PATTERN = r"^[A-GT]/[0-9]+/[PS]\z"
AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_number(c: str | Column) -> Column:
    """Trimmed decimal text as the nearest 32-bit float; 'NaN' is NaN; else NULL."""
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("float"))
        .when(t == "NaN", F.lit(float("nan")).cast("float"))
        .otherwise(F.lit(None).cast("float"))
    )


def text_boolean(c: str | Column) -> Column:
    """'true' / 'false' in any case after trimming; anything else is NULL."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def binary_label(c: str | Column) -> Column:
    """1 when the text is true, else 0 (NULL and unreadable text too)."""
    return F.coalesce(text_boolean(c), F.lit(False)).cast("int")


def boolean_category(c: str | Column) -> Column:
    """A text flag as one of the three words 'True', 'False', 'Unknown'."""
    b = text_boolean(c)
    return F.when(b, F.lit("True")).when(~b, F.lit("False")).otherwise(F.lit("Unknown"))


def filled_category(c: str | Column, value: str = "Unknown") -> Column:
    """NULL text replaced by a fixed category; other text kept exactly."""
    return F.coalesce(_col(c), F.lit(value))


def delimited_part(c: str | Column, i: int, sep: str = "/") -> Column:
    """The i-th (0-based) piece of the text split at every separator, NULL if absent."""
    pieces = F.split(_col(c), re.escape(sep), -1)
    return F.get(pieces, i)


def cabin_parts(c: str | Column = "Cabin") -> dict[str, Column]:
    """Deck, number and side of a cabin as the text columns Cabin_1..Cabin_3."""
    return {f"Cabin_{i + 1}": delimited_part(c, i) for i in range(3)}


def job_a_categories() -> dict[str, Column]:
    """Job A's seven category columns from a raw passenger row."""
    out = {
        "HomePlanet": filled_category("HomePlanet"),
        "CryoSleep": boolean_category("CryoSleep"),
        "Destination": filled_category("Destination"),
        "VIP": boolean_category("VIP"),
    }
    out.update(cabin_parts("Cabin"))
    return out


def numeric_fields() -> dict[str, Column]:
    """The five numeric fields read from text as floats."""
    return {c: text_number(c) for c in NUMERIC_COLUMNS}
