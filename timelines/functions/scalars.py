"""Column expressions for timeline data.

All are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.  Missing values are always NULL: NaN is
turned into NULL on entry, and every division is guarded so that no infinity
can appear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed ASCII decimal: digits with an optional point and
# fraction, or a point and digits, then an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Surrounding white space as Unicode defines it, no-break spaces included.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
# The whole text: optional surrounding white space around a plain decimal,
# captured as group 1.
_SPACED_DECIMAL = (r"^\p{IsWhite_Space}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
                   r"\p{IsWhite_Space}*$")

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    """A column from a name (quoted, so names with spaces work) or a Column."""
    if isinstance(c, Column):
        return c
    return F.col(f"`{c}`")


def safe_name(name: str) -> str:
    """A feature name usable as a column: spaces become underscores."""
    return name.replace(" ", "_")


def trimmed(c: str | Column) -> Column:
    """Text with surrounding white space removed."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def is_decimal_text(c: str | Column) -> Column:
    """True when the trimmed text is a plain signed decimal number."""
    return F.coalesce(col_of(c).rlike(_SPACED_DECIMAL), F.lit(False))


def to_number(c: str | Column) -> Column:
    """Text to double; anything but a trimmed plain decimal is NULL.

    One regular-expression pass both trims and validates, so what a bare cast
    would accept ("1d", "5f", hex floats, "NaN", "Infinity") is rejected.  A
    decimal beyond the double range parses as infinity; :func:`parse_values`
    also turns that into NULL.
    """
    return F.regexp_extract(col_of(c), _SPACED_DECIMAL, 1).try_cast("double")


def parse_values(df, text: str, out: str):
    """Add ``out``: the number in ``text`` (see :func:`to_number`), finite or NULL.

    Two projections, so the parse runs once per row and the finite check reads
    its result.
    """
    parsed = df.withColumn(out, to_number(text))
    v = F.col(out)
    return parsed.withColumn(out, F.when(F.abs(v) < F.lit(float("inf")), v))


def smoking_recode(c: str | Column) -> Column:
    """0 for the exact texts "0" and "Never used", 1 for any other text."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(None).cast("int")).when(
        c.isin("0", "Never used"), F.lit(0)).otherwise(F.lit(1))


def parse_time(c: str | Column, fmt: str = TIME_FORMAT) -> Column:
    """Zone-less timestamp from text; unparseable text is NULL."""
    return F.try_to_timestamp(col_of(c), F.lit(fmt)).cast("timestamp_ntz")


def day_of(c: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(col_of(c))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from start to end, floored (one hour before is -1)."""
    micros = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Difference of calendar dates, end minus start."""
    return F.datediff(F.to_date(col_of(end)), F.to_date(col_of(start)))


def event_flag(c: str | Column) -> Column:
    """1 when the event time is present, else 0."""
    return col_of(c).isNotNull().cast("int")


def capped_age(born: str | Column, at: str | Column, cap: int = 89) -> Column:
    """Difference of calendar years, birthdays ignored, capped; NULL stays NULL."""
    age = F.year(col_of(at)) - F.year(col_of(born))
    return F.when(age > F.lit(cap), F.lit(cap)).otherwise(age).cast("int")


def binary_flag(c: str | Column, positive: str) -> Column:
    """1 when the text is exactly ``positive``; anything else, NULL included, is 0."""
    return col_of(c).eqNullSafe(F.lit(positive)).cast("int")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when either is NULL or den is 0."""
    return F.try_divide(col_of(num), F.when(col_of(den) != 0, col_of(den)))


def bmi(kg: str | Column, inches: str | Column) -> Column:
    """Body-mass index from kilograms and inches."""
    metres = col_of(inches) * F.lit(0.0254)
    return ratio(kg, metres * metres)


def oxygenation_ratio(pao2: str | Column, fio2: str | Column) -> Column:
    """PaO2 / FiO2, with no unit conversion."""
    return ratio(pao2, fio2)


def compliance(tidal: str | Column, plateau: str | Column, peep: str | Column) -> Column:
    """Respiratory compliance: tidal volume / (plateau pressure - PEEP)."""
    return ratio(tidal, col_of(plateau) - col_of(peep))


def predicted_class(score: str | Column, threshold: float = 0.5) -> Column:
    """1 when the score is above the threshold; exactly the threshold gives 0."""
    s = col_of(score)
    return F.when(s.isNull(), F.lit(None).cast("int")).otherwise((s > F.lit(threshold)).cast("int"))


def null_non_finite(c: str | Column) -> Column:
    """NaN and infinities become NULL."""
    c = col_of(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def first_valid(value: str | Column, order_by: Sequence[str | Column]) -> Column:
    """First non-NULL ``value`` ordered by ``order_by`` (an aggregate).

    ``min_by`` over an ordering key that is NULL wherever the value is NULL, so
    missing values never win; duplicates of a row cannot change the result.
    """
    v = col_of(value)
    key = F.when(v.isNotNull(), F.struct(*[col_of(o) for o in order_by]))
    return F.min_by(v, key)


def recode_values(feature: str | Column, value: str | Column,
                  rules: dict[str, "callable"] | None = None) -> Column:
    """Per-feature conversion of raw text to a number, defaulting to :func:`to_number`.

    ``rules`` maps a feature name to a function of the text column; the
    result is one CASE over the feature name.
    """
    expr = None
    for name, rule in (rules or {}).items():
        cond = col_of(feature) == F.lit(name)
        expr = F.when(cond, rule(col_of(value)).cast("double")) if expr is None else expr.when(
            cond, rule(col_of(value)).cast("double"))
    default = to_number(value)
    return default if expr is None else expr.otherwise(default)
