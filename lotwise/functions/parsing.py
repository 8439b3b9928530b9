"""Typing and normalising raw listing text.

Raw values arrive as scraped text. These builders give each value its one
typed meaning; every failure to parse becomes NULL (ANSI mode stays on, so
only ``try_`` forms are used).
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model spellings unified before analysis: exactly this text becomes that one.
MODEL_ALIASES = {"myvi": "Myvi"}

# Loan terms used to estimate a missing monthly installment.
MONTHLY_RATE = Decimal("0.0025")
LOAN_MONTHS = 108
FACTOR_SCALE = 4

# A finite decimal number with optional sign, fraction and exponent.
FINITE_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_WIDE = "decimal(38,18)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def canonical_model(col: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Replace whole-value model spellings (``myvi`` -> ``Myvi``); others unchanged."""
    c = _c(col)
    out = c
    for src, dst in (aliases or MODEL_ALIASES).items():
        out = F.when(c == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal for a naive ``datetime`` (no time-zone conversion)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def raw_spellings(model: str, aliases: dict[str, str] | None = None) -> list[str]:
    """Raw model texts that ``canonical_model`` turns into ``model``.

    Filtering raw rows on these values is equivalent to filtering canonical
    models, and unlike the ``CASE`` expression it reaches the Parquet scan.
    """
    aliases = aliases or MODEL_ALIASES
    out = [src for src, dst in aliases.items() if dst == model]
    if model not in aliases:
        out.append(model)
    return sorted(set(out))


def blank_to_null(col: Column | str) -> Column:
    """Exactly ``''`` becomes NULL; white space is kept."""
    return F.nullif(_c(col), F.lit(""))


def first_image(col: Column | str) -> Column:
    """First element of an image array; NULL for a NULL or empty array."""
    return F.try_element_at(_c(col), F.lit(1))


def images_to_json(col: Column | str) -> Column:
    """JSON text of an image array; NULL stays NULL."""
    return F.to_json(_c(col))


def images_from_json(col: Column | str) -> Column:
    """Parse JSON array text into ``array<string>``; NULL or bad text gives NULL."""
    return F.from_json(_c(col), "array<string>")


def _round_whole(num: Column) -> Column:
    return F.round(num, 0).try_cast("decimal(18,0)")


def parse_whole_number(col: Column | str) -> Column:
    """Text as a number rounded half up to a whole ``decimal(18,0)``; NULL if not numeric or too large."""
    return _round_whole(F.trim(_c(col)).try_cast(_WIDE))


def parse_price(col: Column | str, currency: str = "RM ") -> Column:
    """Price text without a leading currency token and commas, rounded half up."""
    c = _c(col)
    stripped = F.when(F.startswith(c, F.lit(currency)), F.substring(c, len(currency) + 1, 1 << 30)).otherwise(c)
    return parse_whole_number(F.regexp_replace(stripped, ",", ""))


def parse_installment(col: Column | str, currency: str = "RM", suffix: str = "/month") -> Column:
    """Installment text without the currency, ``/month`` and commas, as a whole number."""
    c = F.replace(F.replace(F.replace(_c(col), F.lit(currency), F.lit("")), F.lit(suffix), F.lit("")), F.lit(","), F.lit(""))
    return parse_whole_number(c)


def loan_factor(monthly_rate: Decimal = MONTHLY_RATE, months: int = LOAN_MONTHS,
                factor_scale: int | None = FACTOR_SCALE) -> Decimal:
    """Growth factor ``(1 + r) ** months``, rounded half up to ``factor_scale`` places."""
    g = (Decimal(1) + monthly_rate) ** months
    if factor_scale is not None:
        g = g.quantize(Decimal(1).scaleb(-factor_scale), rounding=ROUND_HALF_UP)
    return g


def impute_installment(price: Column | str, monthly_rate: Decimal = MONTHLY_RATE, months: int = LOAN_MONTHS,
                       factor_scale: int | None = FACTOR_SCALE) -> Column:
    """Monthly payment of an annuity over ``price``: ``round(P*r*g/(g-1), 2)``, then to a whole.

    Decimal arithmetic throughout, both roundings half up.
    """
    g = loan_factor(monthly_rate, months, factor_scale)
    p = _c(price).cast("decimal(18,0)")
    if factor_scale is not None:
        payment = p * F.lit(monthly_rate * g) / F.lit(g - 1)
    else:
        ratio = (monthly_rate * g / (g - 1)).quantize(Decimal("1e-20"), rounding=ROUND_HALF_UP)
        payment = p * F.lit(ratio)
    return F.round(F.round(payment, 2), 0).cast("decimal(18,0)")


def coerce_finite_double(col: Column | str) -> Column:
    """Text as a double only when it is a finite decimal number, else NULL.

    Surrounding white space is allowed; ``45,800``, ``nan``, ``12d`` and ``''`` are NULL.
    """
    t = F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")
    num = t.try_cast("double")
    ok = t.rlike(FINITE_NUMBER) & ~F.isnan(num) & (F.abs(num) < F.lit(float("inf")))
    return F.when(ok, num)


def processing_day(col: Column | str) -> Column:
    """Date of a timestamp."""
    return F.to_date(_c(col))


def day_stamp(col: Column | str) -> Column:
    """``yyyyMMdd`` of a date or timestamp, as used in batch file names."""
    return F.date_format(_c(col), "yyyyMMdd")


def second_stamp(col: Column | str) -> Column:
    """``yyyyMMdd_HHmmss`` of a timestamp, as used in landed CSV names."""
    return F.date_format(_c(col), "yyyyMMdd_HHmmss")
