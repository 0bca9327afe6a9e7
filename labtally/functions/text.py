"""Text cleaning and result-value parsing as Spark Column expressions.

Laboratories report results as free text: plain decimals (``13.5``,
``.5``, ``1.2e3``), censored values (``<4``, ``>90``), a value followed
by a percentage (``0.03 0.5%``), words (``see note``) and junk.  Only
plain decimal or exponent notation counts as a number; Spark's own cast
would also accept ``5d``, ``nan`` or ``inf``, so the text is matched
against the number grammar before it is cast.

Each helper is written so that its input is referenced once: Catalyst
inlines aliases into later expressions and pushed-down filters, so an
expression that mentions the same regex result several times would run
that regex several times per row.  ``regexp_extract`` returns ``""`` when
nothing matches, and ``try_cast("")`` is null, which gives "parse or
null" in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.settings import CENSOR_SHIFT

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER = r"[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMBER_PATTERN = rf"^{NUMBER}$"
# A number followed by a percentage, e.g. "0.03 0.5%"; group 1 is the number.
PERCENT_SUFFIX_PATTERN = rf"^({NUMBER}) +[0-9. ]+%$"
# Leading and trailing white space.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"
# Optional one-character censoring mark, then the number (group 1).
CENSORED_NUMBER_PATTERN = rf"^[<>]?({NUMBER})$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(col_of(c), EDGE_SPACE_PATTERN, "")


def is_blank(c: Column | str) -> Column:
    """True for null or the empty string."""
    return F.coalesce(col_of(c) == "", F.lit(True))


def strict_number(c: Column | str) -> Column:
    """The whole text as a double when it is plain decimal notation, else null."""
    return F.regexp_extract(col_of(c), rf"^({NUMBER})$", 1).try_cast("double")


def result_text(raw: Column | str) -> Column:
    """Trimmed result text with a trailing percentage removed (``0.03 0.5%`` -> ``0.03``)."""
    return F.regexp_replace(strip(raw), PERCENT_SUFFIX_PATTERN, "$1")


def _shift_map() -> Column:
    return F.create_map(
        F.lit("<"), F.lit(-CENSOR_SHIFT), F.lit(">"), F.lit(CENSOR_SHIFT)
    )


def with_parsed_result(df: DataFrame, raw: str, prefix: str = "") -> DataFrame:
    """Add ``{prefix}numeric``, ``{prefix}value`` and ``{prefix}direction`` for a result column.

    The text is trimmed; ``<n> <digits>%`` keeps only its leading number;
    a first character ``<`` or ``>`` is the censoring direction and moves
    the value 1e-7 that way.  Only one character is read, so ``<=5`` is
    not numeric.  A non-numeric text has a null value and direction.
    Each step is its own projection, so the regexes run once per row.
    """
    text, number = f"_{prefix}text", f"_{prefix}number"
    df = df.withColumn(text, result_text(raw))
    df = df.withColumn(
        number, F.regexp_extract(F.col(text), CENSORED_NUMBER_PATTERN, 1).try_cast("double")
    )
    direction = F.when(
        F.col(number).isNotNull(),
        F.try_element_at(
            F.create_map(F.lit("<"), F.lit("<"), F.lit(">"), F.lit(">")),
            F.substring(F.col(text), 1, 1),
        ),
    )
    df = df.withColumn(f"{prefix}direction", direction)
    shift = F.coalesce(F.try_element_at(_shift_map(), F.col(f"{prefix}direction")), F.lit(0.0))
    return df.withColumns(
        {
            f"{prefix}numeric": F.col(number).isNotNull(),
            f"{prefix}value": F.col(number) + shift,
        }
    ).drop(text, number)


def parse_result(raw: Column | str) -> Column:
    """``struct(numeric, value, direction)`` of a result text, as one expression.

    Same rules as :func:`with_parsed_result`; use that inside pipelines
    where the parts are referenced many times.
    """
    text = result_text(raw)
    number = F.regexp_extract(text, CENSORED_NUMBER_PATTERN, 1).try_cast("double")
    direction = F.when(
        number.isNotNull(),
        F.try_element_at(
            F.create_map(F.lit("<"), F.lit("<"), F.lit(">"), F.lit(">")),
            F.substring(text, 1, 1),
        ),
    )
    shift = F.coalesce(F.try_element_at(_shift_map(), F.substring(text, 1, 1)), F.lit(0.0))
    return F.struct(
        number.isNotNull().alias("numeric"),
        (number + shift).alias("value"),
        direction.alias("direction"),
    )


def whole_years(c: Column | str) -> Column:
    """Age given as whole years: trimmed digits only, else null."""
    return F.regexp_extract(col_of(c), r"^\s*([0-9]+)\s*$", 1).try_cast("double")


def leading_years(c: Column | str) -> Column:
    """Age written as ``52y`` or ``11y 10m``: the integer before ``y``, else null."""
    return F.regexp_extract(col_of(c), r"^\s*([0-9]+)y", 1).try_cast("double")


def practice_code_in_brackets(c: Column | str) -> Column:
    """National practice code from the last bracketed code in a requester name.

    ``GP - Elm Surgery (A12345)`` and ``Elm (A12345001)`` both give
    ``A12345``; a name without such a code gives ``""``.
    """
    return F.regexp_extract(col_of(c), r"^.*[(]([A-Z][0-9]{5})[0-9]*[)]", 1)


def recode(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace codes found in ``mapping``; other values pass through."""
    c = col_of(c)
    if not mapping:
        return c
    pairs = []
    for old, new in mapping.items():
        pairs += [F.lit(old), F.lit(new)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)
