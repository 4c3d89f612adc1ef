"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from greenledger import model


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


# Emission columns that some sources lack: tables loaded from the declared
# layout have no unit (null means million metric tons) and no disclosure time.
OPTIONAL_EMISSION_COLUMNS = {"unit": "string", "disclosed_at": "timestamp"}


def with_optional_columns(df, optional: dict[str, str] = OPTIONAL_EMISSION_COLUMNS):
    """``df`` with each absent optional column added as nulls of its type."""
    missing = [(name, dtype) for name, dtype in optional.items() if name not in df.columns]
    if not missing:
        return df
    return df.withColumns({name: F.lit(None).cast(dtype) for name, dtype in missing})


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.btrim(col(c), F.lit(" \t\n\x0b\f\r"))


def safe_pct(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100``; null when ``whole`` is null or zero (never raises)."""
    return F.try_divide(col(part), F.nullif(col(whole), F.lit(0.0))) * F.lit(100.0)


def safe_pct_scaled_first(part: str | Column, whole: str | Column) -> Column:
    """``part * 100 / whole``: the same share with the other arithmetic order."""
    return F.try_divide(col(part) * F.lit(100.0), F.nullif(col(whole), F.lit(0.0)))


def round1(c: str | Column) -> Column:
    """Round to one decimal, halves away from zero."""
    return F.round(col(c), 1)


def total_strict(*parts: str | Column) -> Column:
    """Sum of the parts; null as soon as any part is null."""
    out = col(parts[0])
    for p in parts[1:]:
        out = out + col(p)
    return out


def total_skip_nulls(*parts: str | Column) -> Column:
    """Sum of the parts, skipping nulls; all null gives 0."""
    out = F.coalesce(col(parts[0]), F.lit(0.0))
    for p in parts[1:]:
        out = out + F.coalesce(col(p), F.lit(0.0))
    return out


def inherent_score(likelihood: str | Column = "likelihood", impact: str | Column = "impact") -> Column:
    """Likelihood times impact; null when either rating is null."""
    return (col(likelihood) * col(impact)).cast("int")


def risk_level(
    score: str | Column = "inherent_score",
    critical: int = model.HOTSPOT_THRESHOLD,
    elevated: int = model.ELEVATED_THRESHOLD,
    unscored: str | None = None,
) -> Column:
    """'critical', 'elevated' or 'normal' by score; ``unscored`` (default null) for a null score."""
    s = col(score)
    level = (
        F.when(s >= critical, F.lit("critical"))
        .when(s >= elevated, F.lit("elevated"))
        .when(s.isNotNull(), F.lit("normal"))
    )
    if unscored is not None:
        level = level.otherwise(F.lit(unscored))
    return level


def weighted_composite(
    e: str | Column = "pillar_e",
    s: str | Column = "pillar_s",
    g: str | Column = "pillar_g",
    weights: Mapping[str, float | Column] | None = None,
) -> Column:
    """wE * E + wS * S + wG * G, unrounded; null when any pillar or weight is null."""
    w = dict(model.DEFAULT_WEIGHTS if weights is None else weights)

    def lit(v: float | Column) -> Column:
        return v if isinstance(v, Column) else F.lit(float(v))

    return (
        lit(w["E"]) * col(e).cast("double")
        + lit(w["S"]) * col(s).cast("double")
        + lit(w["G"]) * col(g).cast("double")
    )


def unit_factor(unit: str | Column = "unit", factors: Mapping[str, float] | None = None) -> Column:
    """Factor that converts an amount in ``unit`` to million metric tons.

    The unit is matched after trimming surrounding white space, case-sensitively;
    a null unit means million metric tons; an unknown unit gives null.
    """
    factors = model.UNIT_FACTORS if factors is None else factors
    u = strip_ws(unit)
    expr = F.when(col(unit).isNull(), F.lit(1.0))
    for name, factor in factors.items():
        expr = expr.when(u == F.lit(name), F.lit(float(factor)))
    return expr


def unit_known(unit: str | Column = "unit", factors: Mapping[str, float] | None = None) -> Column:
    """True when the unit converts to million metric tons."""
    return unit_factor(unit, factors).isNotNull()


def vocabulary_label(value: str | Column, vocabulary: Mapping[str, Sequence[str]]) -> Column:
    """Canonical label of ``value``: matches a label or code ignoring case and surrounding space."""
    keys: dict[str, str] = {}
    for label, codes in vocabulary.items():
        for key in (label, *codes):
            keys.setdefault(key.lower(), label)
    lookup = F.create_map(*[F.lit(x) for pair in keys.items() for x in pair])
    return F.try_element_at(lookup, F.lower(strip_ws(value)))


def pad_report_line(ticker: str | Column = "ticker", pct: str | Column = "pct_scope3") -> Column:
    """Report text: ticker left-aligned in 6 characters, a space, the percentage right-aligned
    in 5 characters with one decimal, then '%'.  Null when the percentage is null."""
    return F.when(
        col(pct).isNotNull(), F.format_string("%-6s %5.1f%%", col(ticker), col(pct))
    )


def format_amount(c: str | Column, decimals: int = 2) -> Column:
    """A number as text with thousands separators and fixed decimals ('12,345.60')."""
    return F.format_number(col(c), decimals)


def cluster_mean_text(year: str | Column, mean_pct: str | Column) -> Column:
    """Report text of the cluster mean Scope 3 share: 'Mean supply-chain share in 2023: 91.5%'.
    Null when the mean is null."""
    return F.when(
        col(mean_pct).isNotNull(),
        F.format_string("Mean supply-chain share in %d: %.1f%%", col(year), col(mean_pct)),
    )
