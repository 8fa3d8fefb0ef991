"""Measurement normalisation and labelling rules as column expressions.

Units and relations are compared after trimming ASCII spaces (U+0020) only;
other white space, such as a no-break space, is kept on purpose so that an
oddly encoded value never matches a rule by accident.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Factors from each concentration unit to nanomolar, keyed by the lower-cased unit.
UNIT_TO_NM = {"pm": 1e-3, "nm": 1.0, "um": 1e3, "mm": 1e6, "m": 1e9}

# Relations that may show activity (value is an upper bound or exact) and
# inactivity (value is a lower bound or exact).
ACTIVE_RELATIONS = ["=", "~", "<", "<="]
INACTIVE_RELATIONS = ["=", "~", ">", ">="]

# Normalised comments that decide a label on their own.
ACTIVE_COMMENTS = ["active"]
INACTIVE_COMMENTS = ["inactive", "not active"]


def trim_spaces(col: Column) -> Column:
    """Trim U+0020 from both ends, keeping every other white space."""
    return F.trim(col, F.lit(" "))


def unit_form(units: Column) -> Column:
    return F.lower(trim_spaces(units))


def value_nm(value: Column, units: Column) -> Column:
    """Value in nM; NULL for unknown units or a NULL, zero or negative value."""
    form = unit_form(units)
    factor = F.lit(None).cast("double")
    for unit, mult in UNIT_TO_NM.items():
        factor = F.when(form == unit, F.lit(mult)).otherwise(factor)
    return F.when((value > 0) & ~F.isnan(value), value * factor)


def p_activity(nm: Column) -> Column:
    """Negative log molar activity, 9 - log10(nM)."""
    return F.lit(9.0) - F.log10(nm)


def comment_form(comment: Column) -> Column:
    return F.lower(trim_spaces(comment))


def comment_verdict(comment: Column) -> Column:
    form = comment_form(comment)
    return (F.when(form.isin(*ACTIVE_COMMENTS), F.lit("active"))
            .when(form.isin(*INACTIVE_COMMENTS), F.lit("inactive"))
            .otherwise(F.lit("none")))


def nm_threshold(p_threshold: float) -> float:
    """The nM value at a p_activity threshold, so comparisons avoid rounding a logarithm."""
    return 10.0 ** (9.0 - p_threshold)


def _label_rules(comment: Column, relation: Column, nm: Column, active: float, inactive: float) -> list[tuple[str, Column, int]]:
    """Name, condition and label of every rule, in the order in which they are tried."""
    form, rel = comment_form(comment), trim_spaces(relation)
    return [("comment", form.isin(*ACTIVE_COMMENTS), 1), ("comment", form.isin(*INACTIVE_COMMENTS), -1),
            ("upper_bound", rel.isin(*ACTIVE_RELATIONS) & (nm <= F.lit(nm_threshold(active))), 1),
            ("lower_bound", rel.isin(*INACTIVE_RELATIONS) & (nm >= F.lit(nm_threshold(inactive))), -1)]


def deciding_rule(comment: Column, relation: Column, nm: Column, active: float = 5.5, inactive: float = 4.5) -> Column:
    """Which rule of :func:`activity_label` gives the label: comment, upper_bound, lower_bound or undecided."""
    rules = _label_rules(comment, relation, nm, active, inactive)
    return F.coalesce(*(F.when(condition, name) for name, condition, _ in rules), F.lit("undecided"))


def activity_label(comment: Column, relation: Column, nm: Column,
                   active: float = 5.5, inactive: float = 4.5) -> Column:
    """+1 / -1 by the first matching rule, NULL when undecided.

    1. the normalised comment says active or inactive;
    2. an exact or upper-bound value at or below the active threshold;
    3. an exact or lower-bound value at or above the inactive threshold.
    """
    rules = _label_rules(comment, relation, nm, active, inactive)
    return F.coalesce(*(F.when(condition, label) for _, condition, label in rules)).cast("int")
