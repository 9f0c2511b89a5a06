"""Threshold classifiers that turn a measure into a label."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import ge, gt, le, lt

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

VERY_HIGH_INFLATION = 20
SHARP_DEPRECIATION = 15
DEBT_WARNING = 60
DEBT_DISTRESS = 90


@dataclass(frozen=True)
class Bands:
    """Rules of (comparison, threshold, label), evaluated in order. The comparison sets whether a bound is inclusive."""

    steps: Sequence[tuple[Callable[[Column, float], Column], float, str]]
    otherwise: str
    missing: str | None

    def label(self, value: Column | str) -> Column:
        value = col(value) if isinstance(value, str) else value
        label = when(value.isNull(), lit(self.missing))
        for compare, threshold, name in self.steps:
            label = label.when(compare(value, threshold), name)
        return label.otherwise(self.otherwise)


# Published labels. Stored tables and downstream consumers depend on these exact strings, including "nan".
INFLATION_BANDS = Bands(
    [
        (le, 5, "Low (<5%)"),
        (le, 10, "Moderate (5-10%)"),
        (le, VERY_HIGH_INFLATION, "High (10-20%)"),
    ],
    otherwise="Very High (>20%)",
    missing="nan",
)
DEBT_CLASSES = Bands(
    [(lt, DEBT_WARNING, "Sustainable (<60%)"), (lt, DEBT_DISTRESS, "Warning (60-90%)")],
    otherwise="Distress (>90%)",
    missing="Unknown",
)
FX_REGIMES = Bands(
    [
        (gt, SHARP_DEPRECIATION, "Sharp Depreciation"),
        (gt, 5, "Moderate Depreciation"),
        (ge, 0, "Stable/Mild"),
    ],
    otherwise="Appreciation",
    missing=None,
)
CREDIT_DEPTHS = Bands(
    [(gt, 20, "Deep"), (gt, 15, "Moderate")], otherwise="Shallow", missing="Shallow"
)
DEBT_ALERTS = Bands(
    [(gt, DEBT_DISTRESS, "red"), (gt, DEBT_WARNING, "amber")],
    otherwise="green",
    missing="green",
)

# The reporting periods: (first year, last year, label). All other years default to the current decade.
DECADES = ((2000, 2009, "2000s"), (2010, 2019, "2010s"))
CURRENT_DECADE = "2020s"


def decade(
    year: Column,
    periods: Sequence[tuple[int, int, str]] = DECADES,
    default: str = CURRENT_DECADE,
) -> Column:
    """Return the label of the first period that contains the year, or ``default`` if none does."""
    labels = [when(year.between(first, last), label) for first, last, label in periods]
    return coalesce(*labels, lit(default))
