"""Core panel definitions: measures, keys and the analysis window.

An *entity* is a country or a smaller reporting area. A *series* is one indicator of one entity, and a *cell* is one
year of a series. The *measures* are the indicators that become columns of the fact table.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

INFLATION = "inflation_pct"
GROWTH = "gdp_growth_pct"
FX_RATE = "official_fx_rate"
CREDIT = "private_credit_pct_gdp"
DEBT = "central_govt_debt_pct_gdp"
CURRENT_ACCOUNT = "current_account_pct_gdp"
TRADE = "trade_pct_gdp"
UNEMPLOYMENT = "unemployment_pct"

MEASURES = (
    INFLATION,
    GROWTH,
    FX_RATE,
    CREDIT,
    DEBT,
    CURRENT_ACCOUNT,
    TRADE,
    UNEMPLOYMENT,
)
HEADLINE_MEASURES = (INFLATION, GROWTH, FX_RATE, DEBT)
CHANGE_MEASURES = (INFLATION, GROWTH, FX_RATE)

SERIES_KEY = ("entity", "indicator")
CELL_KEY = ("entity", "indicator", "year")
ROW_ORDER = ("year", "row_id")


@dataclass(frozen=True)
class YearWindow:
    """An inclusive range of calendar years."""

    first: int
    last: int

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(f"the window {self} holds no year")

    def __iter__(self):
        return iter(range(self.first, self.last + 1))

    def __len__(self) -> int:
        return self.last - self.first + 1

    def __str__(self) -> str:
        return f"{self.first}-{self.last}"

    def covers(self, column: str = "year") -> Column:
        """Return a predicate that is true for rows whose year is within the window."""
        return col(column).between(self.first, self.last)


ANALYSIS_YEARS = YearWindow(2000, 2023)


@dataclass(frozen=True)
class PanelSpec:
    """The measures and years to load, and the data source label added to every fact row."""

    measures: tuple[str, ...] = MEASURES
    years: YearWindow = ANALYSIS_YEARS
    data_source: str = "World Bank / BoG"

    def __post_init__(self):
        missing_measures = [
            name for name in HEADLINE_MEASURES if name not in self.measures
        ]
        if missing_measures:
            raise ValueError(f"labels and checks need the measures {missing_measures}")


DEFAULT_SPEC = PanelSpec()
