"""The indicator catalog, which lists the source series to load and maps them to column names."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, lit, map_from_arrays

from macropanel.panel import (
    CREDIT,
    CURRENT_ACCOUNT,
    DEBT,
    FX_RATE,
    GROWTH,
    INFLATION,
    TRADE,
    UNEMPLOYMENT,
)

MAX_MEASURES = 1000


@dataclass(frozen=True)
class Catalog:
    """Configured (series code, measure name) pairs in column order, embedded in the query plan as literals."""

    entries: tuple[tuple[str, str], ...]

    def __post_init__(self):
        if len(self.entries) > MAX_MEASURES:
            raise ValueError(
                f"every catalog entry becomes a column, so there can be at most {MAX_MEASURES}"
            )
        if invalid_names := [
            name
            for name in self.measures
            if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII)
        ]:
            raise ValueError(f"not usable as column names: {invalid_names}")
        if (
            not len(self.entries)
            == len(set(self.codes))
            == len({name.lower() for name in self.measures})
        ):
            raise ValueError("catalog codes and measure names must be unique")

    @classmethod
    def from_table(cls, table: DataFrame) -> "Catalog":
        """Load a table of ``code``, ``indicator`` and ``ordinal``. Raise rather than truncate if it is too large."""
        rows = table.orderBy("ordinal", "code").take(MAX_MEASURES + 1)
        return cls(tuple((row.code, row.indicator) for row in rows))

    @property
    def codes(self) -> tuple[str, ...]:
        return tuple(code for code, _ in self.entries)

    @property
    def measures(self) -> tuple[str, ...]:
        return tuple(name for _, name in self.entries)

    def extended(self, code: str, measure: str) -> "Catalog":
        """Return a new catalog with the given series appended as the last column."""
        return Catalog((*self.entries, (code, measure)))

    def name_series(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``code`` is in the catalog and add the measure name as ``indicator``, without a join."""
        name_by_code = map_from_arrays(lit(list(self.codes)), lit(list(self.measures)))
        return df.where(col("code").isin(*self.codes)).withColumn(
            "indicator", name_by_code[col("code")]
        )

    def expected_series(self, entities: DataFrame) -> DataFrame:
        """Return the ``entity``, ``code`` and ``indicator`` of every series expected in a complete load."""
        entries = arrays_zip(lit(list(self.codes)), lit(list(self.measures)))
        return entities.select("entity", inline(entries).alias("code", "indicator"))


# The eight default measures and their public World Development Indicators codes.
DEFAULT_CATALOG = Catalog(
    (
        ("FP.CPI.TOTL.ZG", INFLATION),
        ("NY.GDP.MKTP.KD.ZG", GROWTH),
        ("PA.NUS.FCRF", FX_RATE),
        ("FS.AST.PRVT.GD.ZS", CREDIT),
        ("GC.DOD.TOTL.GD.ZS", DEBT),
        ("BN.CAB.XOKA.GD.ZS", CURRENT_ACCOUNT),
        ("NE.TRD.GNFS.ZS", TRADE),
        ("SL.UEM.TOTL.ZS", UNEMPLOYMENT),
    )
)
