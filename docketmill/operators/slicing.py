"""Date, court and subject filters shared by all reports."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CaseSlice:
    """Filter for cases filed from ``start`` to ``end`` inclusive, in one of ``courts`` and under one of ``codes``.

    An omitted bound or an empty list disables that filter. An active filter drops cases whose value is null.
    """

    start: date | None = None
    end: date | None = None
    courts: Sequence[str] | None = ()
    codes: Sequence[int] | None = ()
    matches_nothing: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.courts, str):
            raise TypeError("courts takes a list of slugs, not one string.")
        object.__setattr__(self, "courts", tuple(dict.fromkeys(self.courts or ())))
        object.__setattr__(
            self, "codes", tuple(dict.fromkeys(int(code) for code in self.codes or ()))
        )

    def condition(self) -> Column:
        """Return the slice's filter predicate, which applies to both cases and tallies."""
        predicates = []
        if self.start:
            predicates.append(F.col("filing_date") >= self.start)
        if self.end:
            predicates.append(F.col("filing_date") <= self.end)
        if self.courts:
            predicates.append(F.col("court_slug").isin(*self.courts))
        if self.codes:
            predicates.append(F.col("nature_of_suit_numeric").isin(*self.codes))
        return reduce(operator.and_, predicates, F.lit(not self.matches_nothing))

    def apply(self, cases: DataFrame) -> DataFrame:
        """Filter to matching cases, pruning partitions by ``filed_year`` when that column is present."""
        if "filed_year" in cases.columns:
            if self.start:
                cases = cases.filter(F.col("filed_year") >= self.start.year)
            if self.end:
                cases = cases.filter(F.col("filed_year") <= self.end.year)
        return cases.filter(self.condition())

    def dated(self, cases: DataFrame) -> DataFrame:
        """Filter to matching cases with a non-null filing date, even if the slice has no date bounds."""
        return self.apply(cases).filter(F.col("filing_date").isNotNull())

    def narrowed_to(self, **overrides: Sequence) -> CaseSlice:
        """Return a copy with ``courts`` or ``codes`` replaced by ranking results. An empty result matches nothing."""
        return replace(
            self,
            **overrides,
            matches_nothing=self.matches_nothing or not all(overrides.values()),
        )

    def dates_only(self) -> CaseSlice:
        return CaseSlice(self.start, self.end)


ALL_CASES = CaseSlice()
