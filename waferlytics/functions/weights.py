"""Column weights based on the statistic that appears in the column name."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, substring_index, when


@dataclass(frozen=True)
class StatisticWeights:
    """A mapping from statistic to weight. Names that match no statistic default to 1."""

    by_statistic: Mapping[str, float]
    ignore_case: bool = False

    def ignoring_case(self) -> "StatisticWeights":
        """Return a copy that matches statistics case-insensitively."""
        return replace(self, ignore_case=True)

    def of_suffix(self, name: Column) -> Column:
        """Return the weight of the statistic that equals the suffix after the last underscore."""
        return self._first_match(
            substring_index(name, "_", -1), lambda text, key: text == key
        )

    def of_first_found(self, name: Column) -> Column:
        """Return the weight of the first listed statistic that is a substring of the name."""
        return self._first_match(name, lambda text, key: text.contains(key))

    def _first_match(
        self, text: Column, predicate: Callable[[Column, str], Column]
    ) -> Column:
        text = lower(text) if self.ignore_case else text
        weights = [
            when(
                predicate(text, statistic.lower() if self.ignore_case else statistic),
                weight,
            )
            for statistic, weight in self.by_statistic.items()
        ]
        return coalesce(*weights, lit(1.0))
