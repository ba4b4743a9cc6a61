"""Tables as a base and small tables of changed rows over it.

A run changes few of the links and golden records.  Instead of writing a whole table
after every step, each step writes the rows it changed or added; readers see the
newest version of every row.  The whole table is written once, at the end of the run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from kinship.session import cut_lineage

#: So many change tables are folded into one, which keeps plans short.
_MOST_LAYERS = 6


def _over(below: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    kept = below.join(changes.select(key), key, "left_anti").select(*changes.columns)
    return kept.unionByName(changes)


@dataclass(frozen=True)
class LayeredTable:
    """``base`` with ``layers`` of changed rows over it, the newest last; ``key`` is unique."""

    base: DataFrame
    layers: tuple[DataFrame, ...] = ()
    key: str = "id"

    def table(self) -> DataFrame:
        """The newest version of every row."""
        return reduce(lambda below, changes: _over(below, changes, self.key), self.layers, self.base)

    def changes(self) -> DataFrame | None:
        """The newest version of every row that a layer has; None without layers."""
        if not self.layers:
            return None
        return reduce(lambda below, above: _over(below, above, self.key), self.layers)

    def with_changes(self, changes: DataFrame, name: str = "changes") -> LayeredTable:
        """The table after ``changes`` (whole rows, changed or new), which are written."""
        layers = (*self.layers, cut_lineage(changes.select(*self.base.columns), name))
        if len(layers) > _MOST_LAYERS:
            layers = (cut_lineage(LayeredTable(self.base, layers, self.key).changes(), name),)
        return LayeredTable(self.base, layers, self.key)
