"""Bucketing of numeric values into labelled bands."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when


@dataclass(frozen=True)
class Bands:
    """Numeric bands defined by ascending edges and one label per band.

    Lower bounds are inclusive. NaN falls in the last band, as does null unless ``null_label``
    is set.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    null_label: str | None = None

    def __post_init__(self) -> None:
        if not self.edges or list(self.edges) != sorted(set(self.edges)):
            raise ValueError(f"edges must be ascending and not empty, got {self.edges}")
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError(
                f"{len(self.edges)} edges need {len(self.edges) + 1} labels"
            )

    def label(self, value: Column) -> Column:
        """Return the label of the band containing ``value``."""
        band = when(value < self.edges[0], self.labels[0])
        for edge, label in zip(self.edges[1:], self.labels[1:]):
            band = band.when(value < edge, label)
        if self.null_label is not None:
            band = band.when(value.isNull(), self.null_label)
        return band.otherwise(self.labels[-1])


# Bands for the age and distance marts. Dashboards depend on these exact labels.
AGE_GROUPS = Bands((25, 35, 50), ("18-24", "25-34", "35-49", "50+"))
DISTANCE_BUCKETS = Bands((10, 50, 200), ("<10km", "10-50km", "50-200km", ">200km"))
