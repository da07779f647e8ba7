"""Trip labels: 'A B' and 'from A to B' from a trip's start and end towns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.functions.text import concat_as_empty


def route_labels(trips: DataFrame, town_from: str = "town_from", town_to: str = "town_to") -> DataFrame:
    """Two labels per trip; a NULL town reads as empty text, its spaces stay."""
    return trips.select(
        concat_as_empty(F.col(town_from), F.lit(" "), F.col(town_to)).alias("trip_road"),
        concat_as_empty(F.lit("from "), F.col(town_from), F.lit(" to "), F.col(town_to)).alias("comment"))
