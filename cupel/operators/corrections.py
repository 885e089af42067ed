"""Correct misspelt values in categorical columns by fuzzy matching against the allowed values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import column
from cupel.operators.profiling import find_nonconforming_values

MAX_EDIT_DISTANCE = 2


def find_closest_match(
    value: Column, choices: Sequence[str], max_edits: int = MAX_EDIT_DISTANCE
) -> Column:
    """Return the entry of ``choices`` with the smallest edit distance to ``value``.

    Case and spaces around ``value`` are ignored. The result is null if no entry is within
    ``max_edits`` or if there is a tie.
    """
    normalized = F.lower(F.trim(value))
    # With a threshold, levenshtein returns -1 when it is exceeded and stays cheap on very long values.
    distances = [
        F.levenshtein(normalized, F.lit(choice.lower()), max_edits)
        for choice in choices
    ]
    bounded_distances = [F.nullif(distance, F.lit(-1)) for distance in distances]
    min_distance = F.array_min(F.array(*bounded_distances))
    closest_matches = F.array_compact(
        F.array(
            *(
                F.when(distance == min_distance, choice)
                for distance, choice in zip(bounded_distances, choices)
            )
        )
    )
    return F.when(F.size(closest_matches) == 1, closest_matches[0])


def suggest_corrections(
    df: DataFrame, allowed_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each value outside ``allowed_values`` with its row count and suggested correction."""
    invalid_df = find_nonconforming_values(
        df, {name: column(name).isin(*allowed_values[name]) for name in allowed_values}
    )
    suggestions = (
        F.when(
            F.col("column_name") == name,
            find_closest_match(F.col("offending_value"), choices),
        )
        for name, choices in allowed_values.items()
    )
    return invalid_df.withColumn("suggested_value", F.coalesce(*suggestions))


def apply_corrections(
    df: DataFrame, allowed_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Apply the suggested corrections to ``df``. Values without a suggestion are left unchanged."""

    def correct_value(value: Column, choices: Sequence[str]) -> Column:
        return F.coalesce(
            F.when(~value.isin(*choices), find_closest_match(value, choices)), value
        )

    return df.withColumns(
        {
            name: correct_value(column(name), allowed_values[name])
            for name in allowed_values
        }
    )
