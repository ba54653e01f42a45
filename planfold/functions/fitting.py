"""Iterative proportional fitting (Deming and Stephan, 1940) of a small matrix stored in a row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fit_column_factors(
    rows: Column,
    columns: Column,
    row_targets: Column,
    column_targets: Column,
    sweeps: int,
) -> Column:
    """Return the scaling factor for each column of a positive matrix after `sweeps` iterations.

    The matrix is passed both as `rows` and as `columns`. Each iteration scales every column to
    its target, then every row to its target. Only the two factor vectors change between steps,
    so they are the only state accumulated; `fit_row` performs the final row step.
    """
    if sweeps < 1:
        raise ValueError("fitting needs at least one sweep")
    sweep = F.array(
        F.struct(columns.alias("lines"), column_targets.alias("targets")),
        F.struct(rows.alias("lines"), row_targets.alias("targets")),
    )
    steps = F.slice(F.flatten(F.array_repeat(sweep, sweeps)), 1, 2 * sweeps - 1)
    initial = F.array_repeat(F.lit(1.0), F.size(rows)).cast("array<double>")
    return F.aggregate(
        steps,
        initial,
        lambda factors, step: _scaling_factors(step["lines"], factors, step["targets"]),
    )


def fit_row(row: Column, column_factors: Column, target: Column) -> Column:
    """Apply the column factors to a matrix row and scale it to sum to `target`."""
    scale = target / _dot(row, column_factors)
    return F.zip_with(row, column_factors, lambda cell, factor: cell * factor * scale)


def scale_to_total(values: Column, targets: Column) -> Column:
    """Scale `values` proportionally so that their sum equals the sum of `targets`."""
    return F.transform(values, lambda value: value * _sum(targets) / _sum(values))


def _scaling_factors(vectors: Column, weights: Column, targets: Column) -> Column:
    return F.zip_with(
        vectors, targets, lambda vector, target: target / _dot(vector, weights)
    )


def _dot(left: Column, right: Column) -> Column:
    return _sum(F.zip_with(left, right, lambda x, y: x * y))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
