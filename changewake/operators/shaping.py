"""Reshaping DataFrames: flattening structs, adding expensive columns and combining summaries."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import StructType


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    Spark inlines a projected expression into every filter that references it, which would parse the
    same JSON many times. Generator output is never inlined.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten struct columns: ``metadata.page`` becomes ``metadata_page``.

    Some producers send a field both nested and flat; the deepest non-null value takes precedence.
    """
    paths_by_name = defaultdict(list)
    for path in _leaf_paths(df.schema):
        paths_by_name[separator.join(path)].append(path)
    return df.select(
        *(
            coalesce(*map(_column_path, sorted(paths, key=len, reverse=True))).alias(
                name
            )
            for name, paths in paths_by_name.items()
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_summaries(
    summaries: Iterable[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the full outer join of summaries that have one row per key, using a single shuffle."""
    unioned = union_by_name(summaries)
    metric_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(expr(f"max({name}) AS {name}") for name in metric_cols)
    )


def _leaf_paths(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(field.dataType, path)
        else:
            yield path


def _column_path(path: Sequence[str]) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in path)
