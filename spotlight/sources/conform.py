"""Deliveries with renamed, reordered or absent columns, read into a declared schema.

Every column of the schema has a list of wanted names. A delivered column that equals one of
them is taken first, then one that contains it, so ``feed_spend_str`` or ``COST TOTAL`` still
finds its place. Which column served which is a result of its own, to be kept with the load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT = "delivery string, column string, served_by string, position int, found string"


def match_columns(delivered: Sequence[str], wanted: Mapping[str, Sequence[str]]) -> dict[str, tuple[int, str] | None]:
    """For each wanted column the place of the delivered one that serves it, and how it was found.

    The first column equal to a name wins, ignoring case and outer spaces; if there is none, the
    first one that contains a name. Earlier names go first. Blank names match nothing.
    """
    tidy = [name.strip().lower() for name in delivered]
    tests = {"name": str.__eq__, "part of name": str.__contains__}

    def serving(names: Sequence[str]) -> tuple[int, str] | None:
        for how, test in tests.items():
            for name in filter(None, (n.strip().lower() for n in names)):
                for place, column in enumerate(tidy):
                    if test(column, name):
                        return place, how
        return None

    return {column: serving(names) for column, names in wanted.items()}


def wanted_names(schema: T.StructType, synonyms: Mapping[str, Sequence[str]] | None = None) -> dict[str, list[str]]:
    """Each column's own name, then its synonyms."""
    return {field.name: [field.name, *(synonyms or {}).get(field.name, ())] for field in schema}


def as_struct(schema: str | T.StructType) -> T.StructType:
    return T.StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform(
    delivery: DataFrame,
    schema: str | T.StructType,
    synonyms: Mapping[str, Sequence[str]] | None = None,
    fill: Mapping[str, object] | None = None,
) -> DataFrame:
    """``delivery`` with the columns of ``schema`` in its order and types.

    Columns that aren't delivered are null; so are values that don't have the declared type.
    ``fill`` has values for nulls. Delivered columns that nothing wants are dropped.
    """
    schema = as_struct(schema)
    served = match_columns(delivery.columns, wanted_names(schema, synonyms))
    # By place, as delivered names may differ in case only or hold dots.
    placed = delivery.toDF(*(f"_{k}" for k in range(len(delivery.columns))))

    def column(field: T.StructField):
        found = served[field.name]
        if found is None:
            value = F.lit(None).cast(field.dataType)
        elif placed.schema[found[0]].dataType == field.dataType:
            value = F.col(f"_{found[0]}")
        else:
            value = F.col(f"_{found[0]}").try_cast(field.dataType)
        if fill and field.name in fill:
            value = F.coalesce(value, F.lit(fill[field.name]).cast(field.dataType))
        return value.alias(field.name)

    return placed.select(*map(column, schema))


def conform_all(deliveries: Mapping[str, DataFrame], schema: str | T.StructType, synonyms: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """All rows of several deliveries under one schema."""
    return reduce(DataFrame.unionAll, (conform(d, schema, synonyms) for d in deliveries.values()))


def column_report(
    spark: SparkSession,
    deliveries: Mapping[str, DataFrame],
    schema: str | T.StructType,
    synonyms: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """One row per delivery and declared column: what served it, null if it was absent."""
    rows = []
    for name, delivery in deliveries.items():
        for column, found in match_columns(delivery.columns, wanted_names(as_struct(schema), synonyms)).items():
            place, how = found or (None, "absent")
            rows.append((name, column, None if place is None else delivery.columns[place], place, how))
    return spark.createDataFrame(rows, REPORT)
