"""Deduplication that is reproducible and safe under key skew.

``dropDuplicates(keys)`` keeps an arbitrary row per key. ``keep_first`` keeps
the least row in a stated order (NULLs last), so reruns and other engines agree.
It is an aggregate, ``min(struct(order..., payload...))`` per key, which Spark
evaluates partially on the map side: a key holding a third of all rows sends
one row per input partition through the shuffle, never the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An order item is a column name (ascending) or (name, ascending: bool).
OrderItem = str | tuple[str, bool]


def _order_fields(df: DataFrame, order: Sequence[OrderItem]) -> list[Column]:
    fields: list[Column] = []
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in
               ("long", "integer", "short", "byte", "double", "float", "timestamp", "date")}
    for i, item in enumerate(order):
        name, asc = (item, True) if isinstance(item, str) else item
        c = F.col(name)
        fields.append(c.isNull().alias(f"_n{i}"))  # False < True: NULLs last
        if asc:
            fields.append(c.alias(f"_o{i}"))
        else:
            if name not in numeric:
                raise ValueError(f"descending order needs a numeric or time column: {name}")
            if df.schema[name].dataType.typeName() == "timestamp":
                c = F.unix_micros(c)
            elif df.schema[name].dataType.typeName() == "date":
                c = F.unix_date(c)
            fields.append((-c).alias(f"_o{i}"))
    return fields


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[OrderItem],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` tuple (NULL is a key value): the least by ``order``.

    Returns ``keys`` followed by ``columns`` (default: all other columns).
    """
    keys = list(keys)
    payload = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    # A column that orders ascending is in the struct as it is, so it isn't shuffled a second time.
    held = {item: f"_o{i}" for i, item in enumerate(order) if isinstance(item, str)}
    best = F.min(F.struct(*_order_fields(df, order), *[F.col(c).alias(c) for c in payload if c not in held]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col(f"_best.{held.get(c, c)}").alias(c) for c in payload]
    )


def count_distinct_rows(df: DataFrame, cols: Sequence[str], name: str = "n") -> DataFrame:
    """One row: the number of distinct ``cols`` tuples, NULL counting as a value.

    ``count(DISTINCT ...)`` would skip tuples containing NULL.
    """
    return df.select(*cols).distinct().agg(F.count(F.lit(1)).alias(name))
