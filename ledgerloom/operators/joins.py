"""Join helpers: column updates from a change set, null-safe lookup keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_from(target: DataFrame, changes: DataFrame, key: str | list[str],
                columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of the target rows that have a change row, NULLs included.

    ``changes`` holds at most one row per key.  Unlike ``coalesce`` this copies
    a NULL from the change set, which is what an SQL ``UPDATE ... FROM`` does.
    Rows without a change keep every value.  One left join on the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    marked = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns],
                            F.lit(True).alias("_matched"))
    joined = target.join(marked, keys, "left")
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def spread_nulls(key: Column, unique: Column) -> Column:
    """A join key whose NULLs become distinct negative values.

    A left join on a mostly NULL key sends every NULL row to one reducer; giving
    each such row its own negative value (derived from a unique id)
    spreads them evenly and still matches nothing on the positive-id side.
    """
    return F.coalesce(key, -F.lit(1) - F.abs(unique))


def changed(old: Column, new: Column) -> Column:
    """True when the values differ, NULL counted as a value."""
    return ~old.eqNullSafe(new)
