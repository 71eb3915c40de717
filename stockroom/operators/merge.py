"""Keyed loading: drop rows with missing keys, keep the last row per key, and upsert.

Keys compare as exact text: '17', ' 17', '17.0' and '017' are four keys. "Last" follows a
load order given as columns (for landed rows: run date, batch id, file, row).

The new rows are cut to the last row per key with ``row_number() == 1``, which Spark
plans with a partial group limit before the shuffle, so a key repeated many times (a hot
user, a re-sent batch) is cut down on the map side. The stored table is then anti-joined
with the new keys and the new rows are added.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def require_columns(df: DataFrame, cols: list[str], what: str = "key") -> None:
    missing = [c for c in cols if c not in df.columns]
    if not cols:
        raise ValueError(f"an empty {what} is not allowed")
    if missing:
        raise ValueError(f"{what} columns {missing} are not columns of {df.columns}")


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows with a NULL or empty key part. Whitespace-only parts are valid keys."""
    require_columns(df, keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull() & (F.col(k).cast("string") != F.lit(""))
    return df.where(cond)


def dedupe_last_wins(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the last row per key in ``order`` (all columns kept, nothing merged)."""
    require_columns(df, keys)
    w = Window.partitionBy(*keys).orderBy(*[c.desc() for c in _cols(order)])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def evolve_columns(target_cols: list[str] | None, batch_cols: list[str],
                   auto_add_columns: bool = True) -> list[str]:
    """The target's column list after a batch: the first load defines it; later, new
    columns are appended in batch order, or ignored with a warning. Columns never move."""
    if target_cols is None:
        return list(batch_cols)
    lower = {c.lower() for c in target_cols}
    new = [c for c in batch_cols if c.lower() not in lower]
    if new and not auto_add_columns:
        log.warning("ignoring new columns %s (auto_add_columns is off)", new)
        return list(target_cols)
    return list(target_cols) + new


def stored_spelling(batch: DataFrame, target_cols: list[str]) -> DataFrame:
    """The batch with each column that a table has in another case named as the table has it."""
    stored = {c.lower(): c for c in target_cols}
    names = [stored.get(c.lower(), c) for c in batch.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"columns {batch.columns} differ only in case")
    return batch.toDF(*names)


def upsert(target: DataFrame | None, batch: DataFrame, keys: list[str], order: list,
           auto_add_columns: bool = True) -> DataFrame:
    """Insert new keys and replace the whole row of existing ones; never delete.

    ``batch`` may hold several rows per key; the last in ``order`` wins. Order columns
    given by name (the lineage) are not stored in the table. An existing row is replaced
    whole, so a NULL or absent column in the winning batch row erases the old value.
    Running the same batch again gives the same table.

    Only the batch is shuffled to pick its last rows. The stored table is anti-joined
    with the batch's keys: adaptive execution broadcasts those keys when they are small,
    so a small batch merged into a large table scans it without shuffling it, and falls
    back to a sort-merge join (split for skewed keys) when the batch is large.
    """
    require_columns(batch, keys)
    order_names = {c for c in order if isinstance(c, str)}
    data_cols = [c for c in batch.columns if c not in order_names]
    latest = dedupe_last_wins(batch, keys, order).select(*data_cols)
    if target is None:
        return latest
    require_columns(target, keys)
    latest = stored_spelling(latest, target.columns)
    data_cols = latest.columns
    columns = evolve_columns(target.columns, data_cols, auto_add_columns)
    kept = target.join(latest.select(*keys), keys, "left_anti")
    new = latest.select(*[c for c in data_cols if c in columns])
    return kept.unionByName(new, allowMissingColumns=True).select(*columns)


def replace_by_keys(target: DataFrame, batch: DataFrame, replace_keys: list[str]) -> DataFrame:
    """Drop every target row whose replace key occurs in the batch, then add the batch.

    The batch's distinct replace keys are computed with a map-side partial aggregate, so a
    hot replace key collapses before the shuffle; the anti join is broadcast by adaptive
    execution when those keys are small and falls back to a skew-aware sort-merge join.
    """
    batch = stored_spelling(batch, target.columns)
    require_columns(batch, replace_keys, "replace key")
    require_columns(target, replace_keys, "replace key")
    present = batch.select(*replace_keys).distinct()
    kept = target.join(present, replace_keys, "left_anti")
    cols = [c for c in target.columns]
    return kept.unionByName(batch.select(*[c for c in batch.columns if c in cols]),
                            allowMissingColumns=True).select(*cols)


def star_except(df: DataFrame, *cols: str) -> DataFrame:
    """Every column but the listed ones, in their order (``SELECT * EXCEPT``)."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"columns {unknown} are not columns of {df.columns}")
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in cols])
