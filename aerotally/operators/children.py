"""Prefilter a large child table by the keys of selected parent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.skew import prefilter_by_keys
from aerotally.sources.dataset import Dataset
from aerotally.sources.schema import TABLES


def prefilter_child_rows(
    data: Dataset, table: str, foreign_key: str, parents: DataFrame, *columns: str
) -> DataFrame:
    """Return a deduplicated superset of the rows whose ``foreign_key`` references ``parents``.

    The result has the table's key, the foreign key and ``columns``. It may include false positives,
    so callers must still join it to the parents. Most non-matching rows are dropped before the
    deduplication shuffle: a range filter on the parent keys (which increase over time) is always
    applied, and a key filter is added if the parents are sparse within that range.
    """
    (parent_table,) = (
        field.parent for field in TABLES[table].references if field.name == foreign_key
    )
    parent_keys = parents.select(TABLES[parent_table].key).toDF(foreign_key)
    key_count, min_key, max_key = parent_keys.agg(
        F.count("*"), F.min(foreign_key), F.max(foreign_key)
    ).head()
    rows = data.scan(table).select(
        *dict.fromkeys([*TABLES[table].key, foreign_key, *columns])
    )
    rows = rows.where(F.col(foreign_key).between(min_key, max_key))
    if key_count and key_count < (max_key - min_key) / 2:
        rows = prefilter_by_keys(rows, parent_keys, [foreign_key], key_count)
    return data.without_copies(table, rows)
