"""Observation tables exported from a database that wrote missing values as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

#: Keys of the store, which are never missing.
KEYS = ("city_prefix", "batch_key")


def legacy_values(rows: DataFrame) -> DataFrame:
    """Rows with real nulls for missing text, empty lists for missing links, and the poll's own day.

    The rules follow from the table's schema: in text columns but the keys, exactly ``'NULL'`` means missing (other
    spellings and ``''`` are values); a list of texts that is null or holds a single null means none; ``poll_day`` is
    the day of ``georss_date``.  No row is dropped, and cleaning clean rows changes nothing.
    """
    clean = {"poll_day": F.to_date("georss_date")}
    for f in rows.schema:
        value = F.col(f.name)
        if isinstance(f.dataType, StringType) and f.name not in KEYS:
            clean[f.name] = F.when(value != "NULL", value)
        elif f.dataType == ArrayType(StringType()):
            none = value.isNull() | ((F.size(value) == 1) & value[0].isNull())
            clean[f.name] = F.when(none, F.array().cast("array<string>")).otherwise(value)
    return rows.withColumns(clean)
