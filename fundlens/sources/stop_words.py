"""The stop-word list, a small fixed table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stop_word_list(table: DataFrame, column: str = "word") -> list[str]:
    return sorted({r[0] for r in table.select(column).where(f"{column} IS NOT NULL").distinct().collect()})
