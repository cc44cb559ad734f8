"""Keeps columns that a table brings along apart from those an operator adds or uses inside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _names(docs: DataFrame, needed: tuple[str, ...]) -> list[str]:
    return [c if c in needed else f"extra_column_{i}" for i, c in enumerate(docs.columns)]


def set_aside(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` with all but the needed columns under names that nothing else has."""
    return docs.toDF(*_names(docs, needed))


def restore(changed: DataFrame, docs: DataFrame, needed: tuple[str, ...], *results: str) -> DataFrame:
    """The columns of ``docs`` under their own names, then the results; a column of ``docs`` with a result's name gives way."""
    taken = {r.lower() for r in results}
    own = [F.col(new).alias(old) for new, old in zip(_names(docs, needed), docs.columns) if old.lower() not in taken]
    return changed.select(*own, *results)
