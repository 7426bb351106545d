"""Column-name rules shared by the loaders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


class ColumnNameCollision(ValueError):
    """Two source names normalise to the same column name."""


def normalize_name(name: str) -> str:
    """Lower-case; each space and '/' becomes '_'; nothing is trimmed."""
    return name.lower().replace(" ", "_").replace("/", "_")


def normalize_name_column(c: Column | str) -> Column:
    """The same rule as :func:`normalize_name`, as a Spark expression."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(F.lower(col), " /", "__")


def normalized_names(names: Iterable[str]) -> list[str]:
    """Normalise a header, raising :class:`ColumnNameCollision` on duplicates."""
    out: list[str] = []
    seen: dict[str, str] = {}
    for raw in names:
        norm = normalize_name(raw)
        if norm in seen:
            raise ColumnNameCollision(f"columns {seen[norm]!r} and {raw!r} both normalise to {norm!r}")
        seen[norm] = raw
        out.append(norm)
    return out


def is_blank(c: Column | str) -> Column:
    """NULL, or empty after trimming spaces."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (F.trim(col) == "")
