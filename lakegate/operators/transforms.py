"""Projections, filters, routing, limits and simple counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def apply_mapping(df: DataFrame, mapping: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Select, rename and retype columns by ``(source, source_type, target, target_type)``.

    Unmapped columns are dropped; a value that does not convert becomes null (``try_cast``).
    """
    return df.select(*[_col(src).try_cast(dst_type).alias(dst) for src, _src_type, dst, dst_type in mapping])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key is null. Empty or all-space keys survive."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & _col(k).isNotNull()
    return df.where(cond)


def trim_all(df: DataFrame) -> DataFrame:
    """Remove leading and trailing space characters from every text column, in one projection.

    Only U+0020 is removed; tabs and other white space stay.
    """
    return df.select(
        *[
            F.trim(_col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else _col(f.name)
            for f in df.schema.fields
        ]
    )


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows for which ``predicate`` is true (null counts as false)."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def starts_with_pattern(column: Column, pattern: str) -> Column:
    """Case-sensitive regular-expression match anchored at the start of the text."""
    return column.rlike(f"^(?:{pattern})")


def route(df: DataFrame, groups: Mapping[str, Column], default: str | None = "default") -> dict[str, DataFrame]:
    """Apply named predicates independently; a row may land in several groups.

    The ``default`` group takes rows that match no predicate. Frames are lazy, so routing
    costs nothing until a group is written.
    """
    out = {name: filter_rows(df, pred) for name, pred in groups.items()}
    if default is not None:
        any_match = F.lit(False)
        for pred in groups.values():
            any_match = any_match | F.coalesce(pred, F.lit(False))
        out[default] = df.where(~any_match)
    return out


def restricted_view(
    df: DataFrame,
    grants: Mapping[str, Sequence[str] | str],
    principal: str,
    view_name: str | None = None,
) -> DataFrame:
    """Project only the columns granted to ``principal`` (``"*"`` grants all), in table order.

    A principal without a grant raises ``PermissionError``. With ``view_name`` the projection is
    registered as a temporary view. This is a convenience, not a security boundary.
    """
    if principal not in grants:
        raise PermissionError(f"principal {principal!r} has no grant on this table")
    granted = grants[principal]
    cols = list(df.columns) if granted == "*" else [c for c in df.columns if c in set(granted)]
    view = df.select(*[_col(c) for c in cols])
    if view_name:
        view.createOrReplaceTempView(view_name)
    return view


def head_rows(df: DataFrame, n: int = 10, order_by: Sequence[Column | str] = ()) -> DataFrame:
    """First ``n`` rows in ``order_by`` order (a top-k, planned as ``TakeOrderedAndProject``),
    or any ``n`` rows when no order is given."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def count_by(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` as ``cnt``; null is its own group. Falls back to
    :func:`count_all` when the column is absent."""
    if column not in df.columns:
        return count_all(df)
    return df.groupBy(_col(column)).agg(F.count(F.lit(1)).alias("cnt"))


def count_all(df: DataFrame) -> DataFrame:
    """One row with the number of rows as ``cnt``."""
    return df.agg(F.count(F.lit(1)).alias("cnt"))


