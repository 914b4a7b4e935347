"""Generic frame helpers: choosing columns by name rules, long/wide reshapes, stacking, period filters."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Columns:
    """A rule choosing columns by name: any of prefixes, substrings or a regular expression."""

    prefixes: tuple[str, ...] = ()
    contains: tuple[str, ...] = ()
    pattern: str | None = None

    def matches(self, name: str) -> bool:
        return (
            any(name.startswith(p) for p in self.prefixes)
            or any(s in name for s in self.contains)
            or (self.pattern is not None and re.search(self.pattern, name) is not None)
        )

    def pick(self, names: Iterable[str]) -> list[str]:
        return [n for n in names if self.matches(n)]


def select_measures(
    df: DataFrame,
    ids: Sequence[str] = (),
    keep: Columns | None = None,
    drop: Columns | None = None,
    zero_fill: Columns | None = None,
) -> DataFrame:
    """Keep, drop or zero-fill columns chosen by name rules; only the schema is inspected.

    ``ids`` are always kept first.  Without ``keep`` every other column is a
    candidate; ``drop`` removes matches; ``zero_fill`` replaces nulls by 0 in
    the matching kept columns.
    """
    others = [c for c in df.columns if c not in ids]
    chosen = keep.pick(others) if keep else others
    if drop:
        chosen = [c for c in chosen if not drop.matches(c)]
    fill = set(zero_fill.pick(chosen)) if zero_fill else set()
    return df.select(
        *ids, *[F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c) if c in fill else F.col(c) for c in chosen]
    )


def to_long(df: DataFrame, ids: Sequence[str], measures: Sequence[str], name: str = "name", value: str = "value") -> DataFrame:
    """Measures to (name, value) rows, keeping nulls; measures are cast to one type first."""
    types = {df.schema[m].dataType.simpleString() for m in measures}
    cast = "double" if len(types) > 1 else None
    src = df.select(*ids, *[(F.col(m).cast(cast) if cast else F.col(m)).alias(m) for m in measures])
    return src.unpivot(list(ids), list(measures), name, value)


def single_value(value: str | F.Column, where: str) -> F.Column:
    """The one value of a group, null or not; a group of several rows ends the job, naming ``where``."""
    error = F.raise_error(F.lit(f"several values for one {where}"))
    return F.when(F.count(F.lit(1)) > 1, error).otherwise(F.first(value))


def to_wide(df: DataFrame, ids: Sequence[str], names: str, values: str, headers: Sequence) -> DataFrame:
    """One column per header value (given, so the schema is known up front); absent cells are null.

    The pivot counts the values of each cell as it gathers them and refuses a second one.
    """
    return df.groupBy(*ids).pivot(names, list(headers)).agg(single_value(values, ", ".join([*ids, names])))


def stack(frames: Mapping[str, DataFrame] | Sequence[DataFrame], tag: str | None = None) -> DataFrame:
    """Append frames by column name, keeping duplicates and filling absent columns with null.

    With a mapping and ``tag``, each frame's key is added as column ``tag``.
    """
    items = list(frames.items()) if isinstance(frames, Mapping) else [(None, f) for f in frames]
    out = None
    for key, frame in items:
        if tag is not None:
            frame = frame.select(F.lit(key).alias(tag), *frame.columns)
        out = frame if out is None else out.unionByName(frame, allowMissingColumns=True)
    if out is None:
        raise ValueError("nothing to stack")
    return out
