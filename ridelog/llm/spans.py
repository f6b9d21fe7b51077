"""Helpers for matched text spans: arrays of `kind`, `start` and `end`, in code point offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort (`start`, `rank`, `end`) spans and replace each rank with its kind from `kinds`."""

    def resolve_kind(span: Column) -> Column:
        kind = get(lit(list(kinds)), span["rank"]).alias("kind")
        return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    return transform(sort_array(spans), resolve_kind)


def span_report(spans_col: str, core_kinds: Sequence[str]) -> list[Column]:
    """Build report columns: a count per core kind, a digest of core spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    counts = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in core_kinds
    ]
    digest = sha2(_format_spans(filter_by_kind(*core_kinds)), 256).alias("base_sha256")
    return [*counts, digest, _format_spans(col(spans_col)).alias("spans")]


def _format_spans(spans: Column) -> Column:
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")
