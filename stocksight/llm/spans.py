"""Labelled character spans of a text: ordering, rendering and masking."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

Span = tuple[str, int, int]

SPANS = T.ArrayType(
    T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType())
)


def to_arrow(found: list[list[Span]]) -> pa.Array:
    """One list of spans for each text."""
    struct = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    rows = [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found]
    return pa.array(rows, pa.list_(struct))


def only(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans of the given kinds, in their order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count(spans: Column, kind: str) -> Column:
    return F.size(only(spans, [kind])).cast("long")


def rendered(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def mask(text: str, spans: list[tuple[int, int]], label: str) -> str:
    """Replace every maximal stretch covered by spans (start, end) with ``label``."""
    parts, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], label]
        at = max(at, end)
    return "".join([*parts, text[at:]])
