"""Schema inference from one record sample, as a per-row helper.

Follows Spark's JSON inference rules (see ``landfall.operators.schema``).  The
module is pickled by value into Spark's Python workers, so the vectorised
inference runs on executors whether or not the package is installed there.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_DECIMAL_DIGITS = 38


_STRING_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|\'((?:[^\'\\]|\\.)*)\'', re.S)


def _double_quote(text: str) -> str:
    """Rewrite single-quoted JSON strings as double-quoted ones."""

    def repl(m: re.Match) -> str:
        inner = m.group(1)
        if inner is None:
            return m.group(0)
        out, i = [], 0
        while i < len(inner):
            ch = inner[i]
            if ch == "\\" and i + 1 < len(inner):
                nxt = inner[i + 1]
                out.append("'" if nxt == "'" else ch + nxt)
                i += 2
                continue
            out.append('\\"' if ch == '"' else ch)
            i += 1
        return '"' + "".join(out) + '"'

    return _STRING_TOKEN.sub(repl, text)


class _Num:
    """A JSON number kept as its text so integer width can be judged exactly."""

    __slots__ = ("text", "integral")

    def __init__(self, text: str, integral: bool):
        self.text, self.integral = text, integral


def _load_object(text: str):
    try:
        value = json.loads(
            _double_quote(text),
            parse_int=lambda s: _Num(s, True),
            parse_float=lambda s: _Num(s, False),
            parse_constant=lambda s: _Num(s, False),
        )
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


_NULL = ("null",)
_STRING = ("string",)
_LONG = ("bigint",)
_DOUBLE = ("double",)
_BOOL = ("boolean",)


def _infer(value):
    if value is None:
        return _NULL
    if isinstance(value, bool):
        return _BOOL
    if isinstance(value, str):
        return _STRING
    if isinstance(value, _Num):
        if not value.integral:
            return _DOUBLE
        digits = len(value.text.lstrip("+-"))
        if -(2 ** 63) <= int(value.text) < 2 ** 63:
            return _LONG
        return ("decimal", digits) if digits <= MAX_DECIMAL_DIGITS else _DOUBLE
    if isinstance(value, list):
        elem = _NULL
        for v in value:
            elem = _merge(elem, _infer(v))
        return ("array", elem)
    fields = {k: _infer(v) for k, v in value.items()}
    return ("struct", tuple(sorted(fields.items())))


def _merge(a, b):
    if a == b:
        return a
    if a == _NULL:
        return b
    if b == _NULL:
        return a
    kinds = {a[0], b[0]}
    if kinds <= {"bigint", "double", "decimal"}:
        if "double" in kinds:
            return _DOUBLE
        da = a[1] if a[0] == "decimal" else 20
        db = b[1] if b[0] == "decimal" else 20
        return ("decimal", min(max(da, db), MAX_DECIMAL_DIGITS))
    if a[0] == b[0] == "array":
        return ("array", _merge(a[1], b[1]))
    if a[0] == b[0] == "struct":
        merged = dict(a[1])
        for k, t in b[1]:
            merged[k] = _merge(merged[k], t) if k in merged else t
        return ("struct", tuple(sorted(merged.items())))
    return _STRING


def _render(t) -> str | None:
    """Spark type string of an inferred type; None when it canonicalises away."""
    kind = t[0]
    if kind == "null":
        return "string"
    if kind == "decimal":
        return f"decimal({t[1]},0)"
    if kind == "array":
        inner = _render(t[1])
        return None if inner is None else f"array<{inner}>"
    if kind == "struct":
        parts = []
        for name, ft in t[1]:
            rendered = _render(ft)
            if name and rendered is not None:
                parts.append(f"{name}:{rendered}")
        return f"struct<{','.join(parts)}>" if parts else None
    return kind


def sample_fields(sample: str | None) -> list[tuple[str, str]] | None:
    """Top-level (name, type) pairs of a sample, in schema order.

    Returns None when the sample is not exactly one JSON object (single quotes
    allowed, trailing whitespace only).  A valid object whose fields all drop
    out gives an empty list.
    """
    if sample is None or not sample.strip():
        return None
    obj = _load_object(sample)
    if obj is None:
        return None
    out = []
    for name, t in sorted({k: _infer(v) for k, v in obj.items()}.items()):
        rendered = _render(t)
        if name and rendered is not None:
            out.append((name, rendered))
    return out


FIELD_LIST_TYPE = T.ArrayType(T.StructType([
    T.StructField("field_name", T.StringType()),
    T.StructField("field_type", T.StringType()),
]))


@F.pandas_udf(FIELD_LIST_TYPE)
def fields_udf(samples: pd.Series) -> pd.Series:
    def one(s):
        fields = sample_fields(s)
        return None if fields is None else [{"field_name": n, "field_type": t} for n, t in fields]

    return samples.map(one)




# Ship this module's code with the UDF instead of importing it on executors.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
