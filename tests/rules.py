"""Plain-Python statements of the parsing rules, used as brute-force references.

They read one payload at a time with the standard library and share no code
with the Spark implementation.
"""

from __future__ import annotations

import json
import re

NULL = None


def _requote(text: str) -> str:
    """Turn single-quoted strings into double-quoted ones with a small state machine."""
    out, i, n = [], 0, len(text)
    while i < n:
        c = text[i]
        if c in "\"'":
            quote, j, buf = c, i + 1, []
            while j < n and text[j] != quote:
                if text[j] == "\\" and j + 1 < n:
                    if quote == "'" and text[j + 1] == "'":
                        buf.append("'")
                    else:
                        buf.append(text[j:j + 2])
                    j += 2
                    continue
                buf.append('\\"' if (quote == "'" and text[j] == '"') else text[j])
                j += 1
            out.append('"' + "".join(buf) + ('"' if j < n else ""))
            i = j + 1
            continue
        out.append(c)
        i += 1
    return "".join(out)


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _bind(obj: dict, fields):
    row = []
    for name, kind in fields:
        v = obj.get(name)
        if kind == "string":
            row.append(_text(v))
        elif kind == "bigint":
            ok = isinstance(v, int) and not isinstance(v, bool) and -2 ** 63 <= v < 2 ** 63
            row.append(v if ok else None)
        elif kind == "array<string>":
            row.append(tuple(_text(e) for e in v) if isinstance(v, list) else None)
        else:
            raise ValueError(kind)
    return tuple(row)


def json_rows(payload: bytes, fields) -> list[tuple]:
    """Rows one JSON payload gives under ``fields`` [(name, type)]."""
    text = payload.decode("utf-8", "replace")
    if not text.strip():
        return []
    null = tuple([None] * len(fields))
    try:
        t = _requote(text)
        start = len(t) - len(t.lstrip())
        value, _ = json.JSONDecoder().raw_decode(t, start)
    except (ValueError, RecursionError):
        return [null]
    if isinstance(value, dict):
        return [_bind(value, fields)]
    if isinstance(value, list) and all(isinstance(e, (dict, type(None))) for e in value):
        return [_bind(e, fields) if e is not None else null for e in value]
    return [null]


def _csv_fields(text: str) -> list[str]:
    out, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i, buf = i + 1, []
            while i < n:
                if text[i] == "\\" and i + 1 < n and text[i + 1] == '"':
                    buf.append('"')
                    i += 2
                elif text[i] == '"':
                    i += 1
                    break
                else:
                    buf.append(text[i])
                    i += 1
            while i < n and text[i] != ",":
                buf.append(text[i])
                i += 1
            out.append("".join(buf))
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            out.append(text[i:j])
            i = j
        if i >= n:
            return out
        i += 1
        if i >= n:
            out.append("")
            return out


def csv_rows(payload: bytes, fields) -> list[tuple]:
    """Rows one CSV payload gives under ``fields`` [(name, type)], bound by position."""
    text = payload.decode("utf-8", "replace")
    if not text.strip():
        return []
    values = _csv_fields(re.sub(r"[\r\n]+\Z", "", text))
    row = []
    for i, (_, kind) in enumerate(fields):
        v = values[i] if i < len(values) else None
        if v is None or v == "":
            row.append(None)
        elif kind == "string":
            row.append(v)
        else:
            ok = re.fullmatch(r"[+-]?\d+", v) and -2 ** 63 <= int(v) < 2 ** 63
            row.append(int(v) if ok else None)
    return [tuple(row)]


ISO_SECONDS = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})")


def iso_instant(text):
    """UTC instant (naive) of ``yyyy-MM-ddTHH:mm:ss`` plus ``Z`` or an offset; None otherwise."""
    import datetime as dt

    if text is None:
        return None
    m = ISO_SECONDS.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, off = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    if off == "Z":
        return local
    sign = 1 if off[0] == "+" else -1
    delta = dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return local - sign * delta


QUERY_LOG_FIELDS = [
    ("authorization", "string"), ("breadcrumb", "string"), ("documentversion", "bigint"),
    ("environmentName", "string"), ("host", "array<string>"), ("requestUriQuery", "string"),
    ("requestUriStem", "string"), ("skuid", "bigint"), ("styleid", "bigint"), ("timeStamp", "string"),
    ("traceContext", "string"), ("userId", "string"),
]
FLAT_QUERY_LOG_FIELDS = [(n, "string" if n == "host" else t) for n, t in QUERY_LOG_FIELDS]
