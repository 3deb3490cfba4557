"""Plain-Python statements of the JSON load rules, used as test oracles on
small inputs."""

from __future__ import annotations

import json
import math

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)


class _Num:
    def __init__(self, text, is_int):
        self.text, self.is_int = text, is_int


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def loads(text):
    return json.loads(
        text,
        parse_float=lambda s: _Num(s, False),
        parse_int=lambda s: _Num(s, True),
        object_pairs_hook=_no_duplicates,
    )


def objects_in(text):
    """The JSON values of a text holding values separated by white space."""
    dec = json.JSONDecoder(
        parse_float=lambda s: _Num(s, False),
        parse_int=lambda s: _Num(s, True),
        object_pairs_hook=_no_duplicates,
    )
    i, out, n = 0, [], len(text)
    while True:
        while i < n and text[i] in " \t\r\n":
            i += 1
        if i >= n:
            return out
        value, i = dec.raw_decode(text, i)
        out.append(value)


BAD = object()


def convert(value, dtype, numbers_only=False):
    """Converted value, or BAD."""
    if value is None:
        return None
    if dtype == "string":
        if isinstance(value, _Num):
            return value.text
        if isinstance(value, bool):
            return "true" if value else "false"
        if isinstance(value, (dict, list)):
            return BAD
        return value
    if isinstance(value, (bool, dict, list)):
        return BAD
    if dtype in ("int", "bigint"):
        lo, hi = INT32 if dtype == "int" else INT64
        if isinstance(value, _Num):
            f = float(value.text)
            if not math.isfinite(f) or f != int(f):
                return BAD
            n = int(value.text) if value.is_int else int(f)
        else:
            if numbers_only:
                return BAD
            try:
                n = int(value.strip())
            except ValueError:
                return BAD
        return n if lo <= n <= hi else BAD
    # whole units, truncated toward zero
    if isinstance(value, _Num):
        f = float(value.text)
    else:
        if numbers_only:
            return BAD
        try:
            f = float(value.strip())
        except ValueError:
            return BAD
    if not math.isfinite(f):
        return BAD
    n = int(f)
    return n if abs(n) < 10**18 else BAD
