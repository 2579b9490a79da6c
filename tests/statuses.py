"""Expected status of a JSON card message, stated apart from the library's own decoder."""

from __future__ import annotations

import json


class Pairs(list):
    """A JSON object as its (name, value) pairs, repeated names included."""


def _repeats(value) -> bool:
    if isinstance(value, Pairs):
        names = [name for name, _ in value]
        return len(set(names)) < len(names) or any(_repeats(v) for _, v in value)
    return isinstance(value, list) and any(map(_repeats, value))


def expected_status(payload, layout, key="HPAN") -> str:
    if payload is None:
        return "null_payload"
    try:
        value = json.loads(payload, object_pairs_hook=Pairs, parse_constant=int)  # int refuses NaN and Infinity
    except ValueError:
        return "not_json"
    if _repeats(value):
        return "not_json"
    if not isinstance(value, Pairs):
        return "not_object"
    given = {name: v for name, v in value if v is not None}
    bits = {"int": 31, "long": 63}
    for field in layout.fields:
        v = given.get(field.name)
        if v is None:
            continue
        if field.type == "string":
            fits = isinstance(v, str)
        else:
            fits = type(v) is int and -(1 << bits[field.type]) <= v < 1 << bits[field.type]
        if not fits:
            return "type"
    if key not in given:
        return "null_key"
    if any(not field.nullable and field.name not in given for field in layout.fields):
        return "missing"
    return "ok" if given[key] else "empty_key"
