"""Reading and patching JSON documents stored as text.

Spark has no JSON setter, and a round trip through a struct drops every key
the struct does not declare. A patch therefore opens each level on its
path as ``map<string, variant>``, replaces one entry, and closes the level
again with ``to_variant_object``; every other key, value and nesting level
survives. Key order and number spelling may change, so patched documents
should be compared as parsed values, not as text.

Variants can't hold numbers beyond 38 digits or the range of a double, nor
repeated keys. The few documents that may have them are patched as text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from json.decoder import scanstring

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT = "map<string,variant>"


def is_json_object(doc: Column) -> Column:
    """True when ``doc`` is one well-formed JSON object and nothing else.

    The key scan alone stops at the end of the first object. As the only
    element of an array and the only value of a wrapping object, the text
    can't be followed by anything.
    """
    alone = F.json_array_length(F.concat(F.lit("["), doc, F.lit("]"))) == 1
    wrapped = F.json_object_keys(F.concat(F.lit('{"w":'), doc, F.lit("}"))) == F.array(F.lit("w"))
    return F.coalesce(F.json_object_keys(doc).isNotNull() & alone & wrapped, F.lit(False))


def json_text(doc: Column, key: str) -> Column:
    """A top-level field as text; NULL when absent, JSON null, or ``doc`` is not an object.

    Strings come back unescaped; numbers, booleans, objects and arrays as
    their JSON text.
    """
    return F.when(is_json_object(doc), F.get_json_object(doc, f"$.{key}"))


def json_path_text(doc: Column, path: Sequence[str]) -> Column:
    """A nested field as text; NULL when any level is absent, null or not an object, or ``doc`` isn't one object."""
    return F.when(is_json_object(doc), F.get_json_object(doc, "$." + ".".join(path)))


def json_string(value: Column) -> Column:
    """A text value as a JSON string (quotes and backslashes escaped)."""
    return F.to_json(value.cast("string").cast("variant"))


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", OBJECT)


def _replace(obj: Column, key: str, value: Column) -> Column:
    """``obj`` with ``key`` set to ``value``; other entries kept."""
    kept = F.map_filter(obj, lambda k, _: k != F.lit(key))
    return F.map_concat(kept, F.create_map(F.lit(key), value))


# Digits or exponents that a variant may round; a match within a string costs time, nothing else.
_LARGE_NUMBER = r"[0-9][0-9.]{37,}|[0-9][eE][+-]?[0-9]{3,}"
_SPACE = re.compile(r"[ \t\n\r]*")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers stay text, since only their places matter.
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_no_constant)


def _members(text: str, start: int) -> Iterator[tuple[str, int, int]]:
    """Key and place of the value of every member of the valid JSON object at ``start``."""

    def skip(at: int) -> int:
        return _SPACE.match(text, at).end()

    at = skip(start + 1)
    while text[at] == '"':
        key, at = scanstring(text, at + 1)
        begin = skip(skip(at) + 1)
        end = _DECODER.raw_decode(text, begin)[1]
        yield key, begin, end
        at = skip(end)
        at = skip(at + 1) if text[at] == "," else at


def _edits(text: str, start: int, path: Sequence[str], value: str) -> Iterator[tuple[int, int, str]]:
    """Places to replace so that ``path`` below the value at ``start`` is ``value``, in order."""
    if text[start] != "{":
        return
    members = list(_members(text, start))
    same = [(begin, end) for key, begin, end in members if key == path[0]]
    if len(path) > 1:
        for begin, _ in same:
            yield from _edits(text, begin, path[1:], value)
    elif same:
        yield from ((begin, end, value) for begin, end in same)
    else:
        yield start + 1, start + 1, json.dumps(path[0]) + ":" + value + ("," if members else "")


def set_in_text(text: str, path: Sequence[str], value: str) -> str:
    """``text`` with every value at ``path`` replaced by the JSON text ``value``; all else stays as written.

    Text that is not JSON, or nested too deeply to be read, is returned unchanged.
    """
    try:
        _DECODER.decode(text)
    except (ValueError, RecursionError):
        return text
    parts, done = [], 0
    for begin, end, new in _edits(text, _SPACE.match(text).end(), path, value):
        parts += [text[done:begin], new]
        done = end
    return "".join([*parts, text[done:]])


def json_set(doc: Column, path: Sequence[str], value: Column) -> Column:
    """Set ``path`` in a JSON object document to ``value`` (a text value, stored as a JSON string).

    A missing last key is added and an existing one replaced, everywhere if
    it is repeated. When a parent on the path is absent, JSON null or not an
    object, the document is returned unchanged. A NULL ``value`` gives NULL.
    """
    if not path:
        raise ValueError("empty path")
    root = F.try_parse_json(doc)
    levels = [_as_object(root)]
    for key in path[:-1]:
        levels.append(_as_object(F.try_element_at(levels[-1], F.lit(key))))
    new: Column = F.to_variant_object(_replace(levels[-1], path[-1], value.cast("string").cast("variant")))
    for key, parent in zip(reversed(path[:-1]), reversed(levels[:-1])):
        new = F.to_variant_object(_replace(parent, key, new))
    parents_ok = F.lit(True)
    for lvl in levels:
        parents_ok = parents_ok & lvl.isNotNull()

    @F.pandas_udf("string")
    def as_text(docs: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([None if d is None or v is None else set_in_text(d, path, v) for d, v in zip(docs, values, strict=True)], dtype=object)

    patched = as_text(F.when(root.isNull() | doc.rlike(_LARGE_NUMBER), doc), json_string(value))
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(patched.isNotNull(), patched)
        .when(parents_ok, F.to_json(new))
        .otherwise(doc)
    )
