"""Schema discovery for JSON of unknown structure: extract leaf paths, types and values."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketmill.runtime import register_pickle_by_value

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_TOKEN = re.compile(rf"{_STRING}|{_NUMBER}|true|false|null|[^ \t\n\r]")
_TOKEN_TYPES = {"true": "boolean", "false": "boolean", "null": "null", "[": "array"}

register_pickle_by_value(__name__)


def json_skeleton(text: Column) -> Column:
    """Replace every JSON string value with an empty string and every number with 0. Invalid JSON stays invalid.

    Each match is anchored to the end of the previous one, so a quote inside a string is never read as an opening quote.
    """
    prefix_pattern = rf'\G((?:[^"]++|{_STRING}[ \t\n\r]*+:)*+)'
    without_strings = F.regexp_replace(text, prefix_pattern + _STRING, '$1""')
    return F.regexp_replace(
        without_strings, rf'\G((?:[^"0-9-]++|{_STRING})*+){_NUMBER}', r"$1\0 "
    )


@dataclass(slots=True)
class _JsonNode:
    """A JSON value as a range of tokens. ``children`` is keyed by object key or array index."""

    json_type: str
    start: int
    end: int
    children: dict = field(default_factory=dict)


def _infer_json_type(token: str) -> str:
    if token[-1] in "0123456789":
        return "number"
    return (
        "string"
        if token[0] == '"' and len(token) > 1
        else "object" if token == "{" else _TOKEN_TYPES[token]
    )


def _parse_tokens(tokens: list[str]) -> _JsonNode:
    """Parse with a stack to avoid the recursion limit. A duplicate key takes its last value and position."""
    root, stack, pos = {}, [], 0
    container, key = root, ""
    while True:
        container.pop(key, None)
        container[key] = node = _JsonNode(
            _infer_json_type(tokens[pos]), pos, pos := pos + 1
        )
        if just_opened := node.json_type in ("object", "array"):
            stack.append(("}" if node.json_type == "object" else "]", node))
        while stack and tokens[pos] == stack[-1][0]:
            just_opened, pos = False, pos + 1
            stack.pop()[1].end = pos
        if not stack and pos == len(tokens):
            return root[""]
        if not just_opened:
            pos = tokens.index(",", pos, pos + 1) + 1
        closing_token = stack[-1][0]
        container = stack[-1][1].children
        key = len(container)
        if closing_token == "}":
            key = json.loads(tokens[pos])
            pos = tokens.index(":", pos + 1, pos + 2) + 1
            if not isinstance(key, str):
                raise ValueError("A key must be a string.")


def _replace_invalid_unicode(text: str) -> str:
    return text.encode(errors="replace").decode()


def _parse_object(tokens: list[str]) -> _JsonNode | None:
    try:
        node = _parse_tokens(tokens)
    except (LookupError, ValueError):
        return None
    return node if node.json_type == "object" else None


def _iter_leaves(root: _JsonNode) -> Iterator[tuple[str, _JsonNode]]:
    """Yield ``(path, node)`` for each leaf of an object, in document order."""
    stack = list(reversed(root.children.items()))
    while stack:
        path, node = stack.pop()
        if node.json_type == "object":
            stack += [
                (f"{path}.{key}", child)
                for key, child in reversed(node.children.items())
            ]
        else:
            yield _replace_invalid_unicode(path), node


def _extract_leaf_types(text: str) -> list[tuple[str, str]]:
    root = _parse_object(_TOKEN.findall(text))
    return (
        list({(path, node.json_type) for path, node in _iter_leaves(root)})
        if root
        else []
    )


def _extract_leaf_values(text: str | None) -> dict[str, tuple] | None:
    tokens = _TOKEN.findall(text or "")

    def to_text(node: _JsonNode) -> str | None:
        raw_json = "".join(tokens[node.start : node.end])
        return (
            _replace_invalid_unicode(json.loads(raw_json))
            if node.json_type == "string"
            else None if raw_json == "null" else raw_json
        )

    def infer_type(node: _JsonNode) -> str:
        if node.json_type != "number":
            return node.json_type
        is_short_integer = re.fullmatch("-?[0-9]{1,19}", tokens[node.start])
        return (
            "bigint"
            if is_short_integer and -(2**63) <= int(tokens[node.start]) < 2**63
            else "double"
        )

    def get_array_items(node: _JsonNode) -> list | None:
        return (
            list(map(to_text, node.children.values()))
            if node.json_type == "array"
            else None
        )

    root = _parse_object(tokens) if tokens else None
    return root and {
        path: (infer_type(node), to_text(node), get_array_items(node))
        for path, node in _iter_leaves(root)
    }


def json_leaf_values(text: Column) -> Column:
    """Map each leaf path to its ``kind``, ``text`` and array ``items``; null unless the input is a single JSON object.

    Numbers have kind bigint or double. Strings are decoded, and other values remain JSON text. Runs as a Python UDF.
    """
    return_type = (
        "map<string, struct<kind: string, text: string, items: array<string>>>"
    )
    return F.udf(_extract_leaf_values, return_type, useArrow=False)(text)


def json_leaf_types(skeletons: Column) -> Column:
    """Return the distinct ``(path, json_type)`` of a skeleton's leaves at any depth; empty unless it is one object.

    Arrays count as leaves, and duplicate keys use their last value. Runs as a Python UDF, so deduplicate the
    skeletons first.
    """
    return F.udf(
        _extract_leaf_types,
        "array<struct<path: string, json_type: string>>",
        useArrow=True,
    )(skeletons)
