"""Normalization of the rare JSON lines that are too deeply nested or too long for Spark's parser.

The module is pickled by value, so executors do not need the package installed.
"""

import json
import re
import sys
from collections.abc import Collection

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Standard JSON tokens. Any other non-whitespace character matches as an invalid token ("x").
_TOKEN = re.compile(
    r'(?P<s>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
    r"|(?P<v>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)"
    r"|[][{}:,]|(?P<x>[^ \t\n\r])"
)
# A valid array or object written as token types: "s" for a string and "v" for any other value.
_CONTAINER = re.compile(r"\[(?:[sv](?:,[sv])*+)?\]|\{(?:s:[sv](?:,s:[sv])*+)?\}")
_MAX_NUMBER_LENGTH = 400


def normalize_json_object(line: str, field_names: Collection[str]) -> str:
    """The object with just the members ``names``, or ``""`` if the line is not one JSON object.

    Nested values become ``[]``, and very long numbers the nearest double.
    """
    stack, top_level_tokens = [[]], []
    for token in _TOKEN.finditer(line):
        token_type, text = token.lastgroup or token[0], token[0]
        if token_type in "[{":
            stack.append([])
        elif token_type in "]}x":
            if len(stack) == 1 or not _CONTAINER.fullmatch(
                "".join([*stack.pop(), token_type])
            ):
                return ""
            token_type, text = "v", "[]"
        elif token_type == "v" and len(text) > _MAX_NUMBER_LENGTH:
            text = repr(float(text)).replace("inf", "1e999")
        stack[-1].append(token_type)
        if len(stack) == 2:
            top_level_tokens.append(text)
    if stack != [["v"]] or top_level_tokens[:1] != ["{"]:
        return ""
    fields = zip(top_level_tokens[1::4], top_level_tokens[3::4], strict=True)
    selected_fields = (
        f"{key}:{text}" for key, text in fields if json.loads(key) in field_names
    )
    return "{" + ",".join(selected_fields) + "}"
