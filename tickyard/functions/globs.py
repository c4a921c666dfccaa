"""Glob patterns with consistent semantics across directory listings, file streams and path columns.

``*`` and ``?`` match within a path segment, ``**/`` matches any number of directories, ``[a-c]`` is a
character class and ``{a,b}`` is an alternation. Matching is case-sensitive.
"""

import re
from itertools import takewhile

from pyspark.sql import Column
from pyspark.sql.functions import lit, rlike

_TOKEN = re.compile(r"\*\*/|\[[^\]]+\]|\{[^{}]*\}|.", re.DOTALL)
_WILDCARDS = {"**/": "(?:[^/]*/)*", "*": "[^/]*", "?": "[^/]"}


def _translate(token: str) -> str:
    if token in _WILDCARDS:
        return _WILDCARDS[token]
    if len(token) == 1:
        return re.escape(token)
    if token.startswith("{"):
        return (
            "(?:"
            + "|".join(to_regex(alternative) for alternative in token[1:-1].split(","))
            + ")"
        )
    return "(?!/)" + token.replace("[!", "[^", 1)


def to_regex(pattern: str) -> str:
    """Translate a glob pattern into an unanchored regex that behaves the same in Python and Spark."""
    return "".join(_translate(token) for token in _TOKEN.findall(pattern))


def matches(path: Column | str, pattern: str) -> Column:
    """Return whether the entire path matches the glob pattern."""
    return rlike(path, lit(rf"\A{to_regex(pattern)}\z"))


def fixed_prefix(pattern: str) -> str:
    """Return the leading wildcard-free directories, each with a trailing slash. Only this prefix needs listing."""
    folders = takewhile(
        lambda segment: not re.search(r"[*?\[{]", segment), pattern.split("/")[:-1]
    )
    return "".join(f"{folder}/" for folder in folders)
