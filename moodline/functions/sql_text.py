"""Helpers for the few large expressions that are built as SQL strings.

Every `Column` call takes several round trips to the JVM. For a word list or a nested JSON schema
that adds up to seconds, which is too slow for a stream with a two-second trigger interval.
"""

from __future__ import annotations

from collections.abc import Mapping


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates `value` once and binds it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def struct(fields: Mapping[str, str]) -> str:
    """Build a `named_struct` call from a mapping of field names to SQL expressions."""
    args = ", ".join(f"{string(name)}, {value}" for name, value in fields.items())
    return f"named_struct({args})"


def string(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
