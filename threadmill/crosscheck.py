"""The DuckDB statements that lie beside the queries and state the same results independently.

They share their building blocks: ``{{name: a; b}}`` stands for the text of ``name.sql``, with ``$1`` and
``$2`` replaced by ``a`` and ``b``. The statements expect the site's tables as views.
"""

from __future__ import annotations

import re
from functools import cache
from html.entities import name2codepoint
from pathlib import Path

from threadmill.functions.places import US_STATES

_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)(?::([^{}]*))?\}\}")
_SQL_LITERALS = {
    "html_entities": f"map({list(name2codepoint)}, {list(name2codepoint.values())})",
    "us_states": str(US_STATES),
}


@cache
def _texts() -> dict[str, str]:
    return _SQL_LITERALS | {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_statement(name: str) -> bool:
    return name in _texts()


def render_statement(name: str, *arguments: str) -> str:
    """The SQL of a query or building block, with all blocks filled in."""
    text = re.sub(
        r"\$(\d)", lambda slot: arguments[int(slot[1]) - 1].strip(), _texts()[name]
    )
    while _PLACEHOLDER_PATTERN.search(text):
        text = _PLACEHOLDER_PATTERN.sub(
            lambda block: render_statement(block[1], *(block[2] or "").split(";")), text
        )
    return text
