"""The default chat template and a parser for its output.

Control tokens inside a text are escaped with a backslash after their first character. Tokens that
already have backslashes there get one more, so escaping is reversible. Other text is unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

Turn = tuple[str, str]

USER, ASSISTANT = "user", "assistant"

_CONTROL_TOKEN_START = r"(<(?=\\*/?s>)|\[(?=\\*/?(?:INST|ROLE|TEXT)\]))"
_CONTROL = re.compile(_CONTROL_TOKEN_START)
_ESCAPED = re.compile(_CONTROL_TOKEN_START + r"\\")
_TURN_PATTERN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]"
    r"|<s>(?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[TEXT\](?P<text>.*?)\[/TEXT\]",
    re.DOTALL,
)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def _render_turn(role: str, text: str) -> str:
    if role == USER:
        return f"[INST] {escape(text)} [/INST]"
    if role == ASSISTANT:
        return f"<s>{escape(text)}</s>"
    return f"[ROLE]{escape(role)}[TEXT]{escape(text)}[/TEXT]"


def render(turns: Sequence[Turn]) -> str:
    """Render `(role, text)` pairs as a single string. Any role is allowed."""
    return "".join([_render_turn(role, text) for role, text in turns])


def parse(formatted: str) -> list[Turn]:
    """Parse the output of `render` back into turns."""
    turns, position = [], 0
    while position < len(formatted):
        match = _TURN_PATTERN.match(formatted, position)
        if match is None:
            raise ValueError(f"no turn begins at character {position}")
        role = unescape(match["role"]) if match.lastgroup == "text" else match.lastgroup
        turns.append((role, unescape(match[match.lastgroup])))
        position = match.end()
    return turns
