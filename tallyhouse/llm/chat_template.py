r"""Chat template rendering and parsing, with escaping to prevent delimiter injection.

A control string in a role or text is escaped by inserting a backslash after its first character, so
``</s>`` becomes ``<\/s>``. An already escaped control string gets one more backslash, which makes
escaping reversible. All other text, including backslashes, is unchanged.
"""

import re
from collections.abc import Iterator

TURN_START = "<|turn|>"
TEXT_START = "<|text|>"
TURN_END = "</s>\n"

# Brackets used by this template's delimiters and by special tokens, plus other common templates' delimiters.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(text[0])}(?=\\*{re.escape(text[1:])})" for text in CONTROL_STRINGS
)
_ESCAPE_PATTERN = re.compile(f"({_CONTROL_START_PATTERN})")
_UNESCAPE_PATTERN = re.compile(rf"({_CONTROL_START_PATTERN})\\")
_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (TURN_START, TEXT_START, TURN_END))), re.DOTALL
)


def escape(text: str) -> str:
    """Escape every control string in the text."""
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` to restore the original text."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """Return a formatted turn and the start and end offsets of its text."""
    header = TURN_START + escape(role) + TEXT_START
    body = escape(text)
    return header + body + TURN_END, len(header), len(header) + len(body)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped role and text of each turn in a formatted window."""
    position = 0
    while position < len(formatted):
        if not (turn := _TURN_PATTERN.match(formatted, position)):
            raise ValueError(f"no turn starts at character {position}")
        yield unescape(turn[1]), unescape(turn[2])
        position = turn.end()
