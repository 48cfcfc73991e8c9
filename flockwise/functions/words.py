"""SQL expressions for splitting text into lines and tokens."""

from __future__ import annotations

_LINE_BREAK = r"\r\n|\n|\r"


def split_lines(text: str) -> str:
    """Split text into lines, ignoring a final line break as a file reader would. Empty text yields null."""
    return rf"if({text} = '', NULL, split(regexp_replace({text}, r'(?:{_LINE_BREAK})\z', ''), r'{_LINE_BREAK}'))"


def split_tokens(line: str) -> str:
    """Split a line into tokens on single spaces.

    Empty tokens are kept unless they are trailing. An empty line yields one empty token, while a line
    containing only spaces has no tokens and yields null.
    """
    return f"if(rtrim({line}) = '' AND {line} != '', NULL, split(rtrim({line}), ' '))"
