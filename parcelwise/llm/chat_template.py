"""Chat template: role markers around each turn, with reversible escaping of markers that occur in the text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

# Opening and closing markers for each role. Any other role is written as [ROLE]name[TEXT]text[/ROLE].
ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASSISTANT]", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
WINDOW_START = "<s>"

CONTROL_STRINGS = (
    WINDOW_START,
    *(marker for markers in ROLE_MARKERS.values() for marker in markers),
    *OTHER_ROLE_MARKERS,
)


def escape_control_strings(text: Column) -> Column:
    """Insert a backslash after the first character of each control string, including already escaped ones."""
    pattern = "|".join(
        rf"{re.escape(marker[0])}(?=\\*{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return regexp_replace(text, pattern, r"$0\\")


def unescape_control_strings(text: Column) -> Column:
    """Undo ``escape_control_strings``."""
    pattern = "|".join(
        rf"{re.escape(marker[0])}(?=\\+{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return regexp_replace(text, rf"({pattern})\\", "$1")


def format_turn(role: Column, text: Column) -> Column:
    """Format a turn as model input by escaping its text and wrapping it in role markers."""
    opening = concat(
        lit(OTHER_ROLE_MARKERS[0]),
        escape_control_strings(role),
        lit(OTHER_ROLE_MARKERS[1]),
    )
    closing = lit(OTHER_ROLE_MARKERS[2])
    for name, markers in ROLE_MARKERS.items():
        opening = when(role == name, markers[0]).otherwise(opening)
        closing = when(role == name, markers[1]).otherwise(closing)
    return concat(opening, escape_control_strings(text), closing)


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each a struct of ``role`` and ``text``."""
    other_role_pattern = (
        f"{re.escape(OTHER_ROLE_MARKERS[0])}(.*?){re.escape(OTHER_ROLE_MARKERS[1])}"
    )
    openings = "|".join(
        [
            *(re.escape(markers[0]) for markers in ROLE_MARKERS.values()),
            other_role_pattern,
        ]
    )
    closings = "|".join(
        re.escape(markers[-1])
        for markers in (*ROLE_MARKERS.values(), OTHER_ROLE_MARKERS)
    )
    pattern = f"(?s)(?:{openings})(.*?)(?:{closings})"

    def parse_turn(turn: Column) -> Column:
        known_roles = (
            when(turn.startswith(markers[0]), name)
            for name, markers in ROLE_MARKERS.items()
        )
        role = coalesce(
            *known_roles, unescape_control_strings(regexp_extract(turn, pattern, 1))
        )
        return struct(
            role.alias("role"),
            unescape_control_strings(regexp_extract(turn, pattern, 2)).alias("text"),
        )

    return transform(regexp_extract_all(formatted, lit(pattern), 0), parse_turn)
