"""Reference JSON parsing in plain Python, used to verify the Spark expressions."""

import json


class Literal:
    """A JSON number or boolean stored as its source text."""

    def __init__(self, text: str):
        self.text = text


def _raise_value_error(text: str):
    raise ValueError(text)


def load(text: str | None, expected_type: type):
    """Parse ``text`` as a single JSON value; return None if invalid or not of ``expected_type``."""
    try:
        value = json.loads(
            text or "",
            parse_int=Literal,
            parse_float=Literal,
            parse_constant=_raise_value_error,
        )
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def string(value) -> str | None:
    return value if isinstance(value, str) else None


def get_literal_text(value) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    return value.text if isinstance(value, Literal) else None


def scalar(value) -> str | None:
    return value if isinstance(value, str) else get_literal_text(value)


def member(value, *path: str):
    """Return the nested value at ``path``, or None if it is missing."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def format_labels(labels: dict) -> str:
    """Format non-empty labels as sorted, comma-separated ``name=value`` pairs."""
    return ",".join(f"{name}={labels[name]}" for name in sorted(labels) if labels[name])
