"""Minimal YAML support for manifests. PyYAML is optional: without it, values must be quoted as in `dump_yaml`."""

import json
import re
from collections.abc import Mapping

try:
    import yaml
except ImportError:
    yaml = None

# Characters that JSON leaves unescaped but YAML forbids or treats as line breaks.
_NEEDS_ESCAPE = re.compile("[\x7f-\x9f  ﻿￾￿]")


def dump_yaml(mapping: Mapping, indent: str = "") -> str:
    """Serialise nested mappings as block-style YAML, quoting all strings to preserve values like 'no' or 'truck '."""
    lines = []
    for key, value in mapping.items():
        if isinstance(value, Mapping):
            lines.append(f"{indent}{key}:\n{dump_yaml(value, indent + '  ')}")
        else:
            scalar = _NEEDS_ESCAPE.sub(
                lambda match: f"\\u{ord(match[0]):04x}",
                json.dumps(value, ensure_ascii=False),
            )
            lines.append(f"{indent}{key}: {scalar}\n")
    return "".join(lines)


def load_yaml(text: str) -> dict:
    """Parse a YAML mapping into a dict."""
    if yaml is not None:
        return yaml.safe_load(text) or {}
    mapping: dict = {}
    section = mapping
    for line in filter(str.strip, text.split("\n")):
        key, _, value = (part.strip() for part in line.partition(":"))
        if not value:
            section = mapping[key] = {}
            continue
        try:
            (section if line.startswith(" ") else mapping)[
                int(key) if key.isdigit() else key
            ] = json.loads(value)
        except json.JSONDecodeError as error:
            raise ValueError(f"Install PyYAML to read the line {line!r}") from error
    return mapping
