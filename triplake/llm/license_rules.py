"""Signature rules for licence detection, defined one per line in ``license_rules.txt``."""

from __future__ import annotations

import re
from importlib.resources import files
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """``pattern`` matches whole lowercase words joined by single spaces. Each match contains one of ``keywords``."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int


def parse_rules(text: str) -> tuple[LicenseRule, ...]:
    """Parse lines of label, comma-separated keywords and pattern, grouped under headers such as ``[priority 50]``."""
    rules, priority = [], 0
    for line in map(str.strip, text.splitlines()):
        if header := re.fullmatch(r"\[priority (\d+)\]", line):
            priority = int(header[1])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            rules.append(
                LicenseRule(label, tuple(keywords.split(",")), pattern, priority)
            )
    return tuple(rules)


# Match the literal names of the four best-known licence families.
BASE_RULES = (
    LicenseRule("gpl", ("gnu",), "gnu general public license", 50),
    LicenseRule("apache", ("apache",), "apache license", 50),
    LicenseRule("cc-by", ("cc",), "cc by", 50),
    LicenseRule("mit", ("license",), "mit license", 50),
)

RULES = BASE_RULES + parse_rules(
    (files(__package__) / "license_rules.txt").read_text(encoding="utf-8")
)
