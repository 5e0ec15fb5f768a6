"""Loader of the reference SQL files kept beside the jobs.

A file may pull in a shared fragment from ``courtside/plans/fragments`` with ``{{name}}`` (fragments are
lists of common table expressions) and may hold ``${param}`` placeholders filled from keyword arguments.
"""

from __future__ import annotations

import re
from importlib import resources

_FRAGMENT = re.compile(r"\{\{(\w+)\}\}")


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(name + ".sql").read_text(encoding="utf-8")


def _expand(text: str, seen: set[str]) -> str:
    """Replace each fragment reference by its text; a fragment already included is left out."""
    def sub(m):
        name = m.group(1)
        if name in seen:
            return ""
        seen.add(name)
        return _expand(_read("courtside.plans.fragments", name), seen).strip()
    return _FRAGMENT.sub(sub, text)


def _tidy(text: str) -> str:
    """Drop the separators left by fragments that were already included."""
    text = re.sub(r",(\s*,)+", ",", text)
    text = re.sub(r"\bWITH\s*,", "WITH ", text)
    text = re.sub(r",\s*(?=SELECT\b)", "\n", text)
    return text


def load_sql(package: str, name: str, **params) -> str:
    """SQL text of ``name`` in ``package`` with fragments expanded and parameters filled in."""
    text = _tidy(_expand(_read(package, name), set()))
    for key, value in params.items():
        text = text.replace("${" + key + "}", str(value))
    return text.strip().rstrip(";")


def expand_fragments(text: str, **params) -> str:
    """Expand fragment references and parameters in SQL text that does not live in a file."""
    text = _tidy(_expand(text, set()))
    for key, value in params.items():
        text = text.replace("${" + key + "}", str(value))
    return text.strip().rstrip(";")
