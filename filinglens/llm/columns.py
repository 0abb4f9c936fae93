"""Column names that cannot clash with those of a caller's table."""

from __future__ import annotations

from collections.abc import Iterable


def free_name(wanted: str, taken: Iterable[str]) -> str:
    """wanted, or wanted with underscores before it until no taken name equals it (case ignored)."""
    names = {name.lower() for name in taken}
    while wanted.lower() in names:
        wanted = "_" + wanted
    return wanted


def quoted(names: Iterable[str]) -> list[str]:
    """The names as expressions for select(), which else takes a dot for a field of a struct."""
    return ["`" + name.replace("`", "``") + "`" for name in names]
