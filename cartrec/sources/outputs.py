"""Output folders this process created.

Jobs may replace an output folder only if this process wrote it earlier in
the same run; a folder that came from elsewhere is never deleted.
"""

from __future__ import annotations

import re

_OWNED: set[str] = set()

# A URI scheme with its authority (``hdfs://host:8020``), or a bare
# ``file:`` prefix.
_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?")


def _norm(path: str) -> str:
    """The path part of a location, so qualified and plain forms compare
    equal; work paths end in a random suffix, so this cannot confuse two
    folders."""
    p = _SCHEME.sub("", path)
    p = re.sub("/+", "/", p)
    return p.rstrip("/")


def claim(path: str) -> None:
    """Record that this process created ``path``."""
    _OWNED.add(_norm(path))


def owns(path: str) -> bool:
    """True if ``path`` is, or lies below, a folder this process created."""
    p = _norm(path)
    return any(p == o or p.startswith(o + "/") for o in _OWNED)
