"""Pure-Python reference implementations of steps shared by several operators."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable


def connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components: dict = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
