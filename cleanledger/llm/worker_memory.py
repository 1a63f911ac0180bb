"""What a Python worker remembers from task to task.

Spark keeps its Python workers from one stage to the next. What an operator has
learned about words speeds up its later tasks, but if every operator's knowledge
stayed, a job of many stages would need the memory of all of them at once. A
worker therefore remembers for one operator at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_held: dict[Hashable, object] = {}


def remembered(key: Hashable, make: Callable[[], T]) -> T:
    """What this process holds for `key`. If it holds nothing, the value is
    made, and whatever it held for another key is let go first."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]
