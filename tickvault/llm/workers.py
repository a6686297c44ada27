"""Help for Python workers: state kept between tasks, and parts of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import TypeVar

T = TypeVar("T")

_kept: dict[str, object] = {}


def forget_kept() -> None:
    """Drop what earlier work has left in this worker, and give its memory back to the system.

    Workers outlive their tasks, and C's allocator holds on to what is freed. Without this, an operator
    runs beside the state of the one before it."""
    if _kept:
        _kept.clear()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it, other C libraries may not
        if trim is not None:
            trim(0)


def once_per_worker(key: str, build: Callable[[], T]) -> T:
    """What ``build`` returned when this worker first asked for ``key``.

    Only the latest key is kept. The state may only save work, never change a result: a task can
    run again on another worker."""
    if key not in _kept:
        forget_kept()
        _kept[key] = build()
    return _kept[key]


def text_parts(texts: list[str], characters: int) -> Iterator[slice]:
    """Consecutive parts that cover ``texts``, each with at most ``characters`` or a single longer text."""
    start = size = 0
    for at, text in enumerate(texts):
        if at > start and size + len(text) > characters:
            yield slice(start, at)
            start, size = at, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
