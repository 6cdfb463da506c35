"""Results per word, kept for the words a task meets again."""

from __future__ import annotations

import weakref
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any

# Characters of text whose new words are computed in one call.
CHARS_AT_ONCE = 1_000_000
# Caches of this worker process; they outlive a task, so that the next one finds its words.
_caches: list[weakref.ref] = []


def forget_words() -> None:
    """Free what earlier jobs cached in this worker process, for a task that needs the memory."""
    for cache in _caches:
        if (words := cache()) is not None:
            words.clear()


class WordCache(dict):
    """Looks words up by their bytes and computes those it lacks in few calls.

    At most ``limit`` words are kept. A full cache keeps what it has, which
    are mostly the frequent words, and computes others each time they come.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[Any]], limit: int = 1_000_000):
        super().__init__()
        self.compute, self.limit = compute, limit
        _caches.append(weakref.ref(self))

    def look_up(self, texts: Iterable[str | None]) -> Iterator[list[Any]]:
        """Per text, the results of its words, which ASCII white space separates, in order."""
        group, size = [], 0
        for text in texts:
            group.append((text or "").encode("utf-8", "surrogatepass").split())
            size += len(text or "")
            if size > CHARS_AT_ONCE:
                yield from self._results(group)
                group, size = [], 0
        yield from self._results(group)

    def _results(self, group: list[list[bytes]]) -> Iterator[list[Any]]:
        new = [w for w in dict.fromkeys(chain.from_iterable(group)) if w not in self]
        found = dict(zip(new, self.compute(new), strict=True)) if new else {}
        if len(self) + len(new) <= self.limit:
            self.update(found)
            found = {}
        for words in group:
            yield [found[w] if w in found else self[w] for w in words] if found else [self[w] for w in words]
