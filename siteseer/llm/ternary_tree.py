"""A ternary search tree over integer sequences, stored in flat lists to avoid recursion."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

ROOT = 0
_NO_NODE = -1


def median_order(count: int) -> Iterator[int]:
    """Yield the indices in ``range(count)``, visiting the median of each range before its two halves."""
    stack = [(0, count)]
    while stack:
        start, end = stack.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            stack += [(middle + 1, end), (start, middle)]


class TernaryTree:
    """A tree with one node per distinct prefix of the sorted ``sequences``. ``last_nodes`` holds their terminal nodes.

    The ``equal`` link of a prefix points to its children, which form a binary search tree of ``lower`` and ``higher``
    links. Inserting medians first halves the remaining sequences at each of those links, so a lookup takes
    O(m + log n) for a sequence of length m among n sequences.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self.symbols, self.lower, self.equal, self.higher = (
            [_NO_NODE] for _ in range(4)
        )
        self.last_nodes = [ROOT] * len(sequences)
        for index in median_order(len(sequences)):
            self.last_nodes[index] = self._insert(sequences[index])

    def __len__(self) -> int:
        return len(self.symbols)

    def _insert(self, sequence: Sequence[int]) -> int:
        node, symbols = ROOT, self.symbols
        for symbol in sequence:
            links, parent = self.equal, node
            while (node := links[parent]) != _NO_NODE and symbols[node] != symbol:
                links = self.lower if symbol < symbols[node] else self.higher
                parent = node
            if node == _NO_NODE:
                node = links[parent] = len(symbols)
                symbols.append(symbol)
                for child_links in (self.lower, self.equal, self.higher):
                    child_links.append(_NO_NODE)
        return node

    def walk(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(node, parent prefix node, prefix length)`` for every non-root node, parents before children."""
        stack = [(self.equal[ROOT], ROOT, 1)]
        while stack:
            node, parent, depth = entry = stack.pop()
            if node != _NO_NODE:
                yield entry
                stack += [
                    (self.higher[node], parent, depth),
                    (self.lower[node], parent, depth),
                ]
                stack.append((self.equal[node], node, depth + 1))
