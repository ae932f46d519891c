"""A segment tree of a document's token counts. Edits update only affected leaf-to-root paths."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Byte-level BPE never merges across pre-tokens. With the split pattern in ``token_counts``, a
# pre-token ends before whitespace that follows non-whitespace, and before punctuation that follows
# a letter or digit. Both boundaries can be detected from the two adjacent characters alone.
_SAFE_BOUNDARY_PATTERN = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[,.;:!?/=&，。、]")
_MAX_LEAF_GROWTH_FACTOR = 4


class Edit(NamedTuple):
    """A replacement of the code points in ``[start, end)`` with ``inserted``."""

    start: int
    end: int
    inserted: str


@dataclass
class _Region:
    """The leaves ``first`` through ``last``, which cover the text range ``[start, end)``."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]


@dataclass
class TokenTree:
    """A segment tree of code point and token counts over chunks split at pre-token boundaries.

    Node 1 is the root, node n has children 2n and 2n + 1, and the second half of each array holds
    the leaves in text order. A leaf may be empty.
    """

    chars: list[int]
    tokens: list[int]

    @staticmethod
    def of(text: str, count_fn: Callable[[str], int], leaf_chars: int) -> "TokenTree":
        """Build a tree by encoding ``text`` in chunks of about ``leaf_chars`` code points."""
        return TokenTree._over(
            [
                (len(chunk), count_fn(chunk))
                for chunk in _split_into_chunks(text, leaf_chars)
            ]
        )

    @staticmethod
    def _over(leaves: Sequence[tuple[int, int]]) -> "TokenTree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        padded = [*[(0, 0)] * capacity, *leaves, *[(0, 0)] * (capacity - len(leaves))]
        tree = TokenTree(*map(list, zip(*padded)))
        for node in range(capacity - 1, 0, -1):
            tree._add_up(node)
        return tree

    def edit(
        self,
        text: str,
        edits: Sequence[Edit],
        count_fn: Callable[[str], int],
        leaf_chars: int,
    ) -> int:
        """Apply sorted, non-overlapping edits and return the number of code points re-encoded.

        Each edited region reuses its existing leaves. If a region overflows them, the tree is
        rebuilt from the leaf counts without re-encoding any other text.
        """
        encoded_chars, overflow = 0, {}
        for region in self._touched(edits):
            new_text = edited(text, region.edits, region.start, region.end)
            nodes = range(region.first, region.last + 1)
            required_size = max(leaf_chars, -(-len(new_text) // len(nodes)))
            chunk_size = (
                required_size
                if required_size <= _MAX_LEAF_GROWTH_FACTOR * leaf_chars
                else leaf_chars
            )
            leaves = [
                (len(chunk), count_fn(chunk))
                for chunk in _split_into_chunks(new_text, chunk_size)
            ]
            if len(leaves) > len(nodes):
                overflow[region.first], leaves = leaves, []
            for node, leaf in zip(nodes, leaves + [(0, 0)] * len(nodes)):
                self._set(node, *leaf)
            encoded_chars += len(new_text)
        if overflow:
            nodes = range(len(self.chars) // 2, len(self.chars))
            leaf_groups = (
                overflow.get(node, [(self.chars[node], self.tokens[node])])
                for node in nodes
            )
            rebuilt = TokenTree._over(
                [leaf for group in leaf_groups for leaf in group if leaf[0]]
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
        return encoded_chars

    def _touched(self, edits: Iterable[Edit]) -> list[_Region]:
        """Return the leaf regions covering each edit plus one character on either side.

        The margin puts region boundaries between unchanged characters, so they remain safe splits.
        """
        regions: list[_Region] = []
        for edit in edits:
            (first, start), (last, last_start) = self._leaf(edit.start - 1), self._leaf(
                edit.end
            )
            if not regions or regions[-1].last < first:
                regions.append(_Region(first, last, start, start, []))
            regions[-1].last, regions[-1].end = last, last_start + self.chars[last]
            regions[-1].edits.append(edit)
        return regions

    def _leaf(self, offset: int) -> tuple[int, int]:
        """Return the leaf containing ``offset`` (clamped to the text) and its start offset."""
        offset = min(max(offset, 0), self.chars[1] - 1)
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node, start

    def _set(self, node: int, n_chars: int, n_tokens: int) -> None:
        self.chars[node], self.tokens[node] = n_chars, n_tokens
        while node := node // 2:
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def edited(text: str, edits: Iterable[Edit], start: int, end: int) -> str:
    """Return ``text[start:end]`` with the sorted, non-overlapping ``edits`` applied."""
    segments = []
    for edit in edits:
        segments += text[start : edit.start], edit.inserted
        start = edit.end
    return "".join((*segments, text[start:end]))


def _split_into_chunks(text: str, chunk_size: int) -> Iterator[str]:
    """Yield chunks ending at the first safe boundary after ``chunk_size`` code points.

    The last chunk runs to the end of the text.
    """
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY_PATTERN.search(text, start + chunk_size)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end
