"""Build page outlines and align them using simple tree matching (Yang, 1991).

An outline has a node for each container, with one leaf per paragraph type. Articles of different
lengths therefore have the same outline, which keeps alignment cheap.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple, Self

from xxhash import xxh64_intdigest

from moodline.llm.html_tree import PROSE_TAGS, Element, Text, parse

UNMATCHED = -1

# Same-label siblings beyond this limit share a node, so long tables and lists stay small.
_MAX_ALIKE_SIBLINGS = 24
_LOOSE_TEXT = "#text"


class Outline:
    """A labelled, ordered tree. Node 0 is the root, and a parent comes before its children."""

    def __init__(self) -> None:
        self.labels, self.parents = ["body"], [UNMATCHED]
        self.children: list[list[int]] = [[]]

    def __str__(self) -> str:
        return " ".join(
            f"{p}:{label}" for p, label in zip(self.parents[1:], self.labels[1:])
        )

    @classmethod
    def from_string(cls, text: str) -> Self:
        outline = cls()
        for parent, _, label in (node.partition(":") for node in text.split()):
            outline.add(int(parent), label)
        return outline

    def add(self, parent: int, label: str) -> int:
        node = len(self.labels)
        self.labels.append(label)
        self.parents.append(parent)
        self.children.append([])
        self.children[parent].append(node)
        return node

    def tag(self, node: int) -> str:
        return self.labels[node].partition(".")[0]

    def is_container(self, node: int) -> bool:
        return self.tag(node) not in PROSE_TAGS and self.labels[node] != _LOOSE_TEXT

    def shape(self, node: int) -> tuple[str, set[str]]:
        return self.labels[node], {self.labels[child] for child in self.children[node]}

    def subtree(self, node: int) -> set[int]:
        return {node}.union(*map(self.subtree, self.children[node]))

    def article_around(self, node: int) -> int | None:
        while node != UNMATCHED and self.tag(node) != "article":
            node = self.parents[node]
        return None if node == UNMATCHED else node

    def holds_headline(self, node: int) -> bool:
        return any(self.tag(child) == "h1" for child in self.children[node])

    def align(self, reference: Outline) -> list[int]:
        """Map each node to its `reference` node in a maximum top-down, order-preserving matching."""
        matches = [UNMATCHED] * len(self.labels)
        for node, reference_node in _match_subtrees(self, reference, 0, 0):
            matches[node] = reference_node
        return matches


class Block(NamedTuple):
    """A text block at outline node `node`, counted as body text of the container `holder`."""

    node: int
    holder: int
    text: str
    unlinked_chars: int

    @property
    def hash(self) -> int:
        return xxh64_intdigest(self.text.encode()) >> 1


class Page:
    """A page's outline and its text blocks in document order."""

    def __init__(self, html: str):
        self.outline = Outline()
        self.blocks: list[Block] = []
        self._alike: dict[tuple[int, str], list[int]] = defaultdict(list)
        self._visit(parse(html), node=0, holder=0)

    def _visit(self, element: Element, node: int, holder: int) -> None:
        text_div_counts = Counter(
            child.label for child in element.children if _is_bare_text(child)
        )
        for child in element.children:
            if isinstance(child, Text):
                self._add_block(self._node(node, _LOOSE_TEXT, 1), holder, child)
            elif child.tag in PROSE_TAGS:
                leaf = self._node(node, child.label, 1)
                for descendant in child.descendants():
                    if isinstance(descendant, Text):
                        self._add_block(leaf, holder, descendant)
            else:
                child_node = self._node(node, child.label, _MAX_ALIKE_SIBLINGS)
                is_paragraph_div = text_div_counts[child.label] > 1 and _is_bare_text(
                    child
                )
                self._visit(
                    child, child_node, holder if is_paragraph_div else child_node
                )

    def _node(self, parent: int, label: str, max_siblings: int) -> int:
        siblings = self._alike[parent, label]
        if len(siblings) < max_siblings:
            siblings.append(self.outline.add(parent, label))
        return siblings[-1]

    def _add_block(self, node: int, holder: int, text: Text) -> None:
        self.blocks.append(Block(node, holder, str(text), text.chars - text.linked))


def _is_bare_text(child: Element | Text) -> bool:
    is_div = isinstance(child, Element) and child.tag == "div"
    return (
        is_div
        and bool(child.children)
        and all(isinstance(c, Text) for c in child.children)
    )


def _match_subtrees(
    outline: Outline, reference: Outline, node: int, reference_node: int
) -> list[tuple[int, int]]:
    """Match two nodes with the same label, then the best common subsequence of their subtrees."""
    if outline.labels[node] != reference.labels[reference_node]:
        return []
    left = outline.children[node]
    right = reference.children[reference_node]
    child_matches = [
        [_match_subtrees(outline, reference, a, b) for b in right] for a in left
    ]
    scores = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            scores[i][j] = max(
                scores[i + 1][j],
                scores[i][j + 1],
                scores[i + 1][j + 1] + len(child_matches[i][j]),
            )

    pairs, i, j = [(node, reference_node)], 0, 0
    while scores[i][j]:
        if child_matches[i][j] and scores[i][j] == scores[i + 1][j + 1] + len(
            child_matches[i][j]
        ):
            pairs += child_matches[i][j]
            i, j = i + 1, j + 1
        elif scores[i][j] == scores[i + 1][j]:
            i += 1
        else:
            j += 1
    return pairs
