"""Token counts that follow edits: only the touched stretches of a text are encoded again.

A text is parted at single blanks into leaves of some hundred characters. A
segment tree over the leaves holds the characters and tokens below each node,
so an edit's leaves are found from the top, and new counts only change the sums
above them.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.bpe import Vocabulary, vocabulary
from tidewater.llm.words import slices

#: No piece goes on across a single blank between two words.
SINGLE_BLANK = re.compile(r" (?<=\S )(?=\S)")

LEAF = 256

#: A leaf that edits have grown beyond this is parted again, together with its whole tree.
MOST_IN_LEAF = 16 * LEAF

#: Largest number of edits that is sent to every executor.
BROADCAST_EDITS = 200_000

TREE = "chars array<int>, tokens array<int>"
TREE_TYPE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


def leaves(text: str) -> list[str]:
    """The text in leaves; no token reaches over a single blank between words, so their counts add up."""
    cuts = [0]
    while found := SINGLE_BLANK.search(text, cuts[-1] + LEAF):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


class Tree(NamedTuple):
    """Sums by node: node 1 is the root, node n has the children 2n and 2n + 1, and leaves come last."""

    chars: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, chars: list[int], tokens: list[int]) -> Tree:
        size = 1 << (len(chars) - 1).bit_length()
        sums = np.zeros((2, 2 * size), np.int32)
        sums[:, size : size + len(chars)] = chars, tokens
        while size > 1:
            sums[:, size // 2 : size] = sums[:, size : 2 * size : 2] + sums[:, size + 1 : 2 * size : 2]
            size //= 2
        return cls(*sums)

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's first character; the end belongs to the last filled leaf."""
        place = max(0, min(place, int(self.chars[1]) - 1))
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if place >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        change = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.chars[leaf] += change[0]
            self.tokens[leaf] += change[1]
            leaf //= 2


def count(text: str, known: Vocabulary) -> int:
    return len(known.encode(pa.array([text]))[0])


def grown(text: str, known: Vocabulary) -> Tree:
    parts = leaves(text)
    return Tree.of([len(p) for p in parts], np.diff(known.encode(pa.array(parts))[1]).tolist())


def edited(text: str, tree: Tree, edits: list[dict], known: Vocabulary) -> tuple[str, Tree, int]:
    """The text after its edits, its tree, and how many characters were encoded again."""
    again = 0
    for edit in sorted(edits, key=lambda e: (e["first"], e["last"], e["put"] or ""), reverse=True):
        first, last = max(0, min(edit["first"], len(text))), max(0, min(edit["last"], len(text)))
        last = max(first, last)
        left, start = tree.leaf_at(first)
        right, end = tree.leaf_at(max(first, last - 1))
        end += int(tree.chars[right])
        new = text[:first] + (edit["put"] or "") + text[last:]
        end += len(new) - len(text)
        # The edit may have spoilt the blank at either side; take in the next leaf until it is whole.
        while start > 0 and not SINGLE_BLANK.match(new, start):
            left, start = tree.leaf_at(start - 1)
        while end < len(new) and not SINGLE_BLANK.match(new, end):
            right, from_here = tree.leaf_at(end - len(new) + len(text))
            end = from_here + int(tree.chars[right]) + len(new) - len(text)
        tree.put(left, end - start, count(new[start:end], known))
        for leaf in range(left + 1, right + 1):
            tree.put(leaf, 0, 0)
        again += end - start
        text = new
        if tree.chars[left] > MOST_IN_LEAF and SINGLE_BLANK.search(text, start + LEAF, end):
            tree = grown(text, known)
    return text, tree, again


def with_tree(text: Column, table: bytes) -> Column:
    """The tree of a text (struct of chars and tokens); a null text is empty. table: the file of merge ranks."""

    def planted(texts: pa.Array, known: Vocabulary) -> pa.Array:
        parts = [leaves(text or "") for text in texts.to_pylist()]
        ends = known.encode(pa.array([leaf for text in parts for leaf in text], pa.string()))[1]
        out, at = [], 0
        for text in parts:
            tree = Tree.of([len(p) for p in text], np.diff(ends[at : at + len(text) + 1]).tolist())
            out.append({"chars": tree.chars, "tokens": tree.tokens})
            at += len(text)
        return pa.array(out, TREE_TYPE)

    @F.arrow_udf(TREE)
    def plant(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [planted(part.column(0), vocabulary(table)) for part in slices(batch)]
        return pa.concat_arrays(parts) if parts else pa.array([], TREE_TYPE)

    return plant(text)


def counted(documents: DataFrame, table: bytes) -> DataFrame:
    """doc_id, text and tree of every document: what later edits need."""
    return documents.select(F.col("doc_id").cast("long"), "text", with_tree(F.col("text"), table).alias("tree"))


def recounted(trees: DataFrame, edits: DataFrame, table: bytes) -> DataFrame:
    """The documents after their edits, with new trees.

    trees: as from ``counted``. edits: doc_id, first and last (the characters
    from first up to, but not including, last go; numbers count from 0 in the
    text before all edits) and put (what comes there; null: nothing). Edits of
    a document mustn't overlap; where several insert at one place, the smallest
    comes first. Places beyond the end mean the end, and edits of unknown
    documents or without a place are ignored. A null text is empty.
    Returns doc_id, text, tree, n_before and n_after (tokens) and n_encoded
    (characters encoded again).
    """
    edits = edits.where("doc_id IS NOT NULL AND first IS NOT NULL AND last IS NOT NULL")
    per_text = edits.groupBy(F.col("doc_id").alias("owner")).agg(F.collect_list(F.struct("first", "last", "put")).alias("edits"))
    if edits.limit(BROADCAST_EDITS + 1).count() <= BROADCAST_EDITS:
        per_text = F.broadcast(per_text)

    @F.arrow_udf("text string, tree struct<chars: array<int>, tokens: array<int>>, n_encoded long")
    def apply(texts: pa.Array, grown_trees: pa.Array, changes: pa.Array) -> pa.Array:
        """What has changed; null for a text without edits."""
        known, out = vocabulary(table), []
        for text, tree, own in zip(texts, grown_trees, changes, strict=True):
            if not own.is_valid:
                out.append(None)
                continue
            tree = Tree(*(np.array(tree[side].values, np.int32) for side in ("chars", "tokens")))
            text, tree, again = edited(text.as_py() or "", tree, own.as_py(), known)
            out.append({"text": text, "tree": {"chars": tree.chars, "tokens": tree.tokens}, "n_encoded": again})
        side = pa.list_(pa.int32())
        return pa.array(out, pa.struct([("text", pa.string()), ("tree", pa.struct([("chars", side), ("tokens", side)])), ("n_encoded", pa.int64())]))

    joined = trees.join(per_text, F.col("doc_id") == F.col("owner"), "left").select("doc_id", "text", "tree", apply("text", "tree", "edits").alias("new"))
    tree = F.coalesce("new.tree", "tree")
    return joined.select(
        "doc_id", F.coalesce("new.text", "text", F.lit("")).alias("text"), tree.alias("tree"),
        F.col("tree.tokens")[1].cast("long").alias("n_before"), tree["tokens"][1].cast("long").alias("n_after"),
        F.coalesce("new.n_encoded", F.lit(0)).cast("long").alias("n_encoded"))
