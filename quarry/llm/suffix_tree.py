"""Remove word sequences that occur more than once.

Suffixes are split into groups that fit in memory by prefixes of variable
length: a group that is too large is split by its next word. Each group's part
of the suffix tree is grown from the top, one word deeper at a time; a node
ends as a leaf when one suffix is left. The internal nodes that reach the
window's depth are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.repeats import Repeats, Stretches, find_repeats, spread
from quarry.sources.tables import read_table

GROUP = 1 << 19  # suffixes whose subtree is grown at a time


def prefix_groups(words: np.ndarray, start: np.ndarray, name: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Split suffixes into groups of at most ``GROUP``, by name and then by ever longer prefixes.

    Suffixes that agree to the full depth can't be told apart and stay together.
    """
    todo = [(np.argsort(name, kind="stable"), name, 0)]
    while todo:
        members, key, used = todo.pop()
        if len(members) <= GROUP:
            yield members
            continue
        key = key[members] if used == 0 else words[start[members] + used - 1]
        order = np.argsort(key, kind="stable")
        members, key = members[order], key[order]
        cuts = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
        begin = 0
        for i in range(1, len(cuts)):
            if cuts[i] - cuts[i - 1] > GROUP:
                if cuts[i - 1] > begin:
                    yield members[begin : cuts[i - 1]]
                whole = members[cuts[i - 1] : cuts[i]]
                if used < depth:
                    todo.append((whole, name, used + 1))
                else:
                    yield whole
                begin = cuts[i]
            elif cuts[i] - begin > GROUP:
                yield members[begin : cuts[i - 1]]
                begin = cuts[i - 1]
        if begin < len(key):
            yield members[begin:]


def deep_nodes(words: np.ndarray, start: np.ndarray, name: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes under internal nodes at ``depth`` words, with the node's number."""
    at = np.argsort(name, kind="stable")
    new = np.append(True, name[at][1:] != name[at][:-1])[: len(at)]
    for d in range(depth):
        inner = ~(new & np.append(new[1:], True))  # a node with one suffix is a leaf
        at, new = at[inner], new[inner]
        if not len(at):
            break
        word = words[start[at] + d]
        node = np.cumsum(new) - 1
        parts = np.append(False, (word[1:] != word[:-1]) & ~new[1:])
        if parts.any():
            branching = np.zeros(node[-1] + 1, bool)
            branching[node[parts]] = True
            i = np.flatnonzero(branching[node])
            by = i[np.lexsort((word[i], node[i]))]
            at[i], word[i] = at[by], word[by]
            new[1:] |= word[1:] != word[:-1]
    inner = ~(new & np.append(new[1:], True)) if len(at) else np.zeros(0, bool)
    return at[inner], np.cumsum(new[inner]) - 1


def tree_classes(s: Stretches, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows whose words occur more than once, with a class number for equal ones."""
    start = spread(s.first, s.windows)
    name = np.repeat(s.name, s.windows)
    for members in prefix_groups(s.pool, start, name, depth):
        found, node = deep_nodes(s.pool, start[members], name[members], depth)
        if len(found):
            yield members[found], node


def _words_of(text: bytes) -> np.ndarray:
    words = bytes(text).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _keep(text: bytes, covered: np.ndarray) -> tuple[str, int, int]:
    words = bytes(text).split()
    removed = int(covered.sum())
    if removed:
        words = [words[i] for i in np.flatnonzero(~covered)]
    return b" ".join(words).decode(), len(covered), removed


def remove_repeated_words(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, batch_bytes: int = 6 << 20
) -> DataFrame:
    """Cut every word covered by a sequence of ``window`` words that starts anywhere else too.

    Words are runs of anything but ASCII white space. Returns the other columns
    of ``docs`` (those named like a result give way to it), then ``kept`` (the remaining words joined by spaces),
    ``n_words`` and ``n_removed``. All copies of a sequence go, in the same
    document or another; sequences are judged on the input. Null and empty
    texts have no words. ``batch_bytes`` of text are held in memory at a time.
    """
    how = Repeats(_words_of, "<u8", window, 8, tree_classes, later_only=False)
    found = find_repeats(docs, id_col, text_col, how, _keep, "kept string, n_words long, n_removed long", batch_bytes)
    return found.select("row.*", "kept", "n_words", "n_removed")


def repeated_words_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed, and a digest of what remains."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return remove_repeated_words(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
