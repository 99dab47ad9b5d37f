"""Count greedy WordPiece tokens in linear time (Song et al., "Fast WordPiece Tokenization", 2021).

The vocabulary is stored as a byte-level trie. On a mismatch, a failure link gives the node where matching resumes
and the number of tokens completed by the bytes already consumed. Each byte is read once and tokens are never
materialised.
"""

import base64
from collections import deque
from collections.abc import Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from pennyproof.llm.texts import apply_text_kernel, to_struct_array

# Prefix that marks a word-initial piece; all other pieces are continuations.
WORD_START = b" "
# Cap the vocabulary size because the automaton is serialised to every task.
MAX_PIECES = 1 << 20
_REMEMBERED_WORDS, _REMEMBERED_BYTES = 1 << 19, 32
_ROOT, _NOWHERE = 0, -1


def read_vocabulary(path: str) -> list[bytes]:
    """Read the pieces from a `.tiktoken` rank file or a WordPiece vocabulary with `##` continuation prefixes."""
    with open(path, "rb") as file:
        lines = [line.rstrip(b"\r\n") for line in islice(file, MAX_PIECES + 1)]
    if len(lines) > MAX_PIECES:
        raise ValueError(f"{path} has more than {MAX_PIECES} pieces.")
    if path.endswith(".tiktoken"):
        return [base64.b64decode(line.split(b" ")[0]) for line in lines if line]
    return [
        line[2:] if line.startswith(b"##") else WORD_START + line
        for line in lines
        if line
    ]


class PieceAutomaton:
    """A vocabulary trie that stores each node's failure link and the number of tokens emitted by following it."""

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        terminal_nodes = set()
        for piece in pieces:
            node = _ROOT
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

        self.edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self.failure = [_NOWHERE] * len(children)
        self.popped = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _ROOT, 1
                    continue
                fallback = self.failure[parent]
                popped = self.popped[parent]
                while fallback != _NOWHERE and byte not in children[fallback]:
                    fallback, popped = (
                        self.failure[fallback],
                        popped + self.popped[fallback],
                    )
                if fallback != _NOWHERE:
                    self.failure[node], self.popped[node] = (
                        children[fallback][byte],
                        popped,
                    )

    def count(self, word: bytes) -> int:
        """Return a word's longest-match-first token count, or 0 if it cannot be tokenised."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, n_tokens = _ROOT, 0
        for byte in WORD_START + word:
            while (child := edges.get(node << 8 | byte)) is None:
                node, n_tokens = failure[node], n_tokens + popped[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node > _ROOT:
            node, n_tokens = failure[node], n_tokens + popped[node]
        return n_tokens if node == _ROOT else 0


def piece_counts(pieces: Iterable[bytes], text: Column | str = "text") -> Column:
    """Return a struct column with the `n_words`, `n_tokens` and `n_unknown` counts of each full text.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenised counts as one
    unknown token. Each task keeps a bounded cache to avoid tokenising common words repeatedly.
    """
    automaton = PieceAutomaton(pieces)
    cache: dict[bytes, int] = {}

    def count_and_cache(word: bytes) -> int:
        if len(cache) == _REMEMBERED_WORDS:
            cache.clear()
        count = automaton.count(word)
        if len(word) <= _REMEMBERED_BYTES:
            cache[word] = count
        return count

    def count_batch(batch: pa.Array) -> pa.StructArray:
        word_lists = pc.ascii_split_whitespace(batch)
        is_word = pc.not_equal(word_lists.flatten(), "")
        words = (
            word_lists.flatten()
            .filter(is_word)
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        row_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [cache.get(word) or count_and_cache(word) for word in unique_words]
        )[words.indices.to_numpy()]
        return to_struct_array(
            n_words=np.bincount(row_indices, minlength=len(batch)),
            n_tokens=np.bincount(row_indices, np.maximum(counts, 1), len(batch)).astype(
                np.int64
            ),
            n_unknown=np.bincount(row_indices[counts == 0], minlength=len(batch)),
        )

    return apply_text_kernel(
        count_batch, "n_words bigint, n_tokens bigint, n_unknown bigint", text
    )


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Return `doc_id` and the `piece_counts` fields for each row of `docs`, without a shuffle.

    Null, empty and blank texts have zero counts. Ids may be null or duplicated, other columns are ignored, and
    empty input produces empty output.
    """
    return docs.select("doc_id", piece_counts(pieces).alias("counts")).select(
        "doc_id", "counts.*"
    )
