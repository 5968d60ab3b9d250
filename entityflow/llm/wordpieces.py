"""How many word pieces a text has, counted in one pass over its characters.

Greedy longest-match splitting usually backs up when a long piece fails. Here each node of the
vocabulary's trie knows where to go on instead (its failure link) and how many pieces are complete
by then, so every character is read once and no piece is ever built. A task runs all its distinct
words through the trie side by side.
"""

from __future__ import annotations

import json
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityflow.llm.arrowmap import add_text_columns
from entityflow.llm.bpe import _byte_of_character
from entityflow.llm.textarrays import span_hashes, text_bytes

_WORD_END = 256
_SYMBOLS = 257
_DEAD = -1

#: Kinds of bytes: space, letter (also every byte beyond ASCII), digit, sign.
_KIND = np.full(256, 3, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = 0
_KIND[[*range(97, 123), *range(65, 91), *range(128, 256)]] = 1
_KIND[48:58] = 2


def read_pieces(vocabulary: str, word_end: str = "</w>") -> list[tuple[int, ...]]:
    """Pieces of a byte-level vocabulary with word ends (tokenizer JSON) as symbols: bytes, and 256 for a word's end."""
    byte = _byte_of_character()
    found = []
    for name in json.loads(vocabulary)["model"]["vocab"]:
        ends = name.endswith(word_end) and name != word_end
        body = name.removesuffix(word_end) if ends else name
        if all(c in byte for c in body):
            found.append((*[byte[c] for c in body], *[_WORD_END] * ends))
    return found


class PieceCounter:
    """A trie with failure links; ``popped`` pieces are complete when a link is followed.

    A word's end that is left over after the last piece is no piece of its own.
    """

    def __init__(self, pieces: list[tuple[int, ...]]):
        step: dict[int, int] = {}
        children: list[list[tuple[int, int]]] = [[]]
        is_piece = [False]
        for piece in [*pieces, (_WORD_END,)]:
            node = 0
            for symbol in piece:
                key = node * _SYMBOLS + symbol
                if key not in step:
                    step[key] = len(children)
                    children[node].append((symbol, len(children)))
                    children.append([])
                    is_piece.append(False)
                node = step[key]
            is_piece[node] = node > 0
        link, popped = [_DEAD] * len(children), [0] * len(children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in children[parent]:
                queue.append(node)
                if is_piece[node]:
                    link[node], popped[node] = 0, int((parent, symbol) != (0, _WORD_END))
                    continue
                back, count = link[parent], popped[parent]
                while back != _DEAD and back * _SYMBOLS + symbol not in step:
                    count, back = count + popped[back], link[back]
                if back != _DEAD:
                    link[node], popped[node] = step[back * _SYMBOLS + symbol], count
        keys = np.array(sorted(step), np.int64)
        self._keys, self._nodes = keys, np.array([step[k] for k in keys.tolist()], np.int64)
        self._link, self._popped = np.array(link, np.int64), np.array(popped, np.int64)

    def count(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Pieces in each span of ``data``; a span that the vocabulary can't spell is one unknown piece."""
        order = np.argsort(begin - end, kind="stable")
        begin, length = begin[order], (end - begin)[order]
        state, total = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
        for k in range(int(length[0]) + 1 if len(length) else 0):
            live = int(np.searchsorted(-length, -k, side="right"))
            symbol = np.full(live, _WORD_END)
            inside = int(np.searchsorted(-length, -k, side="left"))
            symbol[:inside] = data[begin[:inside] + k]
            self._advance(state, total, np.arange(live), symbol)
        left = np.flatnonzero(state > 0)
        while len(left):
            total[left] += self._popped[state[left]]
            state[left] = self._link[state[left]]
            left = left[state[left] > 0]
        out = np.empty(len(begin), np.int64)
        out[order] = np.where(state == _DEAD, 1, total)
        return out

    def _advance(self, state: np.ndarray, total: np.ndarray, who: np.ndarray, symbol: np.ndarray) -> None:
        alive = state[who] != _DEAD
        who, symbol = who[alive], symbol[alive]
        while len(who):
            key = state[who] * _SYMBOLS + symbol
            at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            known = self._keys[at] == key
            state[who[known]] = self._nodes[at[known]]
            who, symbol = who[~known], symbol[~known]
            total[who] += self._popped[state[who]]
            state[who] = self._link[state[who]]
            alive = state[who] != _DEAD
            who, symbol = who[alive], symbol[alive]


def piece_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans that are split on their own: runs of letters, single digits, runs of signs; and their text's index."""
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none, none
    kind = _KIND[data]
    new = np.ones(len(data) + 1, dtype=bool)
    new[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
    new[offsets] = True
    edges = np.flatnonzero(new)
    begin, end = edges[:-1], edges[1:]
    solid = kind[begin] > 0
    begin, end = begin[solid], end[solid]
    return begin, end, np.searchsorted(offsets, begin, side="right") - 1


def count_pieces(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words`` and ``n_pieces`` of each whole text, in lower case; null and empty texts have 0.

    ``vocabulary`` is the JSON of a byte-level vocabulary with word ends. Each word is cut greedily
    into the longest pieces; a word that can't be spelled counts as one piece.
    """
    pieces = read_pieces(vocabulary)

    def open_task():
        counter = PieceCounter(pieces)

        def compute(texts: pa.Array) -> list[pa.Array]:
            data, offsets = text_bytes(texts)
            begin, end, owner = piece_words(data, offsets)
            _, first, place = np.unique(span_hashes(data, begin, end), return_index=True, return_inverse=True)
            found = counter.count(data, begin[first], end[first])[place]
            totals = np.bincount(owner, weights=found, minlength=len(texts)).astype(np.int64)
            return [pa.array(np.bincount(owner, minlength=len(texts)).astype(np.int64)), pa.array(totals)]

        return compute

    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_pieces", T.LongType())]
    lowered = docs.withColumn("__lower", F.lower(F.col(text)))
    return add_text_columns(lowered, fields, open_task, "__lower", [c for c in (keep or docs.columns)])
