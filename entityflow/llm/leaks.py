"""Benchmark passages that found their way into a corpus, also when they were edited a little.

The CGK embedding copies a string byte by byte while a seeded random walk decides at each byte
whether to go on or to repeat it. After an edit, two walks soon fall into step again, so strings at
a small edit distance get embeddings at a small Hamming distance, and sampled places of them agree
often enough for hashing. The longer the strings, the less they agree at the same rate of edits, so
long items are embedded in parts; one part at least has no more than its share of the edits. Where a
window of a document agrees with a part in some sample, the whole item is then compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityflow.llm.arrowmap import add_text_columns
from entityflow.llm.textarrays import LOWER, mix, text_bytes

#: Bytes of a seed. With at most one edit in sixteen bytes, half of an item's seeds survive at least.
_SEED = 8
_EDIT_SHARE = 16
#: Shorter items must occur unchanged.
_LEAST_EDITED = 40
#: Items from twice this length on are looked up in parts of about this length, at least half of it.
_PART = 48
_SEED_BITS = 22
_PLAIN = LOWER.copy()
_PLAIN[9:14] = 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

_LEAK = T.ArrayType(
    T.StructType([T.StructField("item_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("distance", T.IntegerType())])
)


def allowed_edits(length: int) -> int:
    return length // _EDIT_SHARE if length >= _LEAST_EDITED else 0


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Where a run of letters or digits begins."""
    letter = _LETTER[data]
    starts = letter.copy()
    starts[1:] &= ~letter[:-1]
    return starts


def _parts(text: bytes) -> list[tuple[int, int, int]]:
    """Start, end and permitted edits of an item's parts. They begin at words and leave out only signs before the first."""
    starts = np.flatnonzero(_word_starts(np.frombuffer(text, np.uint8)))
    if not len(starts) or len(text) - starts[0] < _SEED:
        return []
    first, length = int(starts[0]), len(text) - int(starts[0])
    cuts = [first]
    for k in range(1, length // _PART):
        cut = int(starts[np.argmin(np.abs(starts - first - k * length / (length // _PART)))])
        if cut - cuts[-1] >= _PART // 2 and len(text) - cut >= _PART // 2:
            cuts.append(cut)
    edits = allowed_edits(len(text))
    later = starts[starts >= first + _SEED]
    if len(cuts) == 1 and edits and len(later) and len(text) - later[0] >= _PART // 2:
        # A single part is looked up from a later word on, too, in case that its first word was edited.
        return [(first, len(text), edits), (int(later[0]), len(text), edits * (len(text) - int(later[0])) // length)]
    return [(a, b, edits * (b - a) // length) for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def _seeds(data: np.ndarray) -> np.ndarray:
    """A hash of the eight bytes from each position on."""
    wide = data.astype(np.uint64)
    for step in (1, 2, 4):
        wide = wide[:-step] | wide[step:] << np.uint64(8 * step)
    return (wide * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SEED_BITS)


def infix_distance(pattern: bytes, text: bytes, limit: int, from_start: bool = False) -> tuple[int, int]:
    """The least edit distance between ``pattern`` and any part of ``text``, and where that part ends.

    With ``from_start``, only parts that begin where ``text`` does are compared.
    Columns of the distance table are kept as bits of two integers. The distance is ``limit`` + 1 if
    none is within the limit.
    """
    places: dict[int, int] = {}
    for k, symbol in enumerate(pattern):
        places[symbol] = places.get(symbol, 0) | 1 << k
    full, high = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score, best, end = full, 0, len(pattern), limit + 1, 0
    for k, symbol in enumerate(text, start=1):
        equal = places.get(symbol, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rises, falls = down | ~(diagonal | up) & full, up & diagonal
        score += bool(rises & high) - bool(falls & high)
        rises, falls = (rises << 1 | from_start) & full, falls << 1 & full
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        if score < best:
            best, end = score, k
    return best, end


@dataclass
class LeakIndex:
    """Benchmark items prepared for look-up; made once, sent to every task."""

    ids: list[int]
    texts: list[bytes]
    recall: float = 0.98
    walks: int = 4
    sampled: int = 8
    seed: int = 5
    filters: list[tuple[int, int, int]] = field(default_factory=list)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        parts = [(item, *part) for item, text in enumerate(self.texts) for part in _parts(text)]
        #: Items with hardly a letter are searched for as they are.
        self.signs = sorted(set(range(len(self.texts))) - {p[0] for p in parts})
        if not parts:
            self.tables = []
            return
        self.parts = parts
        self.runs = [[self.texts[item][k : k + 4] for k in range(begin, end - 3)] for item, begin, end, _ in parts]
        owners, starts, ends, edits = np.array(parts).T
        lengths = ends - starts
        self.steps = rng.integers(0, 2, (self.walks, 2 * int(lengths.max()), 256), dtype=np.uint8)
        # Walks over an item and over an edited copy agree in seven of ten places or more.
        bands = int(np.ceil(np.log(1 - self.recall) / np.log(1 - 0.7**self.sampled) / self.walks))
        self.seeds = np.zeros(1 << _SEED_BITS, bool)
        for text in self.texts:
            self.seeds[_seeds(np.frombuffer(text, np.uint8))] = True
        # Items of similar length share windows, and samples over somewhat wider ranges of length.
        rank = np.floor(np.log(lengths) / np.log(1.3)).astype(int)
        fine = np.floor(np.log(lengths) / np.log(1.3) * 5).astype(int)
        self.samples, self.tables, self.places = [], [], 0
        for f in np.unique(fine):
            own, permitted = lengths[fine == f], edits[fine == f]
            surviving = int((own - _SEED + 1 - _SEED * permitted).min())
            self.filters.append((int(f // 5 - rank.min()), int((own + permitted).max()), max(surviving, 1)))
        self.groups = np.unique(rank) - rank.min()
        for r in np.unique(rank):
            own = np.flatnonzero(rank == r)
            within = int(1.6 * lengths[own].min())
            self.places = max(self.places, within)
            # A walk moves on at every other byte, so these places lie within even the shortest item.
            places = rng.integers(0, within, (self.walks, bands, self.sampled))
            self.samples.append(places)
            data = np.concatenate([np.frombuffer(self.texts[owners[k]][starts[k] : ends[k]], np.uint8) for k in own])
            begin = np.concatenate(([0], np.cumsum(lengths[own])[:-1]))
            keys = self._keys(self._embed(data, begin, begin + lengths[own], within), places)
            flat, owner = keys.ravel(), np.tile(own, keys.shape[0])
            order = np.argsort(flat, kind="stable")
            self.tables.append((flat[order], np.column_stack((starts[owner], owners[owner], owner))[order]))

    def _embed(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
        """[walk, place, string]: embeddings of strings; a string that has ended goes on as zeros."""
        out = np.zeros((self.walks, length, len(begin)), np.uint8)
        for w in range(self.walks):
            at = begin.copy()
            for k in range(length):
                symbol = np.where(at < end, data[np.minimum(at, len(data) - 1)], 0)
                out[w, k] = symbol
                at += self.steps[w, k][symbol]
        return out

    def _keys(self, embedded: np.ndarray, places: np.ndarray) -> np.ndarray:
        """[sample, string]: hashes of the sampled places."""
        keys = []
        for w in range(self.walks):
            for b, own in enumerate(places[w]):
                key = np.full(embedded.shape[2], w * 1000 + b, np.uint64)
                for place in own:
                    key = key << np.uint64(8) | embedded[w, place]
                keys.append(mix(key ^ np.uint64((w * 1000 + b) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)))
        return np.array(keys)

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows (text, start, item, part): where an item would begin whose part agrees with a window at a word start in some sample."""
        if len(data) < _SEED or not self.tables:
            return np.empty((0, 4), np.int64)
        hits = np.concatenate(([0], np.cumsum(self.seeds[_seeds(data)], dtype=np.int32)))
        heads = _word_starts(data)
        heads[offsets[:-1][offsets[:-1] < len(data)]] = True
        heads = np.flatnonzero(heads)
        likely = np.zeros((int(self.groups.max()) + 1, len(heads)), bool)
        before = hits[np.minimum(heads, len(hits) - 1)]
        for group, length, surviving in self.filters:
            likely[group] |= hits[np.minimum(heads + length, len(hits) - 1)] - before >= surviving
        likely = likely[self.groups]
        some = likely.any(0)
        heads, likely = heads[some], likely[:, some]
        owners = np.searchsorted(offsets, heads, side="right") - 1
        found = []
        for k in range(0, len(heads), 4096):
            begin, owner = heads[k : k + 4096], owners[k : k + 4096]
            embedded = self._embed(data, begin, offsets[owner + 1], self.places)
            for own, places, (keys, items) in zip(likely[:, k : k + 4096], self.samples, self.tables, strict=True):
                own = np.flatnonzero(own)
                sampled = self._keys(embedded[:, :, own], places)
                left = np.searchsorted(keys, sampled)
                for row, column in zip(*np.nonzero(keys[np.minimum(left, len(keys) - 1)] == sampled), strict=True):
                    at = left[row, column]
                    while at < len(keys) and keys[at] == sampled[row, column]:
                        found.append((owner[own[column]], begin[own[column]] - items[at][0], *items[at][1:]))
                        at += 1
        return np.unique(np.array(found, np.int64).reshape(-1, 4), axis=0)

    def _sign_candidates(self, whole: bytes, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
        """The same, with part -1, for items without words: one of their equal pieces, one more than edits, is unchanged."""
        found = set()
        for item in self.signs:
            length = len(self.texts[item])
            n_pieces = allowed_edits(length) + 1
            for begin in range(0, length // n_pieces * n_pieces, length // n_pieces):
                piece = self.texts[item][begin : begin + length // n_pieces]
                for text, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                    at = whole.find(piece, low, high)
                    while at >= 0:
                        found.add((text, at - begin, item, -1))
                        at = whole.find(piece, at + length // 2, high)  # one comparison covers the next half item
        return sorted(found)

    def _resembles(self, whole: bytes, start: int, part: int) -> bool:
        """Whether the part itself is there with at most twice its edits; far cheaper than comparing a long item."""
        item, begin, end, edits = self.parts[part]
        slack = 2 * edits + 1
        own, window = self.texts[item][begin:end], whole[max(0, start + begin - slack) : start + end + slack]
        # An edit changes four of the runs of four bytes at most, so most windows need no comparison.
        if sum(map(window.__contains__, self.runs[part])) < len(self.runs[part]) - 4 * slack:
            return False
        return infix_distance(own, window, slack)[0] <= slack

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the items it holds: where the best match lies (in characters) and how many edits it has."""
        original, offsets = text_bytes(texts)
        data = _PLAIN[original]
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        whole = data.tobytes()
        found = self.candidates(data, offsets).tolist() + self._sign_candidates(whole, offsets)
        for text, start, item, _ in found:
            end = start + len(self.texts[item])
            if offsets[text] <= start and end <= offsets[text + 1] and (text, item) not in best and whole[start:end] == self.texts[item]:
                best[text, item] = (0, start, end)
        seen: dict[tuple[int, int], int] = {}
        for text, start, item, part in found:
            pattern = self.texts[item]
            limit, known = allowed_edits(len(pattern)), best.get((text, item))
            if (known and known[0] == 0) or start < seen.get((text, item), 0):
                continue
            if part >= 0 and not self._resembles(whole, start, part):
                continue
            # One comparison covers the windows that begin in the next half item, too.
            low, high = max(int(offsets[text]), start - limit), min(int(offsets[text + 1]), start + len(pattern) * 3 // 2 + limit)
            seen[text, item] = start + len(pattern) // 2
            distance, end = infix_distance(pattern, whole[low:high], limit)
            if distance <= limit and (not known or distance < known[0]):
                reach = whole[low : low + end][::-1]
                best[text, item] = (distance, low + end - infix_distance(pattern[::-1], reach, distance, from_start=True)[1], low + end)
        for (text, item), (distance, begin, end) in sorted(best.items()):
            base = int(offsets[text])
            before, inside = (len(original[a:b].tobytes().decode("utf-8", "ignore")) for a, b in ((base, begin), (begin, end)))
            out[text].append({"item_id": self.ids[item], "start": before, "length": inside, "distance": distance})
        return out


def mark_leaks(docs: DataFrame, benchmark: DataFrame, leaks: str = "leaks", keep: list[str] | None = None, block_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items that each whole ``text`` holds.

    ``benchmark`` has ``item_id`` and ``text``. An item counts where a part of the text is within
    one edit per sixteen bytes of it, A-Z in lower case and white space as spaces; items under 40 bytes
    must occur unchanged, and those under 8 bytes, null or empty match nothing. Items that repeat
    are reported once. Each leak has ``item_id, start, length`` (characters) and ``distance``.

    Items go to the tasks in blocks of about ``block_bytes``; each block reads ``docs`` once.
    """
    fit = benchmark.filter(F.col("item_id").isNotNull() & (F.octet_length("text") >= _SEED)).select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = fit.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-size // block_bytes))
    out = docs
    columns = []
    for block in range(n_blocks):
        rows = fit.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).orderBy("item_id", "text").collect()
        if not rows:
            continue
        index = LeakIndex([r.item_id for r in rows], [_PLAIN[np.frombuffer(r.text.encode(), np.uint8)].tobytes() for r in rows])
        columns.append(f"__leaks_{block}")
        kept = None if keep is None else [*keep, *columns[:-1], *(["text"] if block < n_blocks - 1 else [])]
        out = add_text_columns(out, [T.StructField(columns[-1], _LEAK)], lambda index=index: lambda texts: [pa.array(index.find(texts), _arrow_leaks())], keep=kept)
    found = F.concat(*columns) if columns else F.array().cast(_LEAK)
    return out.withColumn(leaks, found).drop(*columns)


def _arrow_leaks() -> pa.DataType:
    return pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("distance", pa.int32())]))


def leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, length, distance``: every benchmark item that a document holds."""
    return mark_leaks(docs, benchmark, keep=["doc_id"]).select("doc_id", F.inline("leaks"))
