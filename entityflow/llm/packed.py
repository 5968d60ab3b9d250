"""Sending many small tokens through a shuffle as a few binary rows.

A corpus has hundreds of words per document, and a row for each would cost more in row headers
than in words. Here a task gathers (document, token hash) pairs and deals them into buckets by
hash; each row carries one bucket's share as arrays. A bucket then sees every occurrence of its
tokens, whoever holds them, and one token fills at most one entry per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from entityflow.llm.textarrays import mix

SCHEMA = "bucket int, docs binary, runs binary, tokens binary, extra binary"
_ARROW = pa.schema([("bucket", pa.int32()), *[(n, pa.binary()) for n in ("docs", "runs", "tokens", "extra")]])

#: Tokens that a bucket holds on average; a few hundred MB at most while it is worked on.
BUCKET_TOKENS = 2_500_000
_FLUSH_TOKENS = 1_000_000


def bucket_count(total_tokens: int, each: int = BUCKET_TOKENS) -> int:
    return max(1, -(-int(total_tokens) // each))


class Packer:
    """Collects pairs in one task and yields them as packed rows."""

    def __init__(self, n_buckets: int, token_bytes: int = 8):
        """``token_bytes`` low bytes of each token are sent."""
        self.n_buckets, self.token_bytes = n_buckets, token_bytes
        self._parts: list[tuple[np.ndarray, ...]] = []
        self._held = 0

    def add(self, docs: np.ndarray, tokens: np.ndarray, extra: np.ndarray | None = None, route: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        """``docs`` and ``tokens`` run in parallel, each document's entries side by side.

        ``extra`` has a small value for each entry. An entry goes to the bucket of its token, or of
        its value in ``route``.
        """
        self._parts.append((docs, tokens, np.empty(0, np.uint8) if extra is None else extra, tokens if route is None else route))
        self._held += len(tokens)
        if self._held >= _FLUSH_TOKENS:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self._held:
            return
        docs, tokens, extra, route = (np.concatenate(x) for x in zip(*self._parts, strict=True))
        self._parts, self._held = [], 0
        bucket = ((route & np.uint64(0xFFFFFFFF)) * np.uint64(self.n_buckets)) >> np.uint64(32)
        order = np.argsort(bucket.astype(np.uint16 if self.n_buckets < 65536 else np.int64), kind="stable")
        docs, tokens, extra = docs[order], tokens[order], extra[order] if len(extra) else extra
        edges = np.searchsorted(bucket[order], np.arange(self.n_buckets + 1, dtype=np.uint64))
        rows: list[list] = [[], [], [], [], []]
        for b in range(self.n_buckets):
            low, high = edges[b], edges[b + 1]
            if low == high:
                continue
            own = docs[low:high]
            heads = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            raw = np.ascontiguousarray(tokens[low:high]).view(np.uint8).reshape(-1, 8)[:, : self.token_bytes]
            values = (b, own[heads].tobytes(), np.diff(heads, append=high - low).astype(np.int32).tobytes(), raw.tobytes(), extra[low:high].tobytes())
            for column, value in zip(rows, values, strict=True):
                column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, _ARROW, strict=True)], schema=_ARROW)


def unpack_runs(table: pa.Table, doc_type, token_bytes: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents of one bucket, one for each run of its tokens; each token's place among them; and the token hashes."""
    values = [v.as_buffer() for v in table.column("tokens")]
    tokens = np.zeros((sum(v.size for v in values) // token_bytes, 8), dtype=np.uint8)
    start = 0
    for value in values:
        stop = start + value.size // token_bytes
        tokens[start:stop, :token_bytes] = np.frombuffer(value, np.uint8).reshape(-1, token_bytes)
        start = stop
    docs = _joined(table, "docs", doc_type)
    return docs, np.repeat(np.arange(len(docs), dtype=np.int32), _joined(table, "runs", np.int32)), tokens.view(np.uint64).ravel()


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)


def unpack(table: pa.Table, doc_type, token_bytes: int = 8, extra_type=np.uint8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, token hashes and extra values of one bucket, in parallel."""
    docs, place, tokens = unpack_runs(table, doc_type, token_bytes)
    return docs[place], tokens, _joined(table, "extra", extra_type)


def repack(docs: np.ndarray, tokens: np.ndarray, n_buckets: int, extra: np.ndarray | None = None, token_bytes: int = 8) -> pa.Table:
    """What a bucket found, as packed rows again: everything about one document (field ``key``) goes to one bucket."""
    order = np.argsort(docs["key"], kind="stable")
    packer = Packer(n_buckets, token_bytes)
    rows = [*packer.add(docs[order], tokens[order], None if extra is None else extra[order], mix(docs["key"][order].view(np.uint64))), *packer.flush()]
    return pa.Table.from_batches(rows, _ARROW)
