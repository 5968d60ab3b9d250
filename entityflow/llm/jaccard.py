"""Near duplicates: documents whose sets of word n-grams overlap, found by an exact prefix-tree join.

Most n-grams of a corpus occur once and can't link anything. So a first exchange finds, for every
distinct set, the n-grams that some other set has too; a set that has too few of them is done. In
the others the n-grams stand in one global order, rare ones first. Two sets that overlap enough
share an n-gram among their first few, which gives the candidates. Candidates are then stored in a
tree by their n-grams, frequent ones first, so that similar sets share most of their path; a walk
counts the overlap of a shared path once and leaves a branch when what remains can't suffice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from entityflow.context import ship_package
from entityflow.llm.arrowmap import add_text_columns
from entityflow.llm.components import connected_components
from entityflow.llm.packed import SCHEMA, Packer, bucket_count, repack, unpack, unpack_runs
from entityflow.llm.tables import stored
from entityflow.llm.textarrays import mix, pieces, shingle_hashes, word_hashes

_SET = np.dtype([("key", "<i8"), ("size", "<i4")])
_TOKEN_BYTES = 6
_TOKEN_MASK = np.uint64((1 << 48) - 1)
#: Sets that a task compares with each other at once.
_PART = 512
#: N-grams of a bucket, at most on average, with repeats.
_BUCKET_NGRAMS = 1_500_000
#: A bucket's n-grams are sorted in so many slices, one after the other.
_SLICES = 8
#: An n-gram in one of so many documents, or a text copied to one of so many, is handled apart.
_HOT_NGRAM, _HOT_COPIES = 50, 20_000


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-gram hashes, the index of their text, and each text's set size and set key."""
    words, owner = word_hashes(texts)
    grams, owner = shingle_hashes(words, owner, len(texts), size)
    sizes = np.bincount(owner, minlength=len(texts))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0xA5A5A5A5)))))
    edges = np.concatenate(([0], np.cumsum(sizes)))
    keys = mix((sums[edges[1:]] - sums[edges[:-1]]) ^ sizes.astype(np.uint64)).view(np.int64)
    return grams & _TOKEN_MASK, owner, sizes, keys


def ngram_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_key`` per document, then rows with ``n_shingles`` -1 for n-grams frequent in some part.

    In the latter, ``set_key`` is the n-gram and ``doc_id`` the number of texts that have it there.
    An n-gram in one of ``_HOT_NGRAM`` documents overall reaches that share in some part.
    """

    def run(batches):
        for batch in batches:
            for piece in pieces(batch):
                grams, _, sizes, keys = _sets(piece.column(1), size)
                found, count = np.unique(grams, return_counts=True)
                often = count >= max(4, piece.num_rows / _HOT_NGRAM)
                ids = pa.concat_arrays([piece.column(0), pa.array(count[often])])
                n = np.concatenate((sizes, np.full(often.sum(), -1)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n.astype(np.int64)), pa.array(np.concatenate((keys, found[often].view(np.int64))))], names=["doc_id", "n_shingles", "set_key"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, set_key long"
    )


def _needed(size, percent: int):
    """The least overlap that a set of ``size`` can have with any similar set."""
    return -(-percent * size // 100)


def _place(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in the sorted ``table``, and whether it does."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _held_by_several(sets: np.ndarray, owner: np.ndarray, grams: np.ndarray, hot_grams: np.ndarray, hot_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that more than one set has, marked by how many have them, each with its set.

    ``owner`` is the place in ``sets`` of each n-gram's set. Only a slice is sorted at a time; an
    n-gram is in the same slice whoever has it.
    """
    slices = (grams % np.uint64(_SLICES)).astype(np.uint8)
    found = []
    for k in range(_SLICES):
        own = slices == k
        some, part = sets[owner[own]], grams[own]
        order = np.lexsort((some["key"], part))
        some, part = some[order], part[order]
        keep = np.ones(len(part), bool)
        keep[1:] = (part[1:] != part[:-1]) | (some["key"][1:] != some["key"][:-1])
        some, part = some[keep], part[keep]
        heads = np.flatnonzero(np.concatenate((np.ones(min(1, len(part)), bool), part[1:] != part[:-1])))
        count = np.repeat(np.diff(heads, append=len(part)), np.diff(heads, append=len(part)))
        at, is_hot = _place(part, hot_grams)
        if is_hot.any():
            count = np.where(is_hot, np.maximum(hot_counts[at], 2), count)
        several = count > 1
        found.append((some[several], np.minimum(np.log2(count[several]) * 6, 254).astype(np.uint64) << np.uint64(48) | part[several]))
    some, values = zip(*found, strict=True)
    return np.concatenate(some), np.concatenate(values)


def shared_ngrams(docs: DataFrame, found: DataFrame, percent: int, size: int) -> DataFrame:
    """``key, n, tokens``: sets with enough n-grams that other sets have too, those n-grams rare first."""
    n_docs, total = found.filter("n_shingles >= 0").agg(F.count("*"), F.sum("n_shingles")).first()
    hot = found.filter("n_shingles = -1").groupBy("set_key").agg(F.sum("doc_id").alias("n")).filter(F.col("n") >= n_docs / (2 * _HOT_NGRAM))
    hot = hot.toPandas().sort_values("set_key")  # at most 2 * _HOT_NGRAM times the n-grams of an average document
    hot_grams, hot_counts = hot["set_key"].to_numpy(np.int64).view(np.uint64), hot["n"].to_numpy(np.int64)
    copied = found.filter("n_shingles > 0").groupBy("set_key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    copied = {r.set_key: r.first_id for r in copied.filter(F.col("n") >= max(16, n_docs / _HOT_COPIES)).select("set_key", F.col("first").alias("first_id")).collect()}
    hot_keys = np.array(sorted(copied), np.int64)
    hot_first = np.array([-1 if copied[k] is None else copied[k] for k in hot_keys.tolist()], np.int64)
    n_buckets = bucket_count(total or 0, _BUCKET_NGRAMS)

    def send(batches):
        packer = Packer(n_buckets, _TOKEN_BYTES)
        for batch in batches:
            for piece in pieces(batch):
                grams, owner, sizes, keys = _sets(piece.column(1), size)
                ids = piece.column(0).fill_null(-1).to_numpy()
                at, is_hot = _place(keys, hot_keys)
                wanted = ~is_hot if not len(hot_keys) else ~is_hot | (hot_first[at] == ids)
                first = np.zeros(len(keys), bool)  # of the rows that may send a set, one in each piece does
                first[np.flatnonzero(wanted)[np.unique(keys[wanted], return_index=True)[1]]] = True
                entry = (wanted & (first | ~is_hot))[owner]
                grams, owner = grams[entry], owner[entry]
                sets = np.empty(len(keys), _SET)
                sets["key"], sets["size"] = keys, sizes
                route = np.where(_place(grams, hot_grams)[1], mix(keys.view(np.uint64))[owner], grams)
                yield from packer.add(sets[owner], grams, route=route)
        yield from packer.flush()

    def meet(table: pa.Table) -> pa.Table:
        return repack(*_held_by_several(*unpack_runs(table, _SET, _TOKEN_BYTES), hot_grams, hot_counts), n_buckets, token_bytes=7)

    def choose(table: pa.Table) -> pa.Table:
        sets, values, _ = unpack(table, _SET, 7)
        order = np.lexsort((values, sets["key"]))
        sets, values = sets[order], values[order]
        heads = np.flatnonzero(np.concatenate((np.ones(min(1, len(sets)), bool), sets["key"][1:] != sets["key"][:-1])))
        length = np.diff(heads, append=len(sets))
        enough = length >= _needed(sets["size"][heads].astype(np.int64), percent)
        kept = np.repeat(enough, length)
        offsets = np.concatenate(([0], np.cumsum(length[enough])))
        tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[kept].view(np.int64)))
        return pa.table({"key": sets["key"][heads][enough], "n": sets["size"][heads][enough], "tokens": tokens})

    sent = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(send, SCHEMA)
    return sent.groupBy("bucket").applyInArrow(meet, SCHEMA).groupBy("bucket").applyInArrow(choose, "key long, n int, tokens array<long>")


def tree_join(left: list[np.ndarray], left_sizes: np.ndarray, right: list[np.ndarray], right_sizes: np.ndarray, percent: int, step: int = 64) -> list[tuple[int, int]]:
    """Places (left, right) of similar sets: enough of them to connect all that are connected.

    Sets hold n-grams in global order, rare ones first. The sets on the right form a tree, frequent
    n-grams nearest the root. A walk carries the overlaps of all sets on the left along at once.
    """
    paths = [s[::-1] for s in right]
    order = sorted(range(len(paths)), key=lambda k: paths[k].astype(">i8").tobytes())
    every, place = np.unique(np.concatenate(paths), return_inverse=True)
    paths = np.split(place, np.cumsum([len(p) for p in paths])[:-1])
    group = list(range(len(left) + len(right)))

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    links = []
    width = max(1, (32 << 20) // max(len(every), 1))
    for start in range(0, len(left), width):
        probes, sizes = left[start : start + width], left_sizes[start : start + width].astype(np.int64)
        held = np.zeros((len(every), len(probes)), np.uint8)
        for k, probe in enumerate(probes):
            at = np.minimum(np.searchsorted(every, probe), len(every) - 1)
            held[at[every[at] == probe], k] = 1
        last = np.empty(0, np.int64)
        walk = [(0, np.zeros(len(probes), np.int64))]  # depths on the last path, with the overlaps up to there
        for k in order:
            path = paths[k]
            both = min(len(path), len(last))
            differ = np.flatnonzero(path[:both] != last[:both])
            common = int(differ[0]) if len(differ) else both
            while walk[-1][0] > common:
                walk.pop()
            last = path
            needed = -(-percent * (sizes + int(right_sizes[k])) // (100 + percent))
            depth, overlap = walk[-1]
            while depth < len(path) and (overlap + (len(path) - depth) >= needed).any():
                until = min(depth + step, len(path)) if depth >= common else common
                overlap = overlap + held[path[depth:until]].sum(0, dtype=np.int64)
                depth = until
                walk.append((depth, overlap))
            if depth < len(path):
                continue  # what remains of this branch can't suffice for any set
            for probe in np.flatnonzero(overlap >= needed).tolist():
                a, b = top(start + probe), top(len(left) + k)
                if a != b:
                    group[a] = b
                    links.append((start + probe, k))
    return links


def _parts(sets: DataFrame) -> DataFrame:
    """``sets`` with ``part``, which splits each block into parts of about ``_PART``; and ``parts``, their number."""
    parts = sets.groupBy("block").agg(F.ceil(F.count("*") / _PART).cast("int").alias("parts"))
    return sets.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))


def _similar(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect similar sets of a block: within each part if both sides are one table, else across all parts."""

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        lists = table.column("tokens").combine_chunks()
        offsets = lists.offsets.to_numpy()
        return table.column("key").to_numpy(), table.column("n").to_numpy(), np.split(lists.flatten().to_numpy(), (offsets - offsets[0])[1:-1])

    def linked(a: pa.Table, b: pa.Table) -> pa.Table:
        found = np.empty((0, 2), np.int64)
        if a.num_rows and b.num_rows:
            (keys_a, sizes_a, sets_a), (keys_b, sizes_b, sets_b) = arrays(a), arrays(b)
            found = np.array(tree_join(sets_a, sizes_a, sets_b, sizes_b, percent), np.int64).reshape(-1, 2)
            found = np.column_stack([keys_a[found[:, 0]], keys_b[found[:, 1]]])
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    schema, columns = "a long, b long", ["key", "n", "tokens"]
    if left is right:
        return _parts(left).select("block", "part", *columns).groupBy("block", "part").applyInArrow(lambda table: linked(table, table), schema)
    left, right = _parts(left), _parts(right)
    n_left, n_right = (x.select("block", F.col("parts").alias(name)).distinct() for x, name in ((left, "others_a"), (right, "others_b")))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = left.join(n_right, "block").select("block", F.col("part").alias("a"), every("others_b").alias("b"), *columns)
    right = right.join(n_left, "block").select("block", every("others_a").alias("a"), F.col("part").alias("b"), *columns)
    right = right.toDF("right_block", "right_a", "right_b", *columns)
    return left.groupBy("block", "a", "b").cogroup(right.groupBy("right_block", "right_a", "right_b")).applyInArrow(linked, schema)


def _linked(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, root`` for each row; rows with one ``root`` are linked."""
    ship_package(docs.sparkSession)
    found = stored(ngram_sets(docs, size), "ngram-sets")
    sets = stored(shared_ngrams(docs, found, percent, size), "shared-ngrams")
    first = F.size("tokens") - F.ceil(F.col("n") * percent / 100).cast("int") + 1
    postings = stored(sets.select("key", F.explode(F.slice("tokens", F.lit(1), first)).alias("token")), "postings")
    lists = postings.groupBy("token").agg(F.min("key").alias("a"), F.count("*").alias("n")).filter("n > 1").select("token", "a")
    blocks = connected_components(postings.join(lists, "token").select("a", F.col("key").alias("b")))
    placed = stored(sets.join(blocks.withColumnRenamed("node", "key"), "key").withColumnRenamed("root", "block"), "blocks")

    # Large blocks are joined part by part: each part with itself first, which connects most copies,
    # then whatever is not with its block's largest component, with the whole block.
    links = stored(_similar(placed, placed, percent), "similar")
    roots = stored(connected_components(links), "components")
    large = placed.groupBy("block").agg(F.count("*").alias("members")).filter(F.col("members") > _PART)
    members = placed.join(large, "block").join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    members = stored(members, "large-blocks")
    main = members.groupBy("block", "root").agg(F.count("*").alias("n")).groupBy("block").agg(F.max_by("root", F.struct("n", "root")).alias("main"))
    rest = members.join(main, "block").filter("root != main").drop("main")
    more = stored(_similar(rest, members, percent), "similar")
    roots = stored(connected_components(links.union(more)), "components")

    rows = found.filter("n_shingles >= 0").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    return rows.select("doc_id", "n_shingles", "set_key", F.coalesce("root", "set_key").alias("root"))


def link_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (columns ``doc_id`` and ``text``).

    A document's set has its distinct runs of ``size`` words (A-Z in lower case); a shorter text
    has its whole word sequence as its one n-gram. Two documents link when they share ``percent``
    of the n-grams that either has. ``component_id`` is the smallest ``doc_id`` reachable by links.
    A null text or one without words has an empty set and links with nothing. Rows without
    ``doc_id`` take part; their component is null if no row in it has an id.

    N-grams are compared by 48-bit hashes, so that two texts of 1,000 words have a chance of about
    one in 300 million of a single n-gram too many in common.
    """
    rows = _linked(docs, size, percent)
    names = rows.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(names, "root", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest ``doc_id``.

    Links are those of ``link_near_duplicates``. Texts without words are nobody's duplicates and
    stay, but rows that repeat one ``doc_id`` with the same n-grams count as one.
    """
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    first = _linked(docs, size, percent).groupBy("root", alone.alias("alone")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "set_key")).alias("first")
    )
    kept = first.select(F.col("first.set_key").alias("__set"), F.coalesce("first.doc_id", F.lit(-1)).alias("__id"))

    def open_task():
        return lambda texts: [pa.array(_sets(texts, size)[3])]

    marked = add_text_columns(docs, [T.StructField("__set", T.LongType())], open_task).withColumn("__id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)))
    copy = F.row_number().over(Window.partitionBy("__id", "__set").orderBy(F.lit(0)))
    return marked.join(kept, ["__id", "__set"]).withColumn("__copy", copy).filter("__copy = 1").select(*docs.columns)
