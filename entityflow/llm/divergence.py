"""How far the sources of a language differ in the words they use.

Every source of a language has a smoothed share for each of the language's terms. Two sources differ
by the squared differences of their shares, summed over all terms. Most terms are missing from most
sources, so the sums work like a product of sparse matrices, row by row: a source scatters its terms
through an index by term into one accumulator with a place for every other source. What a missing
term adds is put in beforehand for all terms at once and corrected where a term occurs.
All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityflow.context import ship_package
from entityflow.llm.tables import stored

#: Letters in lower case, bytes beyond ASCII as they are, all others as spaces.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_SLICE = 1 << 20
#: Counts that a task holds before it sends them on.
_HELD = 300_000
#: Postings of one language that a task works on at least, and that one source gathers at a time.
PART_POSTINGS, _GATHERED = 50_000, 1_000_000


def terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, slice by slice: runs of letters and signs beyond ASCII, A to Z in lower case."""
    data, begin = text.encode().translate(_TERM_BYTES), 0
    while begin < len(data):
        end = data.find(b" ", begin + _SLICE)
        end = len(data) if end < 0 else end
        yield data[begin:end].split()
        begin = end


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents, added up within each task only."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, holders = defaultdict(Counter), defaultdict(Counter)

        def sent() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in occurrences.items():
                words = list(found)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(words), pa.string()), pa.array([source] * len(words), pa.string()), pa.array(words, pa.binary()).cast(pa.string()),
                    pa.array(found.values(), pa.int64()), pa.array([holders[lang, source][w] for w in words], pa.int64()),
                ], names=["lang", "source", "term", "n", "docs"])
            occurrences.clear()
            holders.clear()

        for batch in batches:
            for lang, source, text in zip(*batch.columns, strict=True):
                group, seen = (lang.as_py(), source.as_py()), set()
                for words in terms(text.as_py()):
                    occurrences[group].update(words)
                    seen.update(words)
                holders[group].update(seen)
                if sum(map(len, occurrences.values())) > _HELD:
                    yield from sent()
        yield from sent()

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")


def share(n: Column, total: Column, kept: Column) -> Column:
    """``1 + floor(10**9 * (n + 2) / (total + 2 * kept))`` by two long divisions, so that no step leaves a long; 1 without terms."""
    whole = F.greatest(total + 2 * kept, F.lit(1))
    first = (n + 2) * 10_000
    return 1 + F.call_function("div", first, whole) * 100_000 + F.call_function("div", first % whole * 100_000, whole)


def distance(p, q):
    """``floor((p - q)**2 / (p + q))`` of shares."""
    return (p - q) ** 2 // (p + q)


def accumulate(absent: np.ndarray, term: np.ndarray, owner: np.ndarray, p: np.ndarray) -> Iterator[np.ndarray]:
    """For each source in turn, its summed distance to every source.

    ``absent`` is each source's share of a term that it lacks. Postings give a source (``owner``, its place) and its share ``p`` of a ``term``.
    """
    order = np.argsort(term, kind="stable")
    term, owner, p = term[order], owner[order], p[order]
    heads = np.flatnonzero(np.concatenate(([True], term[1:] != term[:-1])))[: len(term)]
    sizes = np.diff(heads, append=len(term))
    place = np.repeat(np.arange(len(heads)), sizes)
    by_owner = np.argsort(owner, kind="stable")
    edges = np.searchsorted(owner[by_owner], np.arange(len(absent) + 1))
    neither = distance(absent[:, None], absent[None, :])
    # What the terms of a source add against one that lacks them, beyond what two absent shares add.
    alone = np.zeros_like(neither)
    for g in range(len(absent)):
        values, times = np.unique(p[by_owner[edges[g] : edges[g + 1]]], return_counts=True)
        for v, n in zip(values, times, strict=True):
            alone[g] += n * (distance(v, absent) - neither[g])
    for g in range(len(absent)):
        row = len(heads) * neither[g] + alone[g] + alone[:, g]
        own = by_owner[edges[g] : edges[g + 1]]
        met = np.cumsum(sizes[place[own]])
        for begin in range(0, int(met[-1]) if len(met) else 0, _GATHERED):
            mine = own[(met > begin) & (met <= begin + _GATHERED)]
            counts = sizes[place[mine]]
            # Every posting of every one of these terms.
            other = np.repeat(heads[place[mine]] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            h, theirs, ours = owner[other], p[other], np.repeat(p[mine], counts)
            both = distance(ours, theirs) - distance(ours, absent[h]) - distance(absent[g], theirs) + neither[g, h]
            np.add.at(row, h, both)
        yield row


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from the others of its language, and by which terms.

    ``docs`` has ``text, lang, source``; nulls count as empty text. A language keeps the terms that at
    least ``min_docs`` of its documents hold. Part ``pair`` has every other source of the language with
    the summed distance; part ``term`` has the ``top_terms`` terms that the source uses more than its
    language does. Ranks begin at 1 with the largest value, ties by item. Repeated rows count as
    further documents. A source without terms has its pairs; an empty table gives an empty result.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    per_source = count_terms(named).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    index = per_source.groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("postings"))
    index = stored(index.filter(F.col("docs") >= min_docs).withColumn("id", F.monotonically_increasing_id()), "term-index")
    postings = index.select("lang", "id", "term", "all", F.inline("postings"))

    langs = index.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all").alias("lang_total"), F.sum(F.size("postings")).alias("size"))
    totals = postings.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    # Every part sends a number for each pair of sources, so it gets as many postings at least.
    pairs_sent = F.count("*").over(Window.partitionBy("lang")) ** 2
    groups = stored(groups.withColumn("parts", F.ceil(F.greatest("size", F.lit(1)) / F.greatest(pairs_sent, F.lit(PART_POSTINGS)))), "source-totals")

    shares = postings.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "id", "parts", share(F.col("n"), F.col("total"), F.col("kept")).cast("long").alias("p"),
        share(F.col("all"), F.col("lang_total"), F.col("kept")).cast("long").alias("q"),
    )
    used_more = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    top = used_more.withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top_terms)

    def pairs(sources: pa.Table, found: pa.Table) -> pa.Table:
        names = sources["source"].combine_chunks()
        owner = pa.compute.index_in(found["source"].combine_chunks(), names).to_numpy(zero_copy_only=False)
        rows = accumulate(sources["absent"].to_numpy(), found["id"].to_numpy(), owner.astype(np.int64), found["p"].to_numpy())
        tables = [
            pa.table({"lang": sources["lang"][g + 1 :], "source": names.take(pa.array([g] * (len(names) - g - 1), pa.int32())), "item": names[g + 1 :], "value": row[g + 1 :]})
            for g, row in enumerate(rows)
        ]
        return pa.concat_tables(tables) if tables else pa.table({"lang": names, "source": names, "item": names, "value": pa.array([], pa.int64())})

    absent = share(F.lit(0), F.col("total"), F.col("kept")).cast("long").alias("absent")
    everywhere = groups.select("lang", "source", absent, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("bucket"))
    dealt = shares.select("lang", "source", "id", "p", F.pmod(F.xxhash64("id"), F.col("parts")).alias("bucket"))
    halves = everywhere.groupBy("lang", "bucket").cogroup(dealt.groupBy("lang", "bucket")).applyInArrow(pairs, "lang string, source string, item string, value long")
    whole = halves.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both_ways = whole.select("lang", F.lit("pair").alias("part"), "value", F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))))
    ranked = both_ways.select("lang", "source", "part", "item", "value").withColumn("rank", F.row_number().over(by_value))
    return ranked.unionByName(top)
