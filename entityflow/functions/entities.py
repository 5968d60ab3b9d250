"""Operations on entity lists inside one row: dedup, text sets and Jaccard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dedup_entities(ner: Column) -> Column:
    """Keep the first mention of each surface text, in list order.

    Texts compare exactly and null texts are equal to each other, so the first
    category wins. Runs in O(n log n) per list: tag each mention with its
    position, sort by (text, position), keep the head of each run of equal
    texts, then restore list order. A list without repeated texts needs no
    sorting. A null list stays null, an empty one empty. Pass a column, not an
    expression, as the list is read several times.
    """
    tagged = F.transform(
        ner,
        lambda m, i: F.struct(
            m["entity"].alias("e"), i.alias("p"), m["category"].alias("c")
        ),
    )

    def heads(by_text: Column) -> Column:
        return F.filter(by_text, lambda x, i: (i == 0) | ~F.get(by_text, i - 1)["e"].eqNullSafe(x["e"]))

    # A one-element list binds the sorted list, so it is sorted once however often it is read.
    kept = F.transform(F.array(F.sort_array(tagged)), heads)[0]
    in_order = F.sort_array(
        F.transform(kept, lambda x: F.struct(x["p"].alias("p"), x["e"].alias("e"), x["c"].alias("c")))
    )
    first_mentions = F.transform(
        in_order, lambda x: F.struct(x["e"].alias("entity"), x["c"].alias("category"))
    )
    as_they_are = F.transform(ner, lambda m: F.struct(m["entity"].alias("entity"), m["category"].alias("category")))
    return F.when(F.size(F.array_distinct(ner["entity"])) == F.size(ner), as_they_are).otherwise(first_mentions)


def entity_texts(ner: Column) -> Column:
    """Distinct non-null surface texts, sorted by code point; labels ignored."""
    return F.array_sort(
        F.array_distinct(F.filter(F.transform(ner, lambda m: m["entity"]), lambda t: t.isNotNull()))
    )


def jaccard(a: Column, b: Column) -> Column:
    """|A ∩ B| / |A ∪ B| of two string sets; 0 when both are empty, null when either is null."""
    union_size = F.size(F.array_union(a, b))
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(union_size == 0, F.lit(0.0))
        .otherwise(F.size(F.array_intersect(a, b)).cast("double") / union_size)
    )


def count_only_in(a: Column, b: Column) -> Column:
    """Number of elements of set ``a`` missing from set ``b``."""
    return F.size(F.array_except(a, b))


def xxhash_fraction(col: Column, seed: int) -> Column:
    """A uniform value in [0, 1) drawn from a hash of ``col`` and ``seed``; stable across retries."""
    bits = 1 << 53
    return F.pmod(F.xxhash64(F.lit(seed), col), F.lit(bits)) / float(bits)
