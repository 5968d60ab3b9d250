"""Offline rule-based entity extraction, expressed as JVM regular expressions.

One scan of the text with the alternation of every rule yields non-overlapping
candidates in text order. A candidate never starts inside a word (negative
lookbehind) and swallows the rest of the word it ends in, so ``oneself`` or
``1990s`` are candidates that no rule matches whole and are dropped. Each kept
candidate takes the label of the rule that matches all of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve English month names.
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"

# Extraction rules as (label, pattern), in the order in which a scan tries them.
RULES = [
    ("DATE", rf"(?:[0-9]{{1,2}} )?(?:{MONTHS}) [0-9]{{4}}|(?:[Aa]bout )?[0-9]+(?:\.[0-9]+)? (?:days|weeks|months|years)"),
    ("PERCENT", r"(?:[Aa]bout )?[0-9]+(?:\.[0-9]+)?%"),
    ("ORDINAL", r"[0-9]+(?:st|nd|rd|th)|first|second|third|fourth|fifth"),
    ("CARDINAL", r"[0-9]+(?:\.[0-9]+)?|one|two|three|four|five"),
    ("NAME", r"\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+){0,3}"),
]

# A word character: any Unicode letter or digit.
WORD = r"[\p{L}\p{N}]"

ALTERNATION = "|".join(f"(?:{pattern})" for _, pattern in RULES)
# Every rule starts with one of these; testing for them first passes over most places of a text quickly.
STARTS = r"[0-9\p{Lu}afost]"
SCAN_PATTERN = f"(?={STARTS})(?<!{WORD})(?:{ALTERNATION}){WORD}*+"


def _label(candidate: Column) -> Column:
    """The label of the rule that matches all of a candidate. No two rules do, so the most frequent one is tried first."""
    expr = None
    for label, pattern in reversed(RULES):
        test = candidate.rlike(rf"\A(?:{pattern})\z")
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def rule_mentions(text: Column) -> Column:
    """Every rule mention of a text as ``array<struct<entity, category>>``, repeats included.

    Null text gives a null list; text without mentions gives ``[]``.
    """
    candidates = F.regexp_extract_all(text, F.lit(SCAN_PATTERN), 0)
    labelled = F.transform(
        candidates, lambda c: F.struct(c.alias("entity"), _label(c).alias("category"))
    )
    return F.filter(labelled, lambda m: m["category"].isNotNull())
