"""The refactoring-phrase lexicon and its column expressions.

A lexicon maps a category name to literal phrases. A text carries a
category when one of its phrases is a case-insensitive substring of it.
Callers may pass their own lexicon anywhere the default is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from prlens.functions.text import contains_any, fold_case

Lexicon = Mapping[str, Sequence[str]]

# Self-affirmed refactoring phrases, by category, as written (matching
# ignores case).
BUG_PHRASES = (
    "Minor fixes",
    "Get rid of",
    "Additional fixes",
    "Handle",
)
INTERNAL_PHRASES = (
    "Decoupling",
    "Reduce complexity",
    "Change inheritance",
    "Changed inheritance",
    "Changing inheritance",
    "Better encapsulation",
    "Remove dependency",
    "Removed dependency",
    "Removing dependency",
)
EXTERNAL_PHRASES = (
    "More flexibility",
    "Better readability",
    "Improve readability",
    "Increase readability",
    "Readability improvements",
    "Improve performance",
    "Improving performance",
    "Improved performance",
    "More manageable",
    "More efficient",
    "Performance enhancement",
    "More compatible",
    "Improve usability",
    "To be more robust",
    "Easier to understand",
)
FUNCTIONAL_PHRASES = (
    "New module",
    "Fix some GUI",
    "Move functionality",
    "UI changes",
)
SMELL_PHRASES = (
    "Avoid code duplication",
    "Avoid duplicate code",
    "Code duplication removed",
    "Deleted duplicate code",
    "Deleting duplicate code",
    "Delete duplicate code",
    "Eliminate duplicate code",
    "Reduce code duplication",
    "Refactored duplicate code",
    "Remove code duplication",
    "Removed code duplication",
    "Removing code duplication",
    "Remove duplicate code",
    "Removed duplicate code",
    "Removing duplicate code",
)

DEFAULT_LEXICON: dict[str, tuple[str, ...]] = {
    "bug": BUG_PHRASES,
    "internal": INTERNAL_PHRASES,
    "external": EXTERNAL_PHRASES,
    "functional": FUNCTIONAL_PHRASES,
    "smell": SMELL_PHRASES,
}

CATEGORIES = tuple(DEFAULT_LEXICON)


def all_phrases(lexicon: Lexicon) -> list[str]:
    """Every phrase of the lexicon in category order."""
    return [p for phrases in lexicon.values() for p in phrases]


def category_flags(text: Column, lexicon: Lexicon = DEFAULT_LEXICON) -> dict[str, Column]:
    """One non-null boolean per category telling whether ``text`` carries it."""
    folded = fold_case(text)
    return {category: contains_any(folded, phrases) for category, phrases in lexicon.items()}


def any_phrase(text: Column, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """Whether ``text`` carries any phrase of the lexicon."""
    return contains_any(fold_case(text), all_phrases(lexicon))


def phrase_hits(text: Column | str, phrases: Sequence[str]) -> Column:
    """Array of booleans, one per phrase, telling which phrases ``text`` holds.

    ``text`` is a column or a column name; a name builds the array as one
    SQL expression.
    """
    if isinstance(text, str):
        from prlens.functions.text import contains_any_sql, fold_case_sql

        folded = fold_case_sql(text)
        return F.expr("array(" + ", ".join(contains_any_sql(folded, [p]) for p in phrases) + ")")
    folded = fold_case(text)
    return F.array(*[F.coalesce(folded.contains(F.lit(p.lower())), F.lit(False)) for p in phrases])
