"""Text column functions: word counts, case folding, phrase tests, paths.

All are built-in Spark expressions, so they run inside whole-stage codegen
on the executors.
"""

from __future__ import annotations

from functools import reduce
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words, as in Python's ``str.split()``: the ASCII
# controls U+0009-U+000D and U+001C-U+001F, space, U+0085, no-break space,
# U+1680, U+2000-U+200A, line and paragraph separators, U+202F, U+205F and the
# ideographic space. Zero-width space (U+200B) is a word character.
WHITESPACE_CLASS = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WORD_PATTERN = f"[^{WHITESPACE_CLASS}]+"

# Characters whose case-insensitive match reaches an ASCII letter but which
# ``lower`` does not map onto it: dotted capital I, dotless i, long s and the
# Kelvin sign. They are replaced before lower-casing.
FOLD_FROM = "İıſK"
FOLD_TO = "iisk"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(text: Column | str) -> Column:
    """Number of maximal runs of non-whitespace characters.

    Empty or all-whitespace text gives 0, null stays null.
    """
    return F.regexp_count(col_of(text), F.lit(WORD_PATTERN)).cast("long")


def is_blank(text: Column | str) -> Column:
    """True for empty or all-whitespace text; null for null."""
    return word_count(text) == 0


def fold_case(text: Column | str) -> Column:
    """Lower-case text so that an ASCII phrase matches it case-insensitively."""
    return F.lower(F.translate(col_of(text), FOLD_FROM, FOLD_TO))


def sql_string(value: str) -> str:
    """``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A column name quoted for a Spark SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def fold_case_sql(name: str) -> str:
    """SQL text of ``fold_case`` applied to column ``name``."""
    return f"lower(translate({sql_name(name)}, {sql_string(FOLD_FROM)}, {sql_string(FOLD_TO)}))"


def contains_any_sql(folded_sql: str, phrases: Iterable[str]) -> str:
    """SQL text of ``contains_any`` over the folded text ``folded_sql``."""
    tests = " OR ".join(f"contains({folded_sql}, {sql_string(p.lower())})" for p in phrases)
    return f"coalesce({tests}, false)" if tests else "false"


def contains_any(folded: Column | str, phrases: Iterable[str]) -> Column:
    """True when some phrase is a substring of already folded text.

    Phrases are plain literals (no word boundaries, spaces literal). Null text
    contains nothing, so the result is never null. Given the name of the
    folded column, the whole test reaches Spark as one expression, which keeps
    building plans with long lexicons cheap.
    """
    if isinstance(folded, str):
        return F.expr(contains_any_sql(sql_name(folded), phrases))
    tests = [folded.contains(F.lit(p.lower())) for p in phrases]
    if not tests:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def file_extension(path: Column | str) -> Column:
    """Lower-cased text after the last '.' of the final path segment.

    '' when the file name has no dot; null for a null path.
    """
    name = F.regexp_extract(col_of(path), r"([^/]*)$", 1)
    ext = F.regexp_extract(name, r"\.([^.]*)$", 1)
    return F.when(col_of(path).isNull(), F.lit(None)).otherwise(F.lower(ext))


def contains_any_phrase(text: Column | str, phrases: Iterable[str]) -> Column:
    """Case-insensitive literal substring test of raw text; null text gives false."""
    return contains_any(fold_case(text), phrases)
