"""DuckDB expressions shared by the reference statements beside each analysis.

The statements restate what an analysis returns in plain SQL over the tables
registered under their own names; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from prlens.functions.time import ISO_INSTANT_PATTERN

WHITESPACE_SQL = (r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
                  r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")


def words(col: str) -> str:
    """Runs of non-whitespace characters in ``col`` (null stays null)."""
    return f"len(regexp_extract_all({col}, '[^{WHITESPACE_SQL}]+'))"


def instant(col: str) -> str:
    """ISO-8601 text or timestamp ``col`` as a zoned timestamp; bad text gives null."""
    return (f"(CASE WHEN regexp_matches({col}::VARCHAR, '{ISO_INSTANT_PATTERN}') "
            f"THEN try_cast({col} AS TIMESTAMPTZ) END)")


def extension(col: str) -> str:
    """Lower-cased text after the last '.' of the final path segment ('' if none)."""
    return f"lower(regexp_extract(regexp_extract({col}, '([^/]*)$', 1), '\\.([^.]*)$', 1))"


def has_phrase(col: str, phrases: Sequence[str]) -> str:
    """Whether folded ``col`` contains any phrase (false for null)."""
    folded = f"lower(translate({col}, 'İıſK', 'iisk'))"
    tests = " OR ".join(f"contains({folded}, '{p.lower()}')" for p in phrases)
    return f"coalesce(({tests}), false)"


def hours(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 3600000000)"


def days(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 86400000000)"


LATEST_SNAPSHOT = f"""
SELECT * FROM all_pull_request
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {instant('updated_at')} DESC NULLS LAST) = 1
"""
