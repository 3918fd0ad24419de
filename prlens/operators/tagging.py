"""Tagging text fields with lexicon categories.

Text is matched in the table that stores it, before any join, so each text
is folded and searched once and only booleans travel through shuffles.
"""

from __future__ import annotations

from functools import reduce
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prlens.functions.lexicon import DEFAULT_LEXICON, Lexicon
from prlens.functions.text import contains_any, fold_case


TEXT_PARTITIONS = "spark.prlens.textPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal ``df`` over as many tasks as the session setting ``spark.prlens.textPartitions`` says.

    Phrase matching is the costly step, and a table stored as one large row
    group is searched by a single task. Set it for such tables; unset, rows
    stay where the scan puts them and no shuffle is added. Streams are left
    as they are.
    """
    tasks = df.sparkSession.conf.get(TEXT_PARTITIONS, None)
    return df.repartition(int(tasks)) if tasks and not df.isStreaming else df


def flag_name(field: str, category: str) -> str:
    return f"_{field}__{category}"


def tag_field(df: DataFrame, text: str, field: str, keep: Sequence[str],
              lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """``keep`` columns plus one boolean per category for the text column.

    The text is folded once in its own projection; every phrase test then
    scans the folded column.
    """
    return tag_fields(df, {text: field}, keep, lexicon)


def tag_fields(df: DataFrame, texts: dict[str, str], keep: Sequence[str],
               lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """``keep`` plus one boolean per category for each text column of ``texts``.

    ``texts`` maps a text column to the field name its flags carry. All
    texts of one table are folded in one projection and tested in the next,
    so the table is read and spread once however many of its texts are
    searched.
    """
    folded_names = {text: f"_folded_{i}" for i, text in enumerate(texts)}
    folded = spread(df).select(*keep, *[fold_case(F.col(t)).alias(n) for t, n in folded_names.items()])
    kept = [c for c in folded.columns if c not in folded_names.values()]
    flags = [contains_any(folded_names[t], phrases).alias(flag_name(field, c))
             for t, field in texts.items() for c, phrases in lexicon.items()]
    return folded.select(*kept, *flags)


def tag_field_any(df: DataFrame, text: str, field: str, key: str,
                  lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Per key, whether any of its texts carries each category (``bool_or``).

    Many rows per key (a pull request's commit messages or discussion
    comments) reduce to one row per key; partial aggregation keeps a hot key
    to one row per task before the shuffle.
    """
    tagged = tag_field(df, text, field, [key], lexicon)
    names = [flag_name(field, c) for c in lexicon]
    return tagged.groupBy(key).agg(*[F.bool_or(n).alias(n) for n in names])


def any_of(columns: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, columns)


def combine_flags(fields: Sequence[str], lexicon: Lexicon, location_names: dict[str, str],
                  sar_name: str = "is_sar") -> list[Column]:
    """Category, location and overall flags from per-field category flags.

    Missing per-field flags (a field with no matching row after a left join)
    count as false. Returns columns in the order: overall, categories,
    locations.
    """
    from prlens.functions.text import sql_name

    # Each flag reaches Spark as one SQL expression rather than a chain of
    # column calls.
    def flag(field: str, category: str) -> str:
        return f"coalesce({sql_name(flag_name(field, category))}, false)"

    def either(tests: Sequence[str]) -> Column:
        return F.expr("(" + " OR ".join(tests) + ")")

    categories = [either([flag(f, c) for f in fields]).alias(c) for c in lexicon]
    locations = [either([flag(f, c) for c in lexicon]).alias(location_names[f]) for f in fields]
    overall = either([flag(f, c) for f in fields for c in lexicon]).alias(sar_name)
    return [overall, *categories, *locations]


def _folded_fields(df: DataFrame, fields: Sequence[str]) -> tuple[DataFrame, dict[str, Column]]:
    """``df`` plus one folded copy of each text field, and the folded columns."""
    from prlens.functions.text import fold_case

    names = {f: f"_folded_{f}" for f in fields}
    return df.withColumns({n: fold_case(F.col(f)) for f, n in names.items()}), \
        {f: F.col(n) for f, n in names.items()}


def flag_categories(df: DataFrame, fields: Sequence[str],
                    lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """One boolean per category: some phrase of it occurs in any of ``fields``."""
    folded, cols = _folded_fields(df, fields)
    flags = {c: any_of([contains_any(cols[f], ps) for f in fields]) for c, ps in lexicon.items()}
    return folded.withColumns(flags).drop(*[f"_folded_{f}" for f in fields])


def flag_locations(df: DataFrame, fields: Sequence[str], lexicon: Lexicon = DEFAULT_LEXICON,
                   names: dict[str, str] | None = None) -> DataFrame:
    """One boolean per field: some phrase of any category occurs in it."""
    from prlens.functions.lexicon import all_phrases

    folded, cols = _folded_fields(df, fields)
    phrases = all_phrases(lexicon)
    names = names or {f: f"in_{f}" for f in fields}
    flags = {names[f]: contains_any(cols[f], phrases) for f in fields}
    return folded.withColumns(flags).drop(*[f"_folded_{f}" for f in fields])


def flag_any_category(df: DataFrame, fields: Sequence[str], lexicon: Lexicon = DEFAULT_LEXICON,
                      name: str = "is_sar") -> DataFrame:
    """One boolean: some phrase of the lexicon occurs in some field."""
    from prlens.functions.lexicon import all_phrases

    folded, cols = _folded_fields(df, fields)
    phrases = all_phrases(lexicon)
    flag = any_of([contains_any(cols[f], phrases) for f in fields])
    return folded.withColumn(name, flag).drop(*[f"_folded_{f}" for f in fields])
