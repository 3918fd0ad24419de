"""Data-quality reports: schemas, repeats, orphans, quarantine and consistency.

Each report reduces its tables with aggregates and anti/left joins on ids;
child keys are counted per value before they meet their parents, so a hot
key costs one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prlens.functions.time import ISO_INSTANT_PATTERN, instant
from prlens.plans import duckdb_sql as _q
from prlens.operators.aggregates import row_fingerprint
from prlens.operators.snapshot import latest_rows, latest_snapshot
from prlens.sources.tables import REQUIRED_COLUMNS, expected_type_ok


def required_column_check(spark: SparkSession, tables: dict[str, DataFrame],
                          required: dict[str, tuple[str, ...]] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required ``(table, column)``: present and of a usable type.

    Only schemas are read; the report is as long as the requirement list.
    """
    rows = []
    for table, columns in required.items():
        schema = {f.name: f.dataType for f in tables[table].schema.fields}
        for column in columns:
            present = column in schema
            rows.append((table, column, present,
                         present and expected_type_ok(column, schema[column])))
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("type_ok", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def _one_row(df: DataFrame, **constants) -> DataFrame:
    return df.select(*[F.lit(v).alias(k) for k, v in constants.items()], *df.columns)


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows, distinct rows, keys, repeated keys and conflicting keys per table.

    The key is each table's first column. Rows are grouped by key and row
    fingerprint, then by key, so whole rows never cross a shuffle.
    """
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        variants = (df.select(F.col(key).alias("_key"), row_fingerprint(df).alias("_row"))
                    .groupBy("_key", "_row").agg(F.count(F.lit(1)).alias("_n")))
        per_key = variants.groupBy("_key").agg(F.sum("_n").alias("_n"),
                                               F.count(F.lit(1)).alias("_variants"))
        summary = per_key.agg(
            F.sum("_n").cast("long").alias("rows"),
            F.sum("_variants").cast("long").alias("distinct_rows"),
            F.count("_key").alias("keys"),
            F.count_if(F.col("_key").isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
            F.count_if(F.col("_key").isNotNull() & (F.col("_variants") > 1)).alias("conflicting_keys"),
        )
        parts.append(_one_row(summary, table_name=name))
    return reduce(DataFrame.unionByName, parts)


# (child table, column, parent table, parent column) for every reference.
REFERENCES = (
    ("pull_request", "repo_id", "repository", "id"),
    ("all_pull_request", "repo_id", "all_repository", "id"),
    ("pr_reviews", "pr_id", "pull_request", "id"),
    ("pr_comments", "pr_id", "pull_request", "id"),
    ("pr_commit_details", "pr_id", "pull_request", "id"),
    ("pr_review_comments", "pull_request_review_id", "pr_reviews", "id"),
    ("pr_review_comments", "in_reply_to_id", "pr_review_comments", "id"),
)


def orphan_reference_report(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Child rows whose referenced parent id does not exist, per reference."""
    parts = []
    for child, column, parent, parent_column in references:
        values = (tables[child].where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
        parents = (tables[parent].select(F.col(parent_column).alias("_v")).distinct()
                   .withColumn("_found", F.lit(True)))
        joined = values.join(parents, "_v", "left")
        orphan = F.col("_found").isNull()
        summary = joined.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphans"),
            F.count_if(orphan).alias("orphan_values"),
        )
        parts.append(_one_row(summary, reference=f"{child}.{column}"))
    return reduce(DataFrame.unionByName, parts)


def _is_instant_text(c: F.Column) -> F.Column:
    return c.rlike(ISO_INSTANT_PATTERN) & F.try_to_timestamp(c).isNotNull()


def quarantine_reasons(prs: DataFrame, repos: DataFrame) -> DataFrame:
    """Every pull-request row with the array of validation rules it breaks."""
    known = repos.select(F.col("id").alias("repo_id")).distinct().withColumn("_known", F.lit(True))
    created_ok = F.coalesce(_is_instant_text(F.col("created_at")), F.lit(False))
    merged_text = F.col("merged_at")
    merged_ok = F.coalesce(_is_instant_text(merged_text), F.lit(False))
    created = instant(prs, "created_at")
    merged = instant(prs, "merged_at")
    reasons = F.array_compact(F.array(
        F.when(~created_ok, F.lit("created_unparsable")),
        F.when(merged_text == "", F.lit("merged_empty")),
        F.when(merged_text.isNotNull() & (merged_text != "") & ~merged_ok, F.lit("merged_unparsable")),
        F.when(created_ok & merged_ok & (merged < created), F.lit("merged_before_created")),
        F.when(F.col("agent").isNull(), F.lit("no_agent")),
        F.when(F.col("_known").isNull(), F.lit("unknown_repo")),
    ))
    return prs.join(known, "repo_id", "left").withColumn("reasons", reasons).drop("_known")


def pull_request_quarantine(prs: DataFrame, repos: DataFrame) -> DataFrame:
    """One row per ``(pr_id, reason)`` for each broken rule; clean rows give none."""
    tagged = quarantine_reasons(prs, repos)
    return tagged.select(F.col("id").alias("pr_id"), F.explode("reasons").alias("reason"))


def split_quarantine(prs: DataFrame, repos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean rows with the input columns, (pr_id, reason) rows)``."""
    tagged = quarantine_reasons(prs, repos)
    clean = tagged.where(F.size("reasons") == 0).select(*prs.columns)
    bad = tagged.select(F.col("id").alias("pr_id"), F.explode("reasons").alias("reason"))
    return clean, bad


def write_quarantine(prs: DataFrame, repos: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean rows and quarantined ``(pr_id, reason)`` rows as Parquet tables."""
    clean, bad = split_quarantine(prs, repos)
    clean.write.mode("overwrite").parquet(clean_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


def curated_consistency_check(prs: DataFrame, repos: DataFrame, all_prs: DataFrame,
                              all_repos: DataFrame) -> DataFrame:
    """Failure counts of the checks that the curated tables are a subset of the full ones."""
    repo_ids = all_repos.select(F.col("id").alias("_id")).distinct()
    pr_ids = all_prs.select(F.col("id").alias("_id")).distinct()
    curated_repo_ids = repos.select(F.col("id").alias("_id")).distinct()

    def missing(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
        return df.join(ids, df[key] == ids["_id"], "left_anti").agg(
            F.count(F.lit(1)).alias("failures"))

    shared_repo = [c for c in repos.columns if c in all_repos.columns]
    full_repo = all_repos.select(*[F.col(c).alias(f"_f_{c}") for c in shared_repo])
    repo_pairs = repos.join(full_repo, repos["id"] == full_repo["_f_id"])
    repo_differs = repo_pairs.where(~reduce(
        lambda a, b: a & b, [repos[c].eqNullSafe(full_repo[f"_f_{c}"]) for c in shared_repo])
    ).agg(F.count(F.lit(1)).alias("failures"))

    # Only snapshots of curated pull requests are compared, so only those are carried on.
    latest = latest_snapshot(all_prs.join(prs.select("id"), "id", "left_semi").select(all_prs.columns))
    shared_pr = [c for c in prs.columns if c in latest.columns]
    full_pr = latest.select(*[F.col(c).alias(f"_f_{c}") for c in shared_pr])
    pr_pairs = prs.join(full_pr, prs["id"] == full_pr["_f_id"])
    pr_differs = pr_pairs.where(~reduce(
        lambda a, b: a & b, [prs[c].eqNullSafe(full_pr[f"_f_{c}"]) for c in shared_pr])
    ).agg(F.count(F.lit(1)).alias("failures"))

    checks = [
        ("repo_not_in_full", missing(repos, "id", repo_ids)),
        ("repo_differs", repo_differs),
        ("pr_not_in_full", missing(prs, "id", pr_ids)),
        ("pr_differs_from_latest", pr_differs),
        ("pr_repo_not_curated", missing(prs, "repo_id", curated_repo_ids)),
    ]
    parts = [_one_row(df, check_name=name) for name, df in checks]
    return reduce(DataFrame.unionByName, parts)


def pr_latest_snapshot(all_prs: DataFrame) -> DataFrame:
    """The latest stored version of every pull request of the raw crawl."""
    return latest_rows(all_prs)


# --- reference SQL (DuckDB) ------------------------------------------------

def _dup_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT count(DISTINCT {key}) FROM {table}) AS keys,
       (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL
                              GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table})
                              WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))
         AS conflicting_keys"""


_FIRST_COLUMNS = {"pull_request": "id", "repository": "id", "all_pull_request": "id",
                  "all_repository": "id", "pr_reviews": "id", "pr_review_comments": "id",
                  "pr_comments": "id", "pr_commit_details": "sha"}

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(_dup_sql(t, k) for t, k in _FIRST_COLUMNS.items())

ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{child}.{column}' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE {column} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL))
         AS orphans,
       count(DISTINCT {column}) FILTER (WHERE {column} NOT IN
         (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_values
FROM {child} WHERE {column} IS NOT NULL""" for child, column, parent, pcol in REFERENCES)

PULL_REQUEST_QUARANTINE_SQL = f"""
WITH f AS (
  SELECT p.id, p.created_at, p.merged_at, p.agent, r.id IS NOT NULL AS known,
         {_q.instant('p.created_at')} AS c, {_q.instant('p.merged_at')} AS m
  FROM pull_request p LEFT JOIN (SELECT DISTINCT id FROM repository) r ON r.id = p.repo_id)
SELECT id AS pr_id, 'created_unparsable' AS reason FROM f WHERE c IS NULL
UNION ALL SELECT id, 'merged_empty' FROM f WHERE merged_at = ''
UNION ALL SELECT id, 'merged_unparsable' FROM f WHERE merged_at <> '' AND m IS NULL
UNION ALL SELECT id, 'merged_before_created' FROM f WHERE c IS NOT NULL AND m IS NOT NULL AND m < c
UNION ALL SELECT id, 'no_agent' FROM f WHERE agent IS NULL
UNION ALL SELECT id, 'unknown_repo' FROM f WHERE NOT known
"""

CURATED_CONSISTENCY_CHECK_SQL = f"""
WITH latest AS ({_q.LATEST_SNAPSHOT})
SELECT 'repo_not_in_full' AS check_name,
       (SELECT count(*) FROM repository WHERE id NOT IN (SELECT id FROM all_repository)) AS failures
UNION ALL SELECT 'repo_differs',
       (SELECT count(*) FROM repository r JOIN all_repository a ON a.id = r.id
        WHERE (r.full_name, r.url, r.language, r.stars, r.forks, r.license)
              IS DISTINCT FROM (a.full_name, a.url, a.language, a.stars, a.forks, a.license))
UNION ALL SELECT 'pr_not_in_full',
       (SELECT count(*) FROM pull_request WHERE id NOT IN (SELECT id FROM all_pull_request))
UNION ALL SELECT 'pr_differs_from_latest',
       (SELECT count(*) FROM pull_request p JOIN latest l ON l.id = p.id
        WHERE (p.number, p.title, p.body, p.agent, p.user_id, p."user", p.state, p.created_at,
               p.updated_at, p.closed_at, p.merged_at, p.repo_id, p.repo_url, p.html_url)
              IS DISTINCT FROM
              (l.number, l.title, l.body, l.agent, l.user_id, l."user", l.state, l.created_at,
               l.updated_at, l.closed_at, l.merged_at, l.repo_id, l.repo_url, l.html_url))
UNION ALL SELECT 'pr_repo_not_curated',
       (SELECT count(*) FROM pull_request WHERE repo_id NOT IN (SELECT id FROM repository))
"""

PR_LATEST_SNAPSHOT_SQL = _q.LATEST_SNAPSHOT
