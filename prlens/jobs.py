"""Entry points: one function per analysis, taking ``(spark, dataset_root)``.

Each reads the tables it needs from ``<dataset_root>/<table>.parquet``,
checks the columns it reads, and returns the result DataFrame without
running it. Writing reports is separate (see ``prlens.sources.reports`` and
``prlens.cli``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prlens.plans import activity, churn, cohorts, graphs, languages, outcomes, phrases, quality, reviews, study, threads
from prlens.sources.tables import REQUIRED_COLUMNS, read_tables

PR = REQUIRED_COLUMNS["pull_request"]
REPO = REQUIRED_COLUMNS["repository"]
REVIEW = REQUIRED_COLUMNS["pr_reviews"]
REVIEW_COMMENT = REQUIRED_COLUMNS["pr_review_comments"]
DETAIL = REQUIRED_COLUMNS["pr_commit_details"]
COMMENT = REQUIRED_COLUMNS["pr_comments"]


def _read(spark: SparkSession, root: str, **needs) -> dict[str, DataFrame]:
    return read_tables(spark, root, needs)


def _review_tables(spark, root):
    t = _read(spark, root, pull_request=PR, repository=REPO, pr_reviews=REVIEW,
              pr_review_comments=REVIEW_COMMENT)
    return t["pull_request"], t["repository"], t["pr_reviews"], t["pr_review_comments"]


def _cohort_tables(spark, root):
    t = _read(spark, root, pr_commit_details=DETAIL, pull_request=PR, pr_comments=COMMENT)
    return t["pr_commit_details"], t["pull_request"], t["pr_comments"]


# --- language rankings -------------------------------------------------------

def language_pr_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, repository=REPO)
    return languages.language_pr_counts(t["pull_request"], t["repository"])


def language_pr_counts_full(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, all_pull_request=PR, all_repository=REPO)
    return languages.language_pr_counts(t["all_pull_request"], t["all_repository"])


def language_merge_rate(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, repository=REPO)
    return languages.language_merge_rate(t["pull_request"], t["repository"])


def language_avg_comments(spark: SparkSession, root: str) -> DataFrame:
    return languages.language_avg_comments(*_review_tables(spark, root))


def language_avg_comment_words(spark: SparkSession, root: str) -> DataFrame:
    return languages.language_avg_comment_words(*_review_tables(spark, root))


def language_avg_reviewers(spark: SparkSession, root: str) -> DataFrame:
    return languages.language_avg_reviewers(*_review_tables(spark, root))


def language_avg_reviewers_excl_author(spark: SparkSession, root: str) -> DataFrame:
    return languages.language_avg_reviewers_excl_author(*_review_tables(spark, root))


def review_depth_report(spark: SparkSession, root: str) -> DataFrame:
    return languages.review_depth_report(*_review_tables(spark, root))


def language_rankings_top5(spark: SparkSession, root: str) -> DataFrame:
    return languages.language_rankings_top5(*_review_tables(spark, root))


def language_curated_share(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, repository=REPO, all_pull_request=PR,
              all_repository=REPO)
    return languages.language_curated_share(t["pull_request"], t["repository"],
                                            t["all_pull_request"], t["all_repository"])


def repository_language_frequencies(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, repository=REPO, all_repository=REPO)
    return languages.repository_language_frequencies(t["repository"], t["all_repository"])


def pr_reviewer_counts(spark: SparkSession, root: str) -> DataFrame:
    prs, _, reviews, comments = _review_tables(spark, root)
    return languages.pr_reviewer_counts(prs, reviews, comments)


# --- refactoring-phrase cohorts ----------------------------------------------

def sar_tagged_rows(spark: SparkSession, root: str) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    return cohorts.sar_tagged_rows(details, prs, comments)


def sar_agent_summary(spark: SparkSession, root: str) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    return cohorts.sar_agent_summary(details, prs, comments)


def sar_agent_summary_per_pr(spark: SparkSession, root: str) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    return cohorts.sar_agent_summary_per_pr(prs, details, comments)


def sar_time_to_first_review(spark: SparkSession, root: str) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    reviews = _read(spark, root, pr_reviews=REVIEW)["pr_reviews"]
    return cohorts.sar_time_to_first_review(prs, details, comments, reviews)


def pr_sar_flags(spark: SparkSession, root: str) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    return cohorts.pr_sar_flags(prs, details, comments)


def sar_phrase_frequencies(spark: SparkSession, root: str) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    return cohorts.sar_phrase_frequencies(prs, details, comments)


def sar_share_by_language(spark: SparkSession, root: str) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    repos = _read(spark, root, repository=REPO)["repository"]
    return cohorts.sar_share_by_language(prs, repos, details, comments)


def sar_merge_days_by_language(spark: SparkSession, root: str) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    repos = _read(spark, root, repository=REPO)["repository"]
    return cohorts.sar_merge_days_by_language(prs, repos, details, comments)


def sar_category_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    return cohorts.sar_category_cooccurrence(prs, details, comments)


def sar_category_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    return cohorts.sar_category_monthly_trend(prs, details, comments)


def sar_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    return cohorts.sar_monthly_trend(prs, details, comments)


def sar_cohort_review_depth(spark: SparkSession, root: str) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    t = _read(spark, root, pr_reviews=REVIEW, pr_review_comments=REVIEW_COMMENT)
    return cohorts.sar_cohort_review_depth(prs, details, comments, t["pr_reviews"],
                                           t["pr_review_comments"])


def sar_custom_lexicon_summary(spark: SparkSession, root: str,
                               lexicon: dict | None = None) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    return cohorts.sar_custom_lexicon_summary(
        prs, details, comments, lexicon or cohorts.EXAMPLE_CUSTOM_LEXICON)


def commit_message_categories(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pr_commit_details=("sha",) + DETAIL)
    return cohorts.commit_message_categories(t["pr_commit_details"])


def comment_join_key_comparison(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pr_commit_details=DETAIL, pr_comments=COMMENT)
    return cohorts.comment_join_key_comparison(t["pr_commit_details"], t["pr_comments"])



def sar_phrase_by_agent(spark: SparkSession, root: str) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    return cohorts.sar_phrase_by_agent(prs, details, comments)

# --- reviews -----------------------------------------------------------------

REVIEW_FULL = REVIEW + ("user", "user_id", "user_type", "state")
REVIEW_COMMENT_FULL = ("id",) + REVIEW_COMMENT + ("user_id", "path", "in_reply_to_id")


def review_comment_prs(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pr_review_comments=REVIEW_COMMENT_FULL, pr_reviews=REVIEW)
    return reviews.review_comment_prs(t["pr_review_comments"], t["pr_reviews"])


def review_comment_language(spark: SparkSession, root: str) -> DataFrame:
    prs, repos, revs, comments = _review_tables(spark, root)
    return reviews.review_comment_language(comments, revs, prs, repos)


def pr_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    prs, _, revs, comments = _review_tables(spark, root)
    return reviews.pr_comment_counts(prs, revs, comments)


def comment_word_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pr_review_comments=("id", "body"))
    return reviews.comment_word_counts(t["pr_review_comments"])


def first_review_latency_by_agent(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_reviews=REVIEW)
    return reviews.first_review_latency_by_agent(t["pull_request"], t["pr_reviews"])


def review_turnaround_by_language(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, repository=REPO, pr_reviews=REVIEW)
    return reviews.review_turnaround_by_language(t["pull_request"], t["repository"], t["pr_reviews"])


def first_review_by_reviewer_type(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_reviews=REVIEW + ("user_type",))
    return reviews.first_review_by_reviewer_type(t["pull_request"], t["pr_reviews"])


def review_rounds_by_language(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, repository=REPO, pr_reviews=REVIEW + ("state",))
    return reviews.review_rounds_by_language(t["pull_request"], t["repository"], t["pr_reviews"])


def language_comment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reviews.language_comment_quantiles(*_review_tables(spark, root))


def review_state_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_reviews=REVIEW_FULL)
    return reviews.review_state_counts(t["pull_request"], t["pr_reviews"])


def self_review_rate_by_agent(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_reviews=REVIEW_FULL,
              pr_review_comments=REVIEW_COMMENT_FULL)
    return reviews.self_review_rate_by_agent(t["pull_request"], t["pr_reviews"],
                                             t["pr_review_comments"])


def top_reviewers(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_reviews=REVIEW_FULL)
    return reviews.top_reviewers(t["pr_reviews"], t["pull_request"])


def changes_requested_before_merge(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_reviews=REVIEW_FULL)
    return reviews.changes_requested_before_merge(t["pull_request"], t["pr_reviews"])


def approval_to_merge_hours(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_reviews=REVIEW_FULL)
    return reviews.approval_to_merge_hours(t["pull_request"], t["pr_reviews"])


def commented_file_extensions(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pr_review_comments=REVIEW_COMMENT_FULL)
    return reviews.commented_file_extensions(t["pr_review_comments"])


def comment_words_bot_vs_human(spark: SparkSession, root: str) -> DataFrame:
    prs, _, revs, comments = _review_tables(spark, root)
    return reviews.comment_words_bot_vs_human(comments, revs, prs)


def language_review_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reviews.language_review_coverage(*_review_tables(spark, root))


def bot_review_share_by_language(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, repository=REPO, pr_reviews=REVIEW_FULL)
    return reviews.bot_review_share_by_language(t["pull_request"], t["repository"], t["pr_reviews"])


def bot_review_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_reviews=REVIEW_FULL)
    return reviews.bot_review_share_by_month(t["pull_request"], t["pr_reviews"])


def approx_distinct_reviewers_by_language(spark: SparkSession, root: str) -> DataFrame:
    prs, repos, revs, comments = _review_tables(spark, root)
    return reviews.approx_distinct_reviewers_by_language(comments, revs, prs, repos)



def reviewer_load_by_week(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_reviews=REVIEW_FULL)
    return reviews.reviewer_load_by_week(t["pr_reviews"], t["pull_request"])

# --- activity ----------------------------------------------------------------

PR_FULL = PR + ("state", "updated_at", "closed_at")
REPO_FULL = REPO + ("full_name", "stars", "license")


def pr_language(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, repository=REPO)
    return activity.pr_language(t["pull_request"], t["repository"])


def pr_merge_times(spark: SparkSession, root: str) -> DataFrame:
    return activity.pr_merge_times(_read(spark, root, pull_request=PR)["pull_request"])


def agent_merge_stats(spark: SparkSession, root: str) -> DataFrame:
    return activity.agent_merge_stats(_read(spark, root, pull_request=PR)["pull_request"])


def author_pr_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.author_pr_summary(_read(spark, root, pull_request=PR)["pull_request"])


def monthly_pr_volume(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, all_pull_request=PR_FULL)
    return activity.monthly_pr_volume(t["all_pull_request"])


def weekly_merge_rate_by_agent(spark: SparkSession, root: str) -> DataFrame:
    return activity.weekly_merge_rate_by_agent(_read(spark, root, pull_request=PR)["pull_request"])


def open_pr_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR_FULL)
    return activity.open_pr_backlog_daily(t["pull_request"])


def approx_merge_days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, all_pull_request=PR_FULL)
    return activity.approx_merge_days_quantiles(t["all_pull_request"])


def pr_discussion_activity(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR,
              pr_comments=COMMENT + ("user", "user_type", "created_at"))
    return activity.pr_discussion_activity(t["pull_request"], t["pr_comments"])


def agent_language_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, repository=REPO)
    return activity.agent_language_matrix(t["pull_request"], t["repository"])


def agent_language_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, repository=REPO)
    return activity.agent_language_rollup(t["pull_request"], t["repository"])


def license_merge_rate(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, repository=REPO_FULL)
    return activity.license_merge_rate(t["pull_request"], t["repository"])


def stars_band_merge_rate(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, all_pull_request=PR_FULL, all_repository=REPO_FULL)
    return activity.stars_band_merge_rate(t["all_pull_request"], t["all_repository"])


def language_merge_days(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, repository=REPO)
    return activity.language_merge_days(t["pull_request"], t["repository"])


# --- commit sizes ------------------------------------------------------------

DETAIL_FULL = DETAIL + ("sha", "filename", "additions", "deletions")


def pr_churn(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_commit_details=DETAIL_FULL)
    return churn.pr_churn(t["pull_request"], t["pr_commit_details"])


def commit_detail_sizes(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pr_commit_details=DETAIL_FULL)
    return churn.commit_detail_sizes(t["pr_commit_details"])


def churn_bucket_merge_rate(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_commit_details=DETAIL_FULL)
    return churn.churn_bucket_merge_rate(t["pull_request"], t["pr_commit_details"])


def merge_days_by_size_band(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_commit_details=DETAIL_FULL)
    return churn.merge_days_by_size_band(t["pull_request"], t["pr_commit_details"])


def largest_prs(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_commit_details=DETAIL_FULL, repository=REPO)
    return churn.largest_prs(t["pull_request"], t["pr_commit_details"], t["repository"])


def extension_mix_by_language(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_commit_details=DETAIL_FULL, repository=REPO)
    return churn.extension_mix_by_language(t["pr_commit_details"], t["pull_request"], t["repository"])


def commit_message_words_by_agent(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_commit_details=DETAIL_FULL)
    return churn.commit_message_words_by_agent(t["pr_commit_details"], t["pull_request"])


def top_repositories_by_prs(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, repository=REPO_FULL)
    return churn.top_repositories_by_prs(t["pull_request"], t["repository"])


# --- data quality ------------------------------------------------------------

def _all_tables(spark: SparkSession, root: str, check: bool = True) -> dict[str, DataFrame]:
    from prlens.sources.tables import TABLE_NAMES, scan_table

    tables = {name: scan_table(spark, root, name) for name in TABLE_NAMES}
    if check:
        from prlens.sources.tables import check_columns
        check_columns(tables, REQUIRED_COLUMNS)
    return tables


def required_column_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.required_column_check(spark, _all_tables(spark, root, check=False))


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_row_report(_all_tables(spark, root, check=False))


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_reference_report(_all_tables(spark, root, check=False))


def pull_request_quarantine(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, repository=REPO)
    return quality.pull_request_quarantine(t["pull_request"], t["repository"])


def curated_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, repository=REPO, all_pull_request=PR,
              all_repository=REPO)
    return quality.curated_consistency_check(t["pull_request"], t["repository"],
                                             t["all_pull_request"], t["all_repository"])


def pr_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, all_pull_request=PR_FULL)
    return quality.pr_latest_snapshot(t["all_pull_request"])


# --- graphs and threads ------------------------------------------------------

def reviewer_author_components(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_reviews=REVIEW_FULL)
    return graphs.reviewer_author_components(t["pull_request"], t["pr_reviews"])


def reviewer_rank(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_reviews=REVIEW_FULL)
    return graphs.reviewer_rank(t["pull_request"], t["pr_reviews"])


def review_thread_depth(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pr_review_comments=REVIEW_COMMENT_FULL)
    return threads.review_thread_depth(t["pr_review_comments"])


def review_thread_sizes_by_language(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pr_review_comments=REVIEW_COMMENT_FULL, pr_reviews=REVIEW,
              pull_request=PR, repository=REPO)
    return threads.review_thread_sizes_by_language(t["pr_review_comments"], t["pr_reviews"],
                                                   t["pull_request"], t["repository"])


# --- reports -----------------------------------------------------------------

def ranking_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the fixed-width report of the pull-request count ranking."""
    from prlens.sources.reports import ranking_lines

    return ranking_lines(language_pr_counts(spark, root), "language", "pr_count")


def report_suite_run(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write every ranking and the cohort summary; return one row per report.

    Reports go to ``output_root``, else to the ``spark.prlens.output.root``
    setting, else to ``reports`` under the shared checkpoint folder.
    """
    from prlens.plans.suite import report_suite
    from prlens.session import checkpoint_root

    tables = _all_tables(spark, root, check=True)
    target = (output_root or spark.conf.get("spark.prlens.output.root", None)
              or f"{checkpoint_root(spark)}/prlens/reports")
    return report_suite(tables, target)


# --- streaming ---------------------------------------------------------------
# Each runs its stream over everything available into fresh folders under the
# shared checkpoint folder, then returns the published result.

def _stream_dirs(spark: SparkSession, name: str) -> str:
    from prlens.session import scratch_path

    return scratch_path(spark, name)


def stream_commit_detail_tagging(spark: SparkSession, root: str) -> DataFrame:
    from prlens.streaming import jobs as S

    base = _stream_dirs(spark, "stream_commit_detail_tagging")
    _read(spark, root, pr_commit_details=DETAIL_FULL)
    S.stream_commit_detail_tagging(S.table_stream(spark, root, "pr_commit_details"),
                                   f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def stream_pr_snapshot_upsert(spark: SparkSession, root: str) -> DataFrame:
    from prlens.streaming import jobs as S

    base = _stream_dirs(spark, "stream_pr_snapshot_upsert")
    raw = _read(spark, root, all_pull_request=PR_FULL)["all_pull_request"]
    S.stream_pr_snapshot_upsert(S.table_stream(spark, root, "all_pull_request"),
                                f"{base}/table", f"{base}/checkpoint")
    return S.snapshot_table(raw, f"{base}/table").read()


def stream_first_review(spark: SparkSession, root: str) -> DataFrame:
    from prlens.streaming import jobs as S

    base = _stream_dirs(spark, "stream_first_review")
    t = _read(spark, root, pull_request=PR, pr_reviews=REVIEW)
    S.stream_first_review(S.table_stream(spark, root, "pr_reviews"), t["pull_request"],
                          f"{base}/table", f"{base}/checkpoint")
    return S.first_review_result(S.first_review_table(spark, f"{base}/table").read())


def stream_review_comments_by_language(spark: SparkSession, root: str) -> DataFrame:
    from prlens.streaming import jobs as S

    base = _stream_dirs(spark, "stream_review_comments_by_language")
    prs, repos, revs, _ = _review_tables(spark, root)
    S.stream_review_comments_by_language(S.table_stream(spark, root, "pr_review_comments"),
                                         revs, prs, repos, f"{base}/table", f"{base}/checkpoint")
    return S.commenters_by_language(S.commenter_table(spark, f"{base}/table").read())


def stream_hourly_comment_volume(spark: SparkSession, root: str) -> DataFrame:
    from prlens.streaming import jobs as S

    base = _stream_dirs(spark, "stream_hourly_comment_volume")
    _read(spark, root, pr_comments=COMMENT + ("user", "user_type", "created_at"))
    S.stream_hourly_comment_volume(S.table_stream(spark, root, "pr_comments"),
                                   f"{base}/hours", f"{base}/checkpoint")
    return S.hourly_volume(spark, f"{base}/hours", f"{base}/checkpoint")


def stream_sar_agent_summary(spark: SparkSession, root: str) -> DataFrame:
    from prlens.sources.versioned import KeyedTable
    from prlens.streaming import jobs as S

    base = _stream_dirs(spark, "stream_sar_agent_summary")
    details, prs, comments = _cohort_tables(spark, root)
    S.stream_sar_agent_summary(S.table_stream(spark, root, "pr_commit_details"), prs, comments,
                               f"{base}/table", f"{base}/checkpoint")
    schema = cohorts.sar_agent_summary(details, prs, comments).schema
    return KeyedTable(spark, f"{base}/table", schema).read().orderBy("agent", "is_sar")


# --- whole pull requests compared ----------------------------------------------

def write_pr_study_table(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the wide per-pull-request table to the new folder ``path``; return it as stored."""
    prs, repos, revs, review_comments = _review_tables(spark, root)
    details, _, comments = _cohort_tables(spark, root)
    table = study.pr_study_table(prs, repos, revs, review_comments, comments, details)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def pr_study_table(spark: SparkSession, root: str) -> DataFrame:
    from prlens.session import scratch_path

    return write_pr_study_table(spark, root, scratch_path(spark, "pr_study_table"))


def merge_chance_by_age(spark: SparkSession, root: str) -> DataFrame:
    details, _, comments = _cohort_tables(spark, root)
    prs = _read(spark, root, pull_request=PR_FULL)["pull_request"]
    return study.merge_chance_by_age(prs, details, comments)


def merge_odds_model(spark: SparkSession, root: str) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    return study.merge_odds_model(prs, _read(spark, root, repository=REPO)["repository"], details, comments)


def sar_time_comparison(spark: SparkSession, root: str) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    return study.sar_time_comparison(prs, details, comments, _read(spark, root, pr_reviews=REVIEW)["pr_reviews"])


def sar_phrase_candidates(spark: SparkSession, root: str) -> DataFrame:
    details, prs, comments = _cohort_tables(spark, root)
    return phrases.sar_phrase_candidates(prs, details, comments)


# --- what surrounds an outcome -------------------------------------------------

SNAPSHOT = ("id", "repo_id", "agent", "title", "created_at", "updated_at", "closed_at", "merged_at")


def language_ranking_confidence(spark: SparkSession, root: str) -> DataFrame:
    return languages.language_ranking_confidence(*_review_tables(spark, root))


def pr_task_attempts(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.pr_task_attempts(_read(spark, root, all_pull_request=SNAPSHOT)["all_pull_request"])


def merge_rate_by_repository_backlog(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.merge_rate_by_repository_backlog(_read(spark, root, all_pull_request=SNAPSHOT)["all_pull_request"])


def agent_repository_retention(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.agent_repository_retention(_read(spark, root, all_pull_request=SNAPSHOT)["all_pull_request"])


def review_bot_agreement(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, pull_request=PR, pr_reviews=(*REVIEW, "state", "user_id", "user_type"))
    return outcomes.review_bot_agreement(t["pull_request"], t["pr_reviews"])


# --- jobs that write their results --------------------------------------------

RANKING_VALUES = {
    "language_pr_counts": "pr_count",
    "language_pr_counts_full": "pr_count",
    "language_merge_rate": "merge_pct",
    "language_avg_comments": "avg_comments",
    "language_avg_comment_words": "avg_words",
    "language_avg_reviewers": "avg_reviewers",
    "language_avg_reviewers_excl_author": "avg_reviewers",
}


def write_language_ranking(spark: SparkSession, root: str, name: str, path: str,
                           k: int = 5) -> DataFrame:
    """Overwrite ``path`` with ranking ``name`` as a text report; return its first ``k`` rows."""
    from prlens.sources.reports import write_ranking

    ranking = globals()[name](spark, root).cache()
    write_ranking(ranking, "language", RANKING_VALUES[name], path)
    return ranking.limit(k)


def write_review_depth_reports(spark: SparkSession, root: str, output_root: str,
                               k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Both review-depth rankings from one read of the four tables, each written as a report.

    The per-language sums are computed once and cached; both rankings and
    their first ``k`` rows derive from them.
    """
    from prlens.sources.reports import write_ranking

    depth = languages.review_depth_by_language(*_review_tables(spark, root)).cache()
    comments = languages.published(languages.language_avg_comments_ranked(depth))
    words = languages.published(languages.language_avg_comment_words_ranked(depth))
    write_ranking(comments, "language", "avg_comments", f"{output_root}/language_avg_comments")
    write_ranking(words, "language", "avg_words", f"{output_root}/language_avg_comment_words")
    return comments.limit(k), words.limit(k)


def write_sar_agent_summary(spark: SparkSession, root: str, path: str,
                            fmt: str = "csv") -> DataFrame:
    """Overwrite ``path`` with the cohort summary (all fifteen columns); return the summary.

    The summary has one row per agent and cohort, so it is cached while it is
    written and handed back for display.
    """
    from prlens.sources.reports import write_summary

    summary = sar_agent_summary(spark, root).cache()
    write_summary(summary, path, fmt)
    return summary


def write_pull_request_quarantine(spark: SparkSession, root: str, clean_path: str,
                                  quarantine_path: str) -> None:
    """Write clean pull requests and ``(pr_id, reason)`` rows of failing ones."""
    t = _read(spark, root, pull_request=PR, repository=REPO)
    quality.write_quarantine(t["pull_request"], t["repository"], clean_path, quarantine_path)


def merge_latest_snapshots(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Merge the raw crawl into the latest-snapshot table at ``target``; return the table.

    Per id the row with the greatest ``updated_at`` of all crawls is current.
    Merging the same crawl again, or crawls in any order, gives the same table.
    """
    from prlens.operators.snapshot import latest_rows
    from prlens.streaming.jobs import snapshot_table

    raw = _read(spark, root, all_pull_request=PR_FULL)["all_pull_request"]
    table = snapshot_table(raw, target, raw.columns)
    committed = table.versions()
    table.change(latest_rows(raw), committed[-1].version + 1 if committed else 0)
    return table.read()


# --- queries that publish -------------------------------------------------------
# Each writes its result where readers of reports look for it and returns the whole of it.

def _published_path(spark: SparkSession, name: str) -> str:
    """Where job ``name`` publishes: under ``spark.prlens.output.root``, else in a fresh folder of this run."""
    from prlens.session import scratch_path

    root = spark.conf.get("spark.prlens.output.root", None)
    return f"{root.rstrip('/')}/{name}" if root else scratch_path(spark, name)


def _publish_ranking(spark: SparkSession, root: str, name: str) -> DataFrame:
    from prlens.sources.reports import write_ranking

    ranking = globals()[name](spark, root).cache()
    write_ranking(ranking, "language", RANKING_VALUES[name], _published_path(spark, name))
    return ranking


def publish_language_pr_counts(spark: SparkSession, root: str) -> DataFrame:
    return _publish_ranking(spark, root, "language_pr_counts")


def publish_language_pr_counts_full(spark: SparkSession, root: str) -> DataFrame:
    return _publish_ranking(spark, root, "language_pr_counts_full")


def publish_language_merge_rate(spark: SparkSession, root: str) -> DataFrame:
    return _publish_ranking(spark, root, "language_merge_rate")


def publish_language_avg_comments(spark: SparkSession, root: str) -> DataFrame:
    return _publish_ranking(spark, root, "language_avg_comments")


def publish_language_avg_comment_words(spark: SparkSession, root: str) -> DataFrame:
    return _publish_ranking(spark, root, "language_avg_comment_words")


def publish_language_avg_reviewers(spark: SparkSession, root: str) -> DataFrame:
    return _publish_ranking(spark, root, "language_avg_reviewers")


def publish_review_depth_report(spark: SparkSession, root: str) -> DataFrame:
    """Write both review-depth rankings as reports; return them side by side."""
    write_review_depth_reports(spark, root, _published_path(spark, "review_depth_report"))
    return review_depth_report(spark, root)


def publish_sar_agent_summary(spark: SparkSession, root: str) -> DataFrame:
    return write_sar_agent_summary(spark, root, _published_path(spark, "sar_agent_summary"))


def publish_pull_request_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean and the quarantine table; return the latter as stored."""
    path = _published_path(spark, "pull_request_quarantine")
    write_pull_request_quarantine(spark, root, f"{path}/clean", f"{path}/quarantine")
    return spark.read.schema("pr_id long, reason string").parquet(f"{path}/quarantine")


def publish_pr_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return merge_latest_snapshots(spark, root, _published_path(spark, "pr_latest_snapshot"))
