"""Finding wording that marks refactoring pull requests but is not in the lexicon yet."""

from __future__ import annotations

import math
import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prlens.functions.lexicon import DEFAULT_LEXICON, Lexicon, all_phrases, any_phrase
from prlens.functions.text import FOLD_FROM, FOLD_TO
from prlens.plans.cohorts import pr_sar_flags

_LETTER = r"[\p{L}\p{M}\p{N}]"

# Characters of text per task. A million hold some 300,000 phrases, which a task
# keeps in memory to tell repeated ones apart.
TASK_TEXT = 4_000_000


def _pattern(phrase: str) -> str:
    """``phrase`` as a regular expression that matches what the case-insensitive phrase test does."""
    folded = {to: "".join(f for f, t in zip(FOLD_FROM, FOLD_TO) if t == to) for to in FOLD_TO}
    return "".join(f"[{c}{c.upper()}{folded.get(c, '')}]" if c.isalpha() and len(c.upper()) == 1 else re.escape(c) for c in phrase.lower())


def words_between_phrases(text: Column, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """The words of a text in order, '' in place of each word that a lexicon phrase touches.

    Words are runs of letters, marks and numbers, A-Z taken as a-z. A phrase
    touches a word if it starts inside it, or started before and reaches it.
    """
    phrases = sorted(all_phrases(lexicon))
    inside = f"(?={_LETTER}*?(?={_LETTER})(?:{'|'.join(map(_pattern, phrases))}))"
    reached = [f"(?<={_pattern(p[:k])})(?={_pattern(p[k:])})" for p in phrases for k in range(1, len(p)) if p[k].isalnum() and not p[k - 1].isalnum()]
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    touched = f"(?:{'|'.join([inside, *reached])}){_LETTER}++|({_LETTER}++)"
    return F.when(any_phrase(text, lexicon), F.regexp_extract_all(lower, F.lit(touched), F.lit(1))).otherwise(
        F.regexp_extract_all(lower, F.lit(f"({_LETTER}++)"), F.lit(1)))


def _runs(words: str) -> Column:
    """Distinct runs of two and of three words in array column ``words``, none across a ''."""
    def run(length: int) -> Column:
        def at(word: Column, i: Column) -> Column:
            run = [word, *[F.get(F.col(words), i + k) for k in range(1, length)]]
            whole = run[0] != ""
            for other in run[1:]:
                whole = whole & (other != "")
            return F.when(whole, F.concat_ws(" ", *run))
        return F.transform(F.col(words), at)
    return F.array_distinct(F.array_compact(F.concat(run(2), run(3))))


def phrase_holders(texts: DataFrame, flags: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """One row ``(phrase, is_sar)`` per phrase and pull request that holds it, rows of a phrase together.

    ``texts`` are ``(pr_id, text)`` rows. The number of tasks follows the
    amount of text, so what a task keeps in memory doesn't grow with the tables.
    """
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, math.ceil(size / TASK_TEXT))
    words = texts.repartition(tasks, "pr_id", "text").select("pr_id", words_between_phrases(F.col("text"), lexicon).alias("_words"))
    return (words.repartition(tasks, "pr_id").join(flags, "pr_id").select("pr_id", "is_sar", F.explode(_runs("_words")).alias("phrase"))
            .distinct().select("phrase", "is_sar").repartition(tasks, "phrase"))


def sar_phrase_candidates(prs: DataFrame, details: DataFrame, comments: DataFrame,
                          lexicon: Lexicon = DEFAULT_LEXICON, k: int = 100) -> DataFrame:
    """The ``k`` phrases of two or three words that most clearly mark pull requests with lexicon phrases.

    Ordered by the lower end of the 95% interval of the odds ratio, so rare
    phrases need a stronger tie than common ones. Only words away from any
    lexicon phrase count. Each commit message is searched once per pull
    request, however many files it touches.
    """
    flags = pr_sar_flags(prs, details, comments, lexicon).select("pr_id", "is_sar")
    own = prs.select(F.col("id").alias("pr_id"), F.explode(F.array("title", "body")).alias("text"))
    messages = details.select("pr_id", F.col("message").alias("text")).distinct()
    texts = own.unionByName(messages).unionByName(comments.select("pr_id", F.col("body").alias("text"))).where("text IS NOT NULL")
    counts = phrase_holders(texts, flags, lexicon).groupBy("phrase").agg(F.count_if("is_sar").alias("sar_prs"), F.count_if(~F.col("is_sar")).alias("other_prs")).checkpoint()
    a, b = F.col("sar_prs") + 0.5, F.col("other_prs") + 0.5
    rest_a, rest_b = (counts.select(c).agg(F.sum(c)).scalar() - F.col(c) + 0.5 for c in ("sar_prs", "other_prs"))
    ratio = a * rest_b / (b * rest_a)
    low = F.col("ratio") / F.exp(1.96 * F.sqrt(1 / a + 1 / b + 1 / rest_a + 1 / rest_b))
    return (counts.withColumn("ratio", ratio).withColumn("low", low).select("phrase", "sar_prs", "other_prs", "ratio", "low")
            .orderBy(F.desc("low"), "phrase").limit(k))
