"""Quality of documents from rules that vote, weighed by weak supervision.

Hard rules reject hopeless documents. Each soft rule then votes good or bad, or
abstains. No labels are needed: expectation-maximisation finds, from how the
rules agree over all documents, how often each one is right, and the votes turn
into a posterior probability that the document is good.

Everything runs as native column expressions. Only the counts of vote patterns
(at most three to the power of the number of rules) reach the driver.

Words are longest stretches without ASCII white space. Null and empty texts have
none and fail the hard rules. Repeated rows get equal results. Extra columns are
not read. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.session import materialize

WHITE_SPACE = "\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_POSTERIOR = 0.5
PRIOR_GOOD = 0.8
# First guess of how often a rule is right: a good document shows few faults, a bad one mostly shows
# one fault and passes the other rules. The guess counts like so many votes, which steadies rare ones.
START_RIGHT, PRIOR_VOTES = (0.9, 0.3), 10.0


def measures(docs: DataFrame) -> DataFrame:
    """The counts that all rules read, one row per document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), lambda w: w != "")
    letters = F.translate(text, " " + WHITE_SPACE, "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(" " + WHITE_SPACE))) > 0)
    base = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words"), letters.alias("letters"), lines.alias("lines"))
    # Windows with equal hashes stand next to each other once sorted, each with its place in the text.
    shifted = F.arrays_zip(F.col("words").alias("a"), F.expr("slice(words, 2, greatest(size(words) - 1, 0))").alias("b"),
                           F.expr("slice(words, 3, greatest(size(words) - 2, 0))").alias("c"))
    windows = F.sort_array(F.transform(F.filter(shifted, lambda w: w["c"].isNotNull()),
                                       lambda w, i: F.struct(F.xxhash64(w["a"], w["b"], w["c"]).alias("hash"), i.alias("at"))))
    hashed = base.select("*", windows.alias("windows"))
    previous = F.expr("slice(windows, 1, greatest(size(windows) - 1, 0))")
    following = F.expr("slice(windows, 2, greatest(size(windows) - 1, 0))")
    repeats = F.filter(F.arrays_zip(previous.alias("x"), following.alias("y")), lambda p: p["x"]["hash"] == p["y"]["hash"])
    paired = hashed.select("*", repeats.alias("repeats")).select(
        "doc_id", "words", "letters", "lines",
        F.sort_array(F.array_distinct(F.concat(F.col("repeats.x.at"), F.col("repeats.y.at")))).alias("starts"))
    # A window covers three words, or fewer where the next repeated one begins.
    gaps = F.zip_with(F.expr("slice(starts, 1, greatest(size(starts) - 1, 0))"),
                      F.expr("slice(starts, 2, greatest(size(starts) - 1, 0))"), lambda a, b: F.least(b - a, F.lit(3)))
    covered = F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap) + F.when(F.size("starts") > 0, 3).otherwise(0)

    def count(column: Column) -> Column:
        return column.cast("long")

    return paired.select(
        "doc_id", count(F.size("words")).alias("n_words"), count(F.length("letters")).alias("word_chars"),
        count(F.length("letters") - F.length(F.translate("letters", SYMBOLS, ""))).alias("n_symbols"),
        count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        count(covered).alias("n_repeat_words"), count(F.size("lines")).alias("n_lines"),
        count(F.size(F.array_distinct("words"))).alias("n_distinct_words"),
        count(F.length("letters") - F.length(F.regexp_replace("letters", r"\p{Lu}", ""))).alias("n_capitals"),
        count(F.length("letters") - F.length(F.regexp_replace("letters", r"\p{P}|\p{S}", ""))).alias("n_signs"))


def rule_votes() -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains between its two bounds."""

    def low_is_good(value: Column, good: float, bad: float) -> Column:
        return F.when(value <= good, 1).when(value > bad, -1).otherwise(0)

    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbols": low_is_good(F.col("n_symbols") / words, 0.02, 0.1),
        "repeated_lines": low_is_good(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.1, 0.3),
        "repeated_words": low_is_good(F.col("n_repeat_words") / words, 0.1, 0.2),
        "capitals": low_is_good(F.col("n_capitals") / letters, 0.1, 0.3),
        "signs": low_is_good(F.col("n_signs") / letters, 0.06, 0.12),
        "word_length": F.when((F.col("word_chars") / words).between(3, 10), 1).otherwise(-1),
        "variety": F.when(F.col("n_distinct_words") >= 5 * F.sqrt("n_words"), 1).when(
            F.col("n_distinct_words") < 3 * F.sqrt("n_words"), -1).otherwise(0),
    }


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]], rules: int,
                        rounds: int = 100) -> tuple[float, list[tuple[float, float]]]:
    """Expectation-maximisation over vote patterns and their numbers of documents.

    Returns the share of good documents and, per rule, how often it is right on good and on bad ones.
    """
    good, right = PRIOR_GOOD, [START_RIGHT] * rules
    for _ in range(rounds):
        sums = [[PRIOR_VOTES * START_RIGHT[0], PRIOR_VOTES, PRIOR_VOTES * START_RIGHT[1], PRIOR_VOTES] for _ in range(rules)]
        total = weight = 0.0
        for votes, n in patterns:
            p = 1 / (1 + math.exp(-max(-700.0, min(700.0, _log_odds(votes, good, right)))))
            total, weight = total + n, weight + n * p
            for s, vote in zip(sums, votes):
                if vote:
                    s[0] += n * p * (vote > 0)
                    s[1] += n * p
                    s[2] += n * (1 - p) * (vote < 0)
                    s[3] += n * (1 - p)
        if not total:
            break
        good = min(max((weight + PRIOR_VOTES * PRIOR_GOOD) / (total + PRIOR_VOTES), 0.01), 0.99)
        # A rule that is wrong more often than right on one side would swap the meaning of good and bad.
        right = [(max(a / b, 0.5), max(c / d, 0.1)) for a, b, c, d in sums]
    return good, right


def _log_odds(votes: tuple[int, ...], good: float, right: list[tuple[float, float]]) -> float:
    total = math.log(good / (1 - good))
    for vote, (on_good, on_bad) in zip(votes, right):
        if vote:
            total += math.log(on_good / (1 - on_bad)) if vote > 0 else math.log((1 - on_good) / on_bad)
    return total


def score_quality(docs: DataFrame) -> DataFrame:
    """Measures, ``base_failed``, ``posterior`` (probability of being good) and ``kept`` of every document."""
    votes = rule_votes()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    # Written once: the measures are small beside the texts, and both the estimate and the result read them.
    voted = materialize(measures(docs).select("*", failed.alias("base_failed"), *(v.alias(f"vote_{n}") for n, v in votes.items())),
                        "quality-measures")
    names = [f"vote_{n}" for n in votes]
    counts = voted.where(~F.col("base_failed")).groupBy(*names).count().collect()
    good, right = estimate_accuracies([(tuple(row[:-1]), row[-1]) for row in counts], len(names))
    odds = F.lit(math.log(good / (1 - good)))
    for name, (on_good, on_bad) in zip(names, right):
        odds += F.when(F.col(name) > 0, math.log(on_good / (1 - on_bad))).when(
            F.col(name) < 0, math.log((1 - on_good) / on_bad)).otherwise(0.0)
    posterior = 1 / (1 + F.exp(-odds))
    return voted.withColumn("posterior", posterior).withColumn(
        "kept", ~F.col("base_failed") & (F.col("posterior") >= MIN_POSTERIOR))


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, hard-rule verdict and weighed verdict of every document."""
    return score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior")
