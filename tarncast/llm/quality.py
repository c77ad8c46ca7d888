"""Quality filtering by weak supervision, using only built-in Spark functions.

Each rule votes that a text is good or bad, or abstains. No labels are needed: expectation-maximisation estimates each
rule's accuracy on good and bad texts from the agreement between rules (Dawid and Skene, 1979). Each text is then
scored by the posterior probability that it is good, so a single unreliable rule cannot reject it, but a rule that
good texts never fail can.

The corpus is read once. Fitting uses only the number of texts with each vote pattern.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarncast.functions.values import sum_columns, inverse_logit
from tarncast.llm.quality_signals import text_signals
from tarncast.sources.workspace import materialise, materialise_as_parquet

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


class Rule(NamedTuple):
    """A labelling function that votes on `measure`, a SQL expression over the `text_signals` columns.

    It votes GOOD within the `good` range and BAD outside the `tolerated` range. It abstains in between, or if the
    measure is null.
    """

    name: str
    measure: str
    good: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        """Return the rule's vote for each row of signals."""
        metric = F.expr(self.measure)
        return (
            F.when(metric.between(*self.good), GOOD)
            .when(~metric.between(*self.tolerated), BAD)
            .otherwise(ABSTAIN)
        )


# The tolerated ranges use the web text thresholds from Rae et al. (2021) or Penedo et al. (2024) where available.
RULES = (
    Rule("length", "n_words", good=(50, math.inf), tolerated=(MIN_WORDS, math.inf)),
    Rule(
        "word_length", "try_divide(word_chars, n_words)", good=(4, 7), tolerated=(3, 10)
    ),
    Rule(
        "function_words",
        "try_divide(n_short_words, n_words)",
        good=(0.15, 0.45),
        tolerated=(0.05, 0.75),
    ),
    Rule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        good=(0.85, 1),
        tolerated=(0.7, 1),
    ),
    Rule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        good=(0, 0.05),
        tolerated=(0, 0.2),
    ),
    Rule(
        "symbols", "try_divide(n_symbols, n_words)", good=(0, 0.02), tolerated=(0, 0.1)
    ),
    Rule(
        "marks", "try_divide(n_marks, word_chars)", good=(0, 0.08), tolerated=(0, 0.25)
    ),
    Rule(
        "capitals",
        "try_divide(n_capitals, n_words)",
        good=(0, 0.05),
        tolerated=(0, 0.3),
    ),
    Rule(
        "exclamations",
        "try_divide(n_exclamations, n_words)",
        good=(0, 0.02),
        tolerated=(0, 0.2),
    ),
    Rule(
        "stutters",
        "try_divide(n_stutters, n_words)",
        good=(0, 0.03),
        tolerated=(0, 0.15),
    ),
    Rule(
        "repeated_windows",
        "try_divide(n_repeat_words, n_words)",
        good=(0, 0.05),
        tolerated=(0, 0.12),
    ),
    Rule(
        "repeated_lines",
        "try_divide(n_dup_lines, n_lines)",
        good=(0, 0.05),
        tolerated=(0, 0.3),
    ),
    Rule(
        "sentence_lines",
        "try_divide(n_sentence_lines, n_lines)",
        good=(0.8, 1),
        tolerated=(0.12, 1),
    ),
)

# The priors carry the weight of ten texts, so they only matter for a very small corpus.
_PRIOR_PSEUDOCOUNT = 10
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.99
_PRIOR_ACCURACY_ON_BAD = 0.3

_RULE_SCHEMA = (
    "struct<name string, measure string, good array<double>, tolerated array<double>>"
)
_MODEL_SCHEMA = f"rules array<{_RULE_SCHEMA}>, good_share double, on_good array<double>, on_bad array<double>"


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts, and each rule's accuracy `on_good` and `on_bad` texts, excluding abstentions.

    Most rules detect one kind of low-quality text and pass the rest, so their accuracy on bad texts is well below 0.5.
    """

    rules: tuple[Rule, ...]
    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def log_odds(self) -> list[float]:
        """Return the prior log odds of a good text, then each rule's BAD, ABSTAIN and GOOD log-likelihood ratios."""
        terms = [math.log(self.good_share / (1 - self.good_share))]
        for on_good, on_bad in zip(self.on_good, self.on_bad):
            terms += [
                math.log((1 - on_good) / on_bad),
                0.0,
                math.log(on_good / (1 - on_bad)),
            ]
        return terms

    def judge(self, signals: DataFrame, min_quality: float = 0.5) -> DataFrame:
        """Add `base_failed`, `kept`, `quality` (the posterior probability) and `objections` (the failed rule names).

        A text fails outright if it has under 20 words or over 30% of them in repeated windows. Otherwise it is kept
        if its quality is at least `min_quality`.
        """
        votes = [F.col("votes")[idx] for idx in range(len(self.rules))]
        failed_rules = (
            F.when(vote == BAD, rule.name) for rule, vote in zip(self.rules, votes)
        )
        quality = _posterior(F.lit(self.log_odds()), len(self.rules))
        n_words = F.col("n_words")
        base_failed = (n_words < MIN_WORDS) | (
            100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
        )
        output_columns = {
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= min_quality),
            "quality": quality,
            "objections": F.concat_ws(",", *failed_rules),
        }
        return (
            signals.withColumn("votes", _votes(self.rules))
            .withColumns(output_columns)
            .drop("votes")
        )

    def report(self, signals: DataFrame, min_quality: float = 0.5) -> DataFrame:
        """Return corpus statistics for each `rule`, to show which ranges need tuning. An empty corpus gives no rows.

        on_good, on_bad: the rule's fitted accuracies.
        coverage: the fraction of texts on which it does not abstain.
        n_objections: the number of texts that fail the rule.
        n_alone: the number that fail only this rule.
        n_overruled: the number that fail it but are still kept, which all-must-pass filtering would drop.
        """
        scored = self.judge(signals, min_quality).select(
            "kept", _votes(self.rules).alias("votes")
        )
        has_one_failure = F.size(F.array_remove("votes", BAD)) == len(self.rules) - 1
        votes = scored.select(
            "kept",
            has_one_failure.alias("is_alone"),
            F.posexplode("votes").alias("place", "vote"),
        )
        is_bad_vote = F.col("vote") == BAD
        aggs = {
            "coverage": F.avg((F.col("vote") != ABSTAIN).cast("int")),
            "n_objections": F.count_if(is_bad_vote),
            "n_alone": F.count_if(is_bad_vote & F.col("is_alone")),
            "n_overruled": F.count_if(is_bad_vote & F.col("kept")),
        }
        rule_params = {
            "rule": [rule.name for rule in self.rules],
            "on_good": self.on_good,
            "on_bad": self.on_bad,
        }
        rule_columns = (
            F.lit(list(values))[F.col("place")].alias(name)
            for name, values in rule_params.items()
        )
        return (
            votes.groupBy("place")
            .agg(*(agg.alias(name) for name, agg in aggs.items()))
            .select(*rule_columns, *aggs)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its rules to a new Parquet directory, so later crawls can be scored consistently."""
        rules = [
            (name, sql, *(list(map(float, bounds)) for bounds in ranges))
            for name, sql, *ranges in self.rules
        ]
        model = spark.createDataFrame(
            [(rules, self.good_share, self.on_good, self.on_bad)], _MODEL_SCHEMA
        )
        model.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelModel:
        """Load a saved model. Its rules contain SQL that will be executed, so only load from a trusted source."""
        row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        rules = tuple(
            Rule(name, sql, *map(tuple, ranges)) for name, sql, *ranges in row.rules
        )
        return cls(rules, row.good_share, tuple(row.on_good), tuple(row.on_bad))


def measure(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `text_signals` of each (doc_id, text) row, materialised so each text is read once."""
    return materialise_as_parquet(
        docs.select("doc_id", F.inline(F.array(text_signals("text")))),
        "quality-signals",
    )


def fit_label_model(
    signals: DataFrame, rules: Sequence[Rule] = RULES, tolerance: float = 1e-5
) -> LabelModel:
    """Fit a label model to all signals by EM, iterating until the probabilities converge to within `tolerance`.

    Each iteration is one aggregation over the vote patterns and returns three sums per rule. A rule that would be
    worse than chance is clamped to chance, where its votes carry no weight, to prevent label switching.
    """
    rules = tuple(rules)
    patterns = materialise(signals.groupBy(_votes(rules).alias("votes")).count())
    n_good = (F.col("count") * _posterior(F.col("log_odds"), len(rules))).alias("good")
    model = _estimate_map_model(rules, {})
    while True:
        # A generated column passes the log odds as data, so every iteration reuses the same compiled code.
        log_odds = F.explode(
            F.from_json(F.lit(str([model.log_odds()])), "array<array<double>>")
        )
        with_odds = patterns.withColumn("log_odds", log_odds)
        votes = with_odds.select("votes", "count", n_good).select(
            F.posexplode("votes").alias("rule", "vote"), "*"
        )
        sums = votes.groupBy("rule", "vote").sum("good", "count").collect()
        previous_model, model = model, _estimate_map_model(
            rules,
            {(rule, vote): (n_good, n - n_good) for rule, vote, n_good, n in sums},
        )
        if (
            math.dist(
                *(
                    (m.good_share, *m.on_good, *m.on_bad)
                    for m in (previous_model, model)
                )
            )
            <= tolerance
        ):
            return model


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Fit a model to all (doc_id, text) rows and return each row's `doc_id`, `text_signals` and predictions.

    A null or blank text has no words and fails. Ids are passed through, and duplicate rows are counted separately.
    The `min_quality` threshold is inclusive. Each text is processed in full, using about 40 times its size in memory.
    """
    signals = measure(docs)
    return fit_label_model(signals, rules).judge(signals, min_quality)


def filter_by_quality(
    docs: DataFrame, model: LabelModel, min_quality: float = 0.5
) -> DataFrame:
    """Return the rows whose `text` passes a fitted model, with all their columns. Requires no shuffle."""
    signals = docs.select(
        F.struct("*").alias("row"), F.inline(F.array(text_signals("text")))
    )
    return model.judge(signals, min_quality).filter("kept").select("row.*")


def _votes(rules: Sequence[Rule]) -> Column:
    return F.array(*(rule.vote() for rule in rules))


def _posterior(log_odds: Column, n_rules: int) -> Column:
    evidence = (log_odds[F.col("votes")[idx] + (3 * idx + 2)] for idx in range(n_rules))
    return inverse_logit(sum_columns([log_odds[0], *evidence]))


def _estimate_map_model(
    rules: tuple[Rule, ...], expected: dict[tuple[int, int], tuple[float, float]]
) -> LabelModel:
    """Return the maximum a posteriori model, given the expected good and bad text counts per rule and vote."""

    def smooth_counts(hits: float, misses: float, prior: float) -> tuple[float, float]:
        return hits + prior * _PRIOR_PSEUDOCOUNT, hits + misses + _PRIOR_PSEUDOCOUNT

    accuracies = []
    for idx in range(len(rules)):
        (passed_good, passed_bad), (failed_good, failed_bad) = (
            expected.get((idx, v), (0, 0)) for v in (GOOD, BAD)
        )
        correct_on_good, n_good = smooth_counts(
            passed_good, failed_good, _PRIOR_ACCURACY_ON_GOOD
        )
        correct_on_bad, n_bad = smooth_counts(
            failed_bad, passed_bad, _PRIOR_ACCURACY_ON_BAD
        )
        chance_rate = (correct_on_good + n_bad - correct_on_bad) / (n_good + n_bad)
        accuracies.append(
            (
                max(correct_on_good / n_good, chance_rate),
                max(correct_on_bad / n_bad, 1 - chance_rate),
            )
        )
    good, bad = (
        sum(expected.get((0, vote), (0, 0))[label] for vote in (GOOD, ABSTAIN, BAD))
        for label in (0, 1)
    )
    n_good, n_texts = smooth_counts(good, bad, _PRIOR_GOOD_FRACTION)
    return LabelModel(rules, n_good / n_texts, *zip(*accuracies))
