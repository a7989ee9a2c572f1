"""Quality filtering by a table of thresholds, compiled into one projection of built-ins.

The default limits follow the rules of Rae et al., "Scaling Language Models" (2021).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.text_stats import build_stat_columns


class Threshold(NamedTuple):
    """A rule that a statistic of ``text_stats`` lies within limits. A limit itself passes."""

    name: str
    statistic: str
    at_least: float | None = None
    at_most: float | None = None

    def is_broken_by(self, value: Column) -> Column:
        """Whether the value lies outside the limits."""
        too_low = F.lit(False) if self.at_least is None else value < self.at_least
        too_high = F.lit(False) if self.at_most is None else value > self.at_most
        return too_low | too_high


BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", at_least=50),
    Threshold("repeated_phrases", "repeat_word_share", at_most=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("odd_word_length", "mean_word_length", at_least=3, at_most=10),
    Threshold("symbols", "symbols_per_word", at_most=0.1),
    Threshold("few_letters", "non_letter_share", at_most=0.25),
    Threshold("shouting", "upper_case_share", at_most=0.4),
    Threshold("few_stop_words", "stop_word_share", at_least=0.03),
    Threshold("repeated_lines", "dup_line_share", at_most=0.3),
    Threshold("bullet_lines", "bullet_line_share", at_most=0.9),
    Threshold("cut_off_lines", "ellipsis_line_share", at_most=0.3),
)

REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def apply_thresholds(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    reported: Sequence[str] = REPORTED_STATISTICS,
) -> DataFrame:
    """Add the ``reported`` statistics, the ``failed_rules`` in table order, and ``kept``.

    Each row is judged alone, so ids, other columns and repeated rows play no part. A null or
    empty text has all statistics zero, which the default table rejects as too short.
    """

    def verdict(statistics: dict[str, Column]) -> Column:
        broken = [
            F.when(rule.is_broken_by(statistics[rule.statistic]), rule.name)
            for rule in thresholds
        ]
        failed = F.array_compact(F.array(*broken).cast("array<string>"))
        return F.struct(
            *(statistics[name].alias(name) for name in reported),
            failed.alias("failed_rules"),
            (F.size(failed) == 0).alias("kept"),
        )

    names = [*reported, *(rule.statistic for rule in thresholds)]
    return docs.drop(*reported, "failed_rules", "kept").select(
        "*", build_stat_columns(names, verdict)
    )
