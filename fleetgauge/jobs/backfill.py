"""Backfill alerts by evaluating rules on historical samples."""

import logging

from pyspark.sql import DataFrame

from fleetgauge.functions.times import DAY_S, bucket_number
from fleetgauge.operators.rule_table import unusable_rules
from fleetgauge.operators.rules import STANDARD_RULES, RuleSet, all_alerts
from fleetgauge.sources.stored import write_table

logger = logging.getLogger(__name__)


def backfill_alerts(
    samples_df: DataFrame, path: str, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Write alerts from all rules to one table, overwriting any previous backfill."""
    day_partition = bucket_number("event_ts", DAY_S)
    return write_table(all_alerts(samples_df, rules), path, day_partition, compact=True)


def report_unusable_rules(rules: DataFrame, path: str) -> DataFrame:
    """Write a report of enabled rules that can never fire, and log a warning if there are any."""
    report_df = write_table(unusable_rules(rules), path)
    if n_unusable := report_df.count():
        logger.warning("%d enabled rules can't be used; see %s", n_unusable, path)
    return report_df
