"""Test that results are unchanged after losing part of every shuffle, as on executor failure."""

import random

import pytest

from fleetgauge.llm import (
    backoff_scores,
    queries,
    simhash,
    substring_dedup,
    token_counts,
)
from fleetgauge.llm.tables import get_tokenizer_path
from fleetgauge.primitives import joins
from tests.llm.corpus import make_dataframe, generate_words
from tests.support import session_settings

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
OPERATORS = {
    "near_duplicates": lambda docs, _: simhash.near_duplicate_groups(docs),
    "repeated_passages": lambda docs, _: substring_dedup.remove_repeats(docs),
    "backoff_scores": lambda docs, _: backoff_scores.backoff_scores(docs),
    "token_counts": lambda docs, cache_path: token_counts.count_tokens(
        docs, get_tokenizer_path(queries.COUNTING_TOKENIZER), cache_path
    ),
}


class ShuffleOutputTracker:
    """Count and remove the shuffle map outputs registered with the session."""

    def __init__(self, spark):
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        self._executor = spark_env.blockManager().shuffleServerId()
        self._tracker = spark_env.mapOutputTracker()
        jvm_statuses = self._tracker.shuffleStatuses().values().toList()
        self._statuses = [jvm_statuses.apply(n) for n in range(jvm_statuses.size())]

    def lose_first_outputs(self):
        for status in self._statuses:
            if status.numAvailableMapOutputs():
                status.removeMapOutput(0, self._executor)
        self._tracker.incrementEpoch()

    def n_outputs(self):
        return sum(status.numAvailableMapOutputs() for status in self._statuses)


@pytest.mark.parametrize("name", OPERATORS)
def test_recomputed_tasks_produce_same_rows(spark, monkeypatch, tmp_path, name):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(backoff_scores, "FLOOD_BYTES", 5000)
    rng = random.Random(23)
    passage = generate_words(rng, 40)
    rows = [(n, f"{generate_words(rng, 30)} {passage}") for n in range(100)] + [
        (100, passage)
    ] * 50
    docs = make_dataframe(spark, rng.sample(rows, len(rows)))

    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        result_df = OPERATORS[name](docs, str(tmp_path))
        expected = sorted(result_df.collect())
        tracker = ShuffleOutputTracker(spark)
        tracker.lose_first_outputs()
        n_outputs_after_loss = tracker.n_outputs()
        assert sorted(result_df.collect()) == expected
    assert tracker.n_outputs() > n_outputs_after_loss
