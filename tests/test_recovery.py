"""Results stay the same when shuffle output and cached blocks vanish, as with a lost executor."""

import pytest

from forecourt.queries import reports, segments, training
from tests.compare import assert_tables_equal


def simulate_executor_data_loss(spark) -> None:
    """Forget all shuffle output and cached partitions. Checkpoints and tables remain."""
    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        environment.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        reports.monthly_station_report,
        segments.segment_regular,
        training.retrain_one_axis,
    ],
    ids=lambda query: query.__name__,
)
def test_losses_between_steps_change_nothing(
    spark, awkward_dir, no_broadcast, monkeypatch, query
):
    undisturbed = query(spark, awkward_dir).toArrow()

    def followed_by_loss(action):
        def act(rows):
            result = action(rows)
            simulate_executor_data_loss(spark)
            return result

        return act

    frame_class = type(spark.range(0))
    for name in ("collect", "checkpoint"):
        monkeypatch.setattr(
            frame_class, name, followed_by_loss(getattr(frame_class, name))
        )
    assert_tables_equal(query(spark, awkward_dir), undisturbed)
