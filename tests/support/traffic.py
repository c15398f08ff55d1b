"""Context managers that capture Spark shuffle write and input metrics."""

from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def shuffled(spark):
    """Yield a metrics object whose ``bytes`` is set on exit to the shuffle bytes written within the block."""

    def get_total_shuffle_bytes():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    metrics = SimpleNamespace()
    baseline_bytes = get_total_shuffle_bytes()
    yield metrics
    metrics.bytes = get_total_shuffle_bytes() - baseline_bytes


@contextmanager
def scanned(spark):
    """Yield a metrics object whose ``rows`` is set on exit to the number of rows read from files within the block."""

    def iter_stage_input_records():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = (
            sc.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages_newest_first.hasNext():
            stage = stages_newest_first.next()
            yield stage.stageId(), stage.inputRecords()

    metrics, (baseline_stage_id, _) = SimpleNamespace(), next(
        iter_stage_input_records(), (-1, 0)
    )
    yield metrics
    metrics.rows = sum(
        row_count
        for stage_id, row_count in iter_stage_input_records()
        if stage_id > baseline_stage_id
    )
