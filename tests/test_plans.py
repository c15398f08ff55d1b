"""Test query plan properties that matter when running on a cluster."""

import re
from types import SimpleNamespace

import pytest

from tillproof.defaults import BUSINESS_DAY
from tillproof.filesystem import exists, scratch_space, stage_and_clean_up
from tillproof.jobs import JOBS
from tillproof.ledger.report import REPORT_TABLES, get_movements_with_invalid_dates
from tillproof.operators.skew import lookup
from tillproof.session import (
    run_concurrently,
    new_shared_dir,
    get_checkpoint_dir,
    staged,
    using_settings,
)
from tillproof.sources.landing import landed_files
from tillproof.sources.records import read_files
from tillproof.sources.tables import read_tables

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df):
    with using_settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_each_feed_and_parses_each_date_once(spark, sample_dir):
    report_plan = get_physical_plan(JOBS["hidden_gaps"](spark, sample_dir))
    assert report_plan.count("FileScan") == 8 and report_plan.count("try_cast(") == 3
    movements_plan = get_physical_plan(
        get_movements_with_invalid_dates(
            read_tables(spark, sample_dir, *REPORT_TABLES), BUSINESS_DAY
        )
    )
    assert (
        movements_plan.count("FileScan") == 6 and movements_plan.count("try_cast(") == 3
    )


@pytest.mark.parametrize(
    "name",
    [
        "difference_breakdown",
        "control_totals",
        "match_tenders_by_reference",
        "master_conflicts",
        "terminal_fee_fit",
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, sample_dir, name
):
    with using_settings(spark, NO_AUTO_BROADCAST_CONF):
        assert not re.search(
            "Broadcast|Cartesian|Python",
            get_physical_plan(JOBS[name](spark, sample_dir)),
        )


def test_text_files_are_parsed_inside_the_jvm(spark, sample_dir):
    parsed_df = read_files(landed_files(spark, sample_dir), ["card_net", "journal"])
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(parsed_df))


def test_top_ten_limit_is_applied_before_the_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(JOBS["worst_discrepancies"](spark, sample_dir)),
    )


def test_lookup_between_two_aggregations_uses_skew_join(spark):
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    lookup_df = spark.range(3000).selectExpr("id % 1000 AS key").groupBy("key").count()
    with using_settings(spark, NO_AUTO_BROADCAST_CONF | skew_conf):
        totals_df = (
            lookup(skewed_df, lookup_df, ["key"]).groupBy("key").sum("id", "count")
        )
        assert len(totals_df.collect()) == 1000
        assert "skew=true" in get_physical_plan(totals_df)


def test_scratch_space_uses_configured_checkpoint_dir_on_a_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_shared_dir(
        make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session({}))


def test_staged_tables_are_deleted_with_their_scratch_space(spark):
    def stage_table():
        return staged(spark.range(3)).inputFiles()[0]

    def build_with_intermediates():
        intermediate_paths.extend(run_concurrently(spark, stage_table, stage_table))
        return staged(spark.range(5)).where("id > 1")

    unscoped_path = stage_table()
    intermediate_paths = []
    with scratch_space(spark):
        result_df = stage_and_clean_up(spark, build_with_intermediates)
        assert result_df.count() == 3 and not any(
            exists(spark, path) for path in intermediate_paths
        )
    assert exists(spark, unscoped_path) and not exists(spark, result_df.inputFiles()[0])


def test_all_concurrent_actions_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]
