import _thread
import signal
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallylake.streaming import jobs
from tests.support.probes import get_physical_plan

SHORT_INTERVAL = timedelta(milliseconds=100)


def job(name, bank, lake, process_batch=lambda _: None, interval=SHORT_INTERVAL):
    return jobs.foreach_batch_job(
        name, lake, bank.stream("fraud_flags"), process_batch, interval
    )


def test_stream_failure_stops_all_streams(bank, lake):
    with pytest.raises(StreamingQueryException, match="division by zero"):
        jobs.run(
            [job("healthy", bank, lake), job("broken", bank, lake, lambda _: 1 / 0)]
        )
    assert not lake.spark.streams.active


@pytest.mark.parametrize("number", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_all_streams(bank, lake, number):
    original_handler = signal.getsignal(number)
    signalling_job = job(
        "signalling", bank, lake, lambda _: _thread.interrupt_main(number)
    )
    jobs.run([job("healthy", bank, lake), signalling_job])
    assert not lake.spark.streams.active
    assert signal.getsignal(number) == original_handler


def test_trigger_interval_must_be_positive(bank, lake):
    with pytest.raises(ValueError, match="must be positive"):
        job("restless", bank, lake, interval=timedelta(0))


def test_micro_batches_use_adaptive_query_execution_to_handle_skew(bank, lake):
    plans = []
    job(
        "planning",
        bank,
        lake,
        lambda batch_df: plans.append(get_physical_plan(batch_df.distinct())),
    ).catch_up()
    assert "AdaptiveSparkPlan" in plans[0]


def test_default_settings_do_not_override_or_leak_into_session_config(bank, lake):
    defaults = {
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    observed_values = []
    probe_job = job(
        "probe",
        bank,
        lake,
        lambda batch_df: observed_values.extend(
            map(batch_df.sparkSession.conf.get, defaults)
        ),
    )
    replace(probe_job, default_settings=defaults).catch_up()
    assert observed_values == [lake.spark.conf.get("spark.sql.shuffle.partitions"), "5"]
    assert lake.spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"
