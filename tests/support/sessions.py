"""Helpers for creating test Spark sessions and running queries concurrently."""

import traceback
from concurrent.futures import ThreadPoolExecutor

from tallylake.catalog import discover_queries
from tallylake.session import build_session

SETTINGS = {
    "spark.sql.shuffle.partitions": "2",
    # Results must not depend on the time zone, so use one far from UTC with a DST gap in the data's date range.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.driver.memory": "4g",
    # The tests run many tiny jobs, so JIT compilation time matters more than peak performance.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    # Disable artifact isolation so sessions can share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def start_session(settings=()):
    session = build_session("tallylake tests", "local[*]", SETTINGS | dict(settings))
    session.sparkContext.setLogLevel("OFF")
    return session


def with_settings(spark, settings):
    """Create a separate Spark session with the given config overrides."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def run_queries(cases):
    """Run (query name, data directory, settings) cases and return an Arrow table or traceback for each."""
    spark = start_session()
    queries = discover_queries()

    def run_case(case):
        name, data_dir, settings = case
        try:
            return queries[name](with_settings(spark, settings), data_dir).toArrow()
        except Exception:
            return traceback.format_exc()

    with ThreadPoolExecutor(6) as pool:
        return list(pool.map(run_case, cases))
