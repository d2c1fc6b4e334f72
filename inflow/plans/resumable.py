"""API loads that can be stopped: every run fetches only what has no outcome yet.

Below a table's location, ``answers/run=<n>/block=<b>`` holds the answers of a run as
they came, stored before anything is parsed, and ``data`` the parsed rows of each
block in a folder of the same name. A block is seen once it is complete, so a run that
was stopped loses one block of requests at most. One run per table is assumed at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.config import FeedSpec
from inflow.plans.rest import weather_rows
from inflow.sinks.paths import path_exists
from inflow.sources.rest import FETCH_SCHEMA, RETRYABLE, HttpTransport, Transport, continued, fetch_requests

#: Into how many parts a run divides its requests; changing it for an existing table hides later blocks.
BLOCKS = 4


def _runs(spark: SparkSession, location: str) -> int:
    """How many runs have started."""
    run = 0
    while path_exists(spark, f"{location}/answers/run={run + 1}"):
        run += 1
    return run


def _blocks(spark: SparkSession, location: str, kind: str) -> list[str]:
    """The complete blocks below ``answers`` or ``data``, as ``run=<n>/block=<b>``."""
    every = (f"run={run}/block={block}" for run in range(1, _runs(spark, location) + 1) for block in range(BLOCKS))
    return [block for block in every if path_exists(spark, f"{location}/{kind}/{block}/_SUCCESS")]


def stored_answers(spark: SparkSession, location: str) -> DataFrame:
    """One row per run and request fetched in it: ``request_id``, ``attempts`` (answers
    received in that run), ``status`` and ``body`` of its last answer, and ``run``."""
    schema = f"{FETCH_SCHEMA}, run int, block int"
    blocks = _blocks(spark, location, "answers")
    if not blocks:
        return spark.createDataFrame([], schema).drop("block")
    reader = spark.read.schema(schema).option("basePath", f"{location}/answers")
    return reader.parquet(*(f"{location}/answers/{block}" for block in blocks)).drop("block")


def unfinished(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """The ``requests`` without an outcome, and in ``answered`` how many answers each has had.

    Every status is an outcome but those that stand for a passing failure."""
    final = F.col("status").isNotNull() & ~F.col("status").isin(*RETRYABLE)
    so_far = answers.groupBy("request_id").agg(F.sum("attempts").cast("int").alias("answered"), F.bool_or(final).alias("finished"))
    found = requests.join(so_far, "request_id", "left").where(~F.coalesce("finished", F.lit(False))).drop("finished")
    return found.fillna(0, ["answered"])


def load_stored_answers(spark: SparkSession, spec: FeedSpec, location: str) -> None:
    """Parse the successful answers of every block that has not been parsed yet.

    A block's rows replace what a stopped attempt left, so each body is loaded once."""
    parsed = set(_blocks(spark, location, "data"))
    for block in _blocks(spark, location, "answers"):
        if block not in parsed:
            answers = spark.read.parquet(f"{location}/answers/{block}")
            weather_rows(answers, spec).write.mode("overwrite").parquet(f"{location}/data/{block}")


def ingest_rest_resumable(
    spark: SparkSession,
    requests: DataFrame,
    spec: FeedSpec,
    location: str,
    transport: Transport | None = None,
    max_attempts: int = 2,
    backoff_seconds: float = 1.0,
) -> int:
    """Fetch the ``requests`` that have no outcome yet, up to ``max_attempts`` times each,
    load the successful ones into the table at ``location`` and return the run's number.

    Answers that an earlier run stored but did not load are loaded too. Parameters and
    headers of requests are never stored."""
    run = _runs(spark, location) + 1
    waiting = unfinished(requests, stored_answers(spark, location))
    for block in range(BLOCKS):
        mine = waiting.where(F.pmod(F.hash("request_id"), F.lit(BLOCKS)) == block)
        fetched = fetch_requests(mine, continued(transport or HttpTransport()), max_attempts, backoff_seconds)
        fetched.write.parquet(f"{location}/answers/run={run}/block={block}")
    load_stored_answers(spark, spec, location)
    return run


def scan_resumable(spark: SparkSession, location: str) -> DataFrame:
    """The rows of all successful answers so far."""
    return spark.read.parquet(f"{location}/data").drop("run", "block")
