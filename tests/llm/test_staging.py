import sys

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from litsieve.llm import memory, minhash, staging
from litsieve.llm.words import PIECE_BYTES
from tests.llm.support import make_documents_df


def max_batch_bytes(session) -> int:
    @arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    texts = session.range(4000, numPartitions=1).selectExpr(
        "repeat(sha(string(id)), 100) AS text"
    )
    return texts.select(batch_bytes("text").alias("size")).agg(F.max("size")).first()[0]


def test_arrow_batch_size_stays_capped_after_workspace_unless_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(staging.ARROW_BATCH_BYTES_KEY, "8m")
    for session in (default_session, configured_session):
        with staging.workspace(session):
            pass
    assert (
        max_batch_bytes(default_session)
        <= PIECE_BYTES
        < max_batch_bytes(configured_session)
    )


def record_commands(monkeypatch, pause: int) -> list[str]:
    """Patch ``run_in_jvm`` and return a list that records subsequent JVM commands."""
    commands, run_in_jvm = [], memory.run_in_jvm

    def run_and_record(spark, command):
        run_in_jvm(spark, command)
        commands.append(command)

    monkeypatch.setattr(memory, "run_in_jvm", run_and_record)
    monkeypatch.setattr(memory, "_PAUSE", pause)
    monkeypatch.setattr(memory, "_next_release", float("-inf"))
    return commands


def test_memory_is_released_between_steps_of_long_running_operator(spark, monkeypatch):
    commands = record_commands(monkeypatch, pause=0)
    assert (
        minhash.near_duplicates(make_documents_df(spark, ["a b", "a b", "c"]))
        .filter("kept")
        .count()
        == 2
    )
    assert commands.count("gcRun") > 10
    assert commands.count("systemTrimNativeHeap") == commands.count("gcRun") * (
        sys.platform == "linux"
    )


def test_memory_release_is_throttled_across_short_steps(spark, monkeypatch):
    commands = record_commands(monkeypatch, pause=10**6)
    with staging.workspace(spark):
        assert [
            staging.stage_and_count(spark.range(size))[1] for size in (1, 2, 3)
        ] == [1, 2, 3]
    assert commands.count("gcRun") == 1
