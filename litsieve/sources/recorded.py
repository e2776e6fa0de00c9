"""Replay recorded service responses from a table to reproduce a download offline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, to_json

from litsieve.sources import scratch

_REQUEST_KEY_COLUMNS = ("search_id", "request_kind", "web_env", "retstart")


class RecordedService:
    """Replays the nth recorded response for the nth attempt of a request. Any further attempts time out."""

    retry_pause = 0.0

    def __init__(self, responses: DataFrame):
        attempt = (
            row_number().over(
                Window.partitionBy(*_REQUEST_KEY_COLUMNS).orderBy("answer_id")
            )
            - 1
        )
        keyed_responses = responses.select(
            _request_key(attempt), "http_status", col("body").alias("file_text")
        )
        self._answers = scratch.stage(keyed_responses)

    def send(self, requests: DataFrame) -> DataFrame:
        """Join each request to its recorded response. See :class:`~litsieve.plans.harvest.Service`."""
        keyed_requests = requests.select("*", _request_key(col("attempt")))
        matched_responses = self._answers.join(
            keyed_requests.select("request"), "request", "left_semi"
        )
        return keyed_requests.join(matched_responses, "request", "left").drop("request")


def _request_key(attempt: Column) -> Column:
    return to_json(struct(*_REQUEST_KEY_COLUMNS, attempt.alias("attempt"))).alias(
        "request"
    )
