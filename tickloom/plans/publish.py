"""Publish the exchange's raw responses as messages on the tick topic."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickloom.models.messages import (
    PUBLISHED,
    SKIP_REASONS,
    to_records,
    unwrap_responses,
)
from tickloom.sources.topic import Topic

log = logging.getLogger(__name__)


def publish_responses(responses: DataFrame, topic: Topic) -> dict[str, int]:
    """Publish valid responses, skip the rest, and return the count of each outcome."""
    observation = Observation()
    counts = (
        F.count_if(F.col("outcome") == o).alias(o) for o in (PUBLISHED, *SKIP_REASONS)
    )
    topic.publish(to_records(unwrap_responses(responses).observe(observation, *counts)))
    log.info("responses by outcome: %s", observation.get)
    return observation.get
