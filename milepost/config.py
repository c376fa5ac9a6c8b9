"""Deployment settings, read from the environment.

Storage credentials are not included: Hadoop's connectors resolve them from the standard
environment variables or the instance role, so they never pass through this library.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from milepost.feeds import DEFAULT_TOPICS, FEEDS, Feed
from milepost.sources.broker import Broker, FileBroker, JsonLinesBroker, KafkaBroker
from milepost.streaming.runner import Store

_FILE_BROKERS = {
    "MILEPOST_MESSAGE_LOG": FileBroker,
    "MILEPOST_MESSAGE_LINES": JsonLinesBroker,
}


@dataclass(frozen=True)
class Settings:
    """The message broker, table storage and feed-to-topic mapping of a deployment."""

    broker: Broker
    store: Store
    topics: Mapping[Feed, str] = field(default_factory=DEFAULT_TOPICS.copy)

    def __post_init__(self) -> None:
        if len(set(self.topics.values())) < len(self.topics):
            raise ValueError(
                f"each feed needs a topic of its own: {list(self.topics.values())}"
            )

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Settings:
        """Load the settings from the environment variables listed in the README."""
        store = Store(
            environment.get("MILEPOST_STORAGE_ROOT", "milepost-storage"),
            checkpoint_root=environment.get("MILEPOST_CHECKPOINT_ROOT"),
            interval=environment.get("MILEPOST_TRIGGER_INTERVAL"),
        )
        topics = {
            feed: environment.get(
                feed.name.upper().replace("_DATA", "_TOPIC"), feed.name
            )
            for feed in FEEDS
        }
        return cls(_create_broker(environment), store, topics)


def _create_broker(environment: Mapping[str, str]) -> Broker:
    batch_limit = environment.get("MILEPOST_BATCH_LIMIT")
    for env_var, broker_cls in _FILE_BROKERS.items():
        if path := environment.get(env_var):
            return broker_cls(
                path, files_per_batch=int(batch_limit) if batch_limit else None
            )
    servers = environment.get("KAFKA_BOOTSTRAP_SERVERS", "localhost:9092")
    return KafkaBroker(
        servers, {"maxOffsetsPerTrigger": batch_limit} if batch_limit else {}
    )
