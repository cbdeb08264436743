"""The tick topic, backed by a Kafka broker or by a directory that emulates one.

Both implementations produce and consume records with a string ``payload``. Payloads are sent as
UTF-8 bytes with no message key, so a high-volume pair is spread across all partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import filesystem
from tickloom.sources.table import create_empty_dataframe

_WIRE_SCHEMA = "partition bigint, offset bigint, timestamp timestamp, value binary"
_ENCODED_PAYLOAD = "binary(payload) AS value"


def _decode_records(raw_df: DataFrame) -> DataFrame:
    return raw_df.selectExpr(
        "bigint(partition) AS topic_partition",
        "offset AS record_offset",
        "timestamp AS appended_at",
        "string(value) AS payload",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` package on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, records: DataFrame) -> None:
        """Publish each record's payload. Kafka assigns the partition, offset and timestamp."""
        options = self._options(
            {"topic": self.name, "kafka.retries": "5", "kafka.acks": "all"}
        )
        records.selectExpr(_ENCODED_PAYLOAD).write.format("kafka").options(
            **options
        ).save()

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the earliest offset, or resume from the job's checkpoint."""
        options = self._options({"subscribe": self.name, "startingOffsets": "earliest"})
        return _decode_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic emulated by a directory of Parquet files with Kafka's record columns."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, records: DataFrame) -> None:
        """Append records. With no broker, they must include a partition, offset and timestamp."""
        encoded_df = records.selectExpr(
            "bigint(topic_partition) AS partition",
            "record_offset AS offset",
            "appended_at AS timestamp",
            _ENCODED_PAYLOAD,
        )
        encoded_df.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published records as a batch DataFrame."""
        if not filesystem.exists(spark, self.path):
            return _decode_records(create_empty_dataframe(spark, _WIRE_SCHEMA))
        return _decode_records(spark.read.schema(_WIRE_SCHEMA).parquet(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the beginning, or resume from the job's checkpoint."""
        reader = spark.readStream.schema(_WIRE_SCHEMA).options(**self.options)
        return _decode_records(reader.parquet(self.path))


Topic = KafkaTopic | FolderTopic


def topic_at(address: str) -> Topic:
    """The topic at ``kafka://SERVERS/NAME[?OPTION=VALUE&...]``. Any other address is a folder."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    _, servers, path, query_string, _ = urlsplit(address)
    if not (servers and path.strip("/")):
        raise ValueError("a topic on a broker is written kafka://SERVERS/NAME")
    return KafkaTopic(servers, path.strip("/"), dict(parse_qsl(query_string)))
