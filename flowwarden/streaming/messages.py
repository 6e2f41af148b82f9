"""Validation, deduplication and shadow model comparison jobs for the flow topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flowwarden.functions.text import empty_to_null, quoted
from flowwarden.models.scoring import Classifier, model_agreement
from flowwarden.operators.messages import validate_messages, project_payload
from flowwarden.schema import MESSAGE_SCHEMA
from flowwarden.sources.batch_tables import BatchTable, CompactedTable
from flowwarden.sources.storage import cached
from flowwarden.streaming.copies import deduplicate_stream
from flowwarden.streaming.job import ForeachBatchJob, SummaryJob, commit_batch_state


class MessageValidator(ForeachBatchJob):
    """Writes valid messages unchanged to ``passed`` and others to ``quarantine`` with a reason."""

    def __init__(self, spark: SparkSession, folder: str, features: Sequence[str]):
        super().__init__(spark, folder)
        self.features = features
        self.passed = BatchTable(spark, self.path("passed"), MESSAGE_SCHEMA)
        self.quarantine = BatchTable(
            spark,
            self.path("quarantine"),
            f"{MESSAGE_SCHEMA}, reason string, missing_features string, invalid_features string",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(validate_messages(batch, self.features)) as validated:
            self.passed.append(batch_id, validated.filter("reason IS NULL"))
            self.quarantine.append(batch_id, validated.filter("reason IS NOT NULL"))

    def result(self) -> DataFrame:
        return self.quarantine.read()


class MessageDeduplicator(ForeachBatchJob):
    """Writes each distinct parseable payload to ``passed`` once and counts duplicates per file.

    The deduplication key is the payload's SHA-256. State is kept as long as the job folder exists.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.passed = BatchTable(spark, self.path("passed"), MESSAGE_SCHEMA)
        counts_schema = "source_file string, received bigint, kept bigint"
        self.tallies = CompactedTable(
            spark, self.path("tallies"), counts_schema, "source_file"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        parsed = project_payload(stream, []).filter("fields IS NOT NULL")
        messages = parsed.select(
            *stream.columns,
            empty_to_null(F.col("fields.source_file")).alias("source_file"),
        )
        digest = F.unhex(F.sha2("payload", 256))
        deduped = deduplicate_stream(
            messages.withColumn("digest", digest), ["digest"]
        ).drop("digest")
        # Also emit a row with a null payload for every message, to count the total received.
        received = messages.select("source_file")
        return super().writer(deduped.unionByName(received, allowMissingColumns=True))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as cached_batch:
            counts = cached_batch.groupBy("source_file").agg(
                F.count_if(F.isnull("payload")).alias("received"),
                F.count("payload").alias("kept"),
            )
            self.passed.append(batch_id, cached_batch.filter("payload IS NOT NULL"))
            if not self.tallies.append(batch_id, counts):
                commit_batch_state(cached_batch)

    def result(self) -> DataFrame:
        return (
            self.tallies.read()
            .groupBy("source_file")
            .agg(
                F.sum("received").alias("received_count"),
                F.sum("kept").alias("kept_count"),
            )
            .withColumn("resent_count", F.col("received_count") - F.col("kept_count"))
        )


class ShadowComparison(SummaryJob):
    """Runs several models side by side and counts each combination of their predictions."""

    name = "model_agreement"

    def __init__(
        self, spark: SparkSession, folder: str, models: Sequence[Classifier], **options
    ):
        self.models = models
        class_fields = (f"{quoted(model.name + '_class')} string" for model in models)
        self.schema = f"{', '.join(class_fields)}, message_count bigint"
        super().__init__(spark, folder, **options)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return model_agreement(stream, self.models)
