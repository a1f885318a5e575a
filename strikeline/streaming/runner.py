"""Base classes for streaming jobs, handling the output directory, trigger and checkpoint location."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strikeline.config import RunConfig
from strikeline.sources.inputs import Market, stream_table


class StreamJob(ABC):
    """A job that applies each micro-batch to the tables under ``output_dir``."""

    input_table: ClassVar[str]

    def __init__(
        self, spark: SparkSession, output_dir: str, config: RunConfig = RunConfig()
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.config = config

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        config: RunConfig = RunConfig(),
    ) -> StreamJob:
        """Create the job, using ``data_dir`` for any static inputs."""
        return cls(spark, output_dir, config)

    def source(self, data_dir: str) -> DataFrame:
        """Return the job's input as a file stream from ``data_dir``. Any stream with the same schema also works."""
        return stream_table(self.spark, data_dir, self.input_table)

    def prepare(self) -> None:
        """Run any setup needed to process batches. Called before every start, including restarts."""

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Apply a micro-batch to the stored tables. Must be idempotent, as Spark may replay a batch on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, stream: DataFrame, every: str | None = "5 minutes"
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger, or an ``availableNow`` trigger if ``every`` is None."""
        self.prepare()
        writer = stream.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: self.apply(batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.output_dir}/progress"
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the output table."""
        self.start(stream, every=None).awaitTermination()
        return self.result()


class MarketJob(StreamJob, ABC):
    """A job that also reads bars, the volatility index and instruments as static tables from ``data_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        config: RunConfig = RunConfig(),
    ) -> None:
        super().__init__(spark, output_dir, config)
        self.data_dir = data_dir

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        config: RunConfig = RunConfig(),
    ) -> StreamJob:
        return cls(spark, data_dir, output_dir, config)

    def market(self) -> Market:
        """Reload the market tables. A DataFrame created at startup would not pick up newer index readings."""
        return Market.read(self.spark, self.data_dir)
