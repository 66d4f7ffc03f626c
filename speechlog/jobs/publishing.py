"""Journaled writes that keep the audio store, event store and responses consistent."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from speechlog import schemas
from speechlog.functions.audio import clip_name
from speechlog.operators.audio_store import describe_clips
from speechlog.operators.outcomes import Service
from speechlog.session import run_concurrently
from speechlog.sources.tables import COMMIT, AppendTable
from speechlog.sources.workspace import IntermediateTables

Derivation = Callable[[DataFrame], DataFrame]
ClipSupplier = Callable[[AppendTable, DataFrame, int], None]


class Publisher:
    """Writes ``audio``, ``events`` and ``responses`` under an output folder, once per request.

    Outcomes are first committed, without their audio, to a write-ahead journal. Each store is then
    written with the same commit number; ``supply_clips`` receives the audio store, the successful
    outcomes and that number. A job interrupted between writes replays the journal on restart.
    Responses are written last, so a response marks its request as complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        key: str,
        service: Service,
        respond: Derivation,
        log: Derivation | None,
        supply_clips: ClipSupplier,
    ) -> None:
        self.key = key
        self.service = service
        self.audio = AppendTable(spark, f"{output}/audio.parquet", schemas.CLIP)
        self.events = AppendTable(
            spark, f"{output}/events", schemas.EVENT, "json", ignoreNullFields="false"
        )
        self.responses = AppendTable(spark, f"{output}/responses")
        self._journal = AppendTable(spark, f"{output}/journal")
        self._respond = respond
        self._log = log
        self._supply_clips = supply_clips

    def unfinished(self, requests: DataFrame, tables: IntermediateTables) -> DataFrame:
        """Replay journal commits left by an interrupted run and return the pending requests."""
        for commit_number in sorted(self._journal.commits):
            if commit_number not in self.responses.commits:
                self._publish(commit_number)
        return self.responses.unseen(requests, [self.key], tables.write)

    def next_number(self) -> int:
        """Return the commit number that the next call to `record` will use."""
        return self.responses.commits.next_number()

    def record(self, outcomes: DataFrame) -> None:
        """Evaluate the ``outcomes`` of `unfinished` requests once, and publish them."""
        commit_number = self.next_number()
        self._journal.append(outcomes.drop("content"), commit_number)
        self._publish(commit_number)
        self._journal.commits.release(keep=0)

    def with_stored_clips(self, df: DataFrame) -> DataFrame:
        """Add ``size_bytes`` and ``audio_sha256`` of the clip stored for each ``request_id``."""
        clips = describe_clips(self.audio.read()).select(
            "name", "size_bytes", col("content_sha256").alias("audio_sha256")
        )
        name = clip_name(col("request_id"), self.service.extension)
        return df.withColumn("name", name).join(clips, "name", "left").drop("name")

    def _publish(self, commit_number: int) -> None:
        outcomes = self._journal.read_commits([commit_number]).drop(COMMIT)
        name = clip_name(col("request_id"), self.service.extension)
        successes = outcomes.filter("success").withColumn("name", name)
        writes = [lambda: self._supply_clips(self.audio, successes, commit_number)]
        if self._log is not None:
            writes.append(
                lambda: self.events.append(self._log(outcomes), commit_number)
            )
        run_concurrently(outcomes.sparkSession, *writes)
        self.responses.append(self._respond(outcomes), commit_number)
