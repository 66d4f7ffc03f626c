"""Incremental checkpointing of synthesis results, so an interrupted job loses little work."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull

from speechlog import schemas
from speechlog.engines import SynthesizerFactory
from speechlog.functions.audio import MAX_STUB_BYTES, mime_type
from speechlog.operators.synthesis import speaker
from speechlog.plans.broadcasting import semi_join_by_key
from speechlog.plans.ordered import first_per_group
from speechlog.session import shuffle_partitions
from speechlog.sources import filesystem
from speechlog.sources.tables import AppendTable

_SPOOL_SCHEMA = schemas.record(
    name=schemas.STRING,
    mime=schemas.STRING,
    started_at=schemas.INSTANT,
    modified_at=schemas.INSTANT,
    engine_error=schemas.STRING,
    size_bytes=schemas.LONG,
    content=schemas.BINARY,
)
_CLIPS, _FAILURES = "clips", "failures"


class Spool:
    """Staging area for the synthesis attempts of one commit to an audio store under ``output``.

    Tasks write each small batch of completed attempts to its own file, separating usable clips from
    failures. Job reruns and task retries skip attempts that are already spooled. The clips folder
    is then promoted to the commit, so audio is written only once.
    """

    def __init__(self, spark: SparkSession, output: str, commit_number: int) -> None:
        self._spark = spark
        self._number = commit_number
        self._folder = f"{output}/spool/{commit_number}"

    def speak(self, requests: DataFrame, engine: SynthesizerFactory) -> None:
        """Synthesize each ``utterance`` whose clip ``name`` has no spooled attempt yet."""
        pending = requests.filter(isnotnull("utterance"))
        if filesystem.exists(self._spark, f"{self._folder}/{_FAILURES}"):
            pending = pending.join(self._read(_CLIPS, _FAILURES), "name", "left_anti")
        for kind in (_CLIPS, _FAILURES):
            filesystem.create_folder(self._spark, f"{self._folder}/{kind}")
        inputs = pending.select(
            "name", mime_type(col("name")).alias("mime"), "utterance"
        )
        inputs = inputs.repartition(shuffle_partitions(self._spark), "name")
        task = _make_spool_task(
            filesystem.get_qualified_uri(self._spark, self._folder), engine
        )
        inputs.mapInArrow(task, "attempts long").write.format("noop").mode(
            "append"
        ).save()

    def attempts(self) -> DataFrame:
        """Return one attempt per ``name``, without its audio."""
        metadata = _deduplicate_attempts(
            self._read(_CLIPS, _FAILURES).drop("mime", "content")
        )
        return metadata.withColumnRenamed("modified_at", "finished_at")

    def hand_over(self, store: AppendTable, expected_clips: DataFrame) -> None:
        """Commit the clips named in ``expected_clips``, all of which must already be spooled.

        Clips are copied only if the spool contains extra rows, for example after two attempts of
        the same task ran concurrently.
        """
        if self._number in store.commits:
            return
        clips = self._read(_CLIPS)
        if clips.count() == expected_clips.count():
            filesystem.create_folder(self._spark, store.path)
            store.commits.adopt(f"{self._folder}/{_CLIPS}", self._number)
        else:
            deduplicated = _deduplicate_attempts(
                semi_join_by_key(clips, expected_clips, "name")
            )
            store.append(deduplicated.select(*schemas.CLIP.names), self._number)

    def _read(self, *kinds: str) -> DataFrame:
        return self._spark.read.schema(_SPOOL_SCHEMA).parquet(
            *(f"{self._folder}/{k}" for k in kinds)
        )


def _deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    order = [isnotnull("engine_error"), desc("size_bytes"), "modified_at"]
    return first_per_group(attempts, ["name"], order)


def _make_spool_task(
    uri: str, engine: SynthesizerFactory
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    run_id = uuid.uuid4().hex
    synthesize = speaker(engine)
    columns = _SPOOL_SCHEMA.names

    def spool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs.FileSystem.from_uri(uri)
        context = TaskContext.get()
        prefix = f"{run_id}-{context.partitionId()}-"

        def write_batch(rows: pa.Table, kind: str) -> None:
            if len(rows):
                name = f"{prefix}{uuid.uuid4().hex}.parquet"
                pq.write_table(
                    rows.select(columns), f"{root}/_draft-{name}", filesystem=fs
                )
                fs.move(f"{root}/_draft-{name}", f"{root}/{kind}/{name}")

        if context.attemptNumber() > 0:
            files = fs.get_file_info(arrow_fs.FileSelector(root, recursive=True))
            if spooled_paths := [
                file.path for file in files if file.base_name.startswith(prefix)
            ]:
                completed = pq.read_table(
                    spooled_paths, columns=["name"], filesystem=fs
                )["name"]
                batches = (
                    b.filter(pc.invert(pc.is_in(b["name"], completed))) for b in batches
                )

        for batch in synthesize(batches):
            attempts = pa.table(batch).rename_columns({"finished_at": "modified_at"})
            sizes = pc.binary_length(attempts["content"]).cast(pa.int64())
            attempts = attempts.append_column("size_bytes", sizes)
            is_usable = pc.greater(sizes, MAX_STUB_BYTES).fill_null(False)
            write_batch(attempts.filter(is_usable), _CLIPS)
            write_batch(attempts.filter(pc.invert(is_usable)), _FAILURES)
            yield pa.record_batch({"attempts": [len(attempts)]})

    return spool_partition
