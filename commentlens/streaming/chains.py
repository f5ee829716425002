"""End-to-end streaming pipelines."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from commentlens.functions.payloads import decode_record
from commentlens.operators.enrichment import NO_PLUGINS, Plugins
from commentlens.operators.messages import decode_enriched
from commentlens.operators.vocabulary import Vocabulary
from commentlens.sources.commits import Commit, Sink
from commentlens.sources.csv_files import CsvFiles
from commentlens.sources.topics import FolderTopic, Topic
from commentlens.stores.dashboard import Dashboard
from commentlens.stores.deliveries import DeliveryLedger
from commentlens.stores.tables import quarantine_table, results_log_table
from commentlens.streaming import ingest, stages
from commentlens.streaming.runner import Job, Schedule, start

# Schema and unique key of a classified CSV record.
CLASSIFIED_RECORD_SCHEMA = "source_file string, record_no bigint, comment string, given_sentiment string, sentiment string"
RECORD_KEY = ("source_file", "record_no")


class PageDashboardPipeline:
    """Loads landed pages into a results ``log`` and refreshes the dashboard views from it.

    Each thread is counted once, using its latest fetch. Rows with no text, content or id go to ``quarantine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        vocabulary: Vocabulary,
        videos: DataFrame,
        plugins: Plugins = NO_PLUGINS,
    ) -> None:
        self.log = results_log_table(spark, f"{path}/results")
        self.quarantine = quarantine_table(spark, f"{path}/quarantine")
        self.dashboard = Dashboard(spark, path, by_time=True)
        self._chain = stages.build_end_to_end_handler(
            vocabulary, self.log, self.quarantine, plugins, needs_id=True
        )
        self._videos = videos

    def load(self, pages: DataFrame, commit: Commit) -> dict[str, int]:
        """Append the pages' results to the log and refresh the views. Idempotent per commit."""
        counts = self._chain(pages, commit)
        changed = self.dashboard.refresh(
            self.log.read_commit(commit), self._videos, commit
        )
        self.dashboard.publish_views(commit)
        return {**counts, "changed": changed}

    def start(self, pages: DataFrame, schedule: Schedule) -> Job:
        """Start a streaming job that loads pages as they arrive."""
        return start("pages to dashboard", pages, self.load, schedule)


@dataclass(frozen=True)
class StagedPipeline:
    """Runs enrichment, scoring and storage as three streams that record every batch in a shared ``ledger``.

    The stages are decoupled by the ``preprocessed`` and ``results`` topics, so each can fail and restart independently.
    Folder topics preserve a message's raw partition and offset; with Kafka, it gets those of the Kafka topic.
    """

    raw: Topic
    preprocessed: Topic
    results: Topic
    table: Sink
    quarantine: Sink
    ledger: DeliveryLedger

    def start(
        self,
        vocabulary: Vocabulary,
        run_no: int,
        schedule: Schedule,
        plugins: Plugins = NO_PLUGINS,
    ) -> list[Job]:
        """Start or resume the jobs. Pass the same ``run_no`` when restarting after a crash."""

        def with_ledger(job_name: str, *sinks: Sink) -> list[Sink]:
            return [self.ledger.recording(sink, job_name, run_no) for sink in sinks]

        def start_enrich_job(job_schedule: Schedule) -> Job:
            sinks = with_ledger("enrich", self.preprocessed, self.quarantine)
            return stages.start_enrichment(
                self.raw.stream(), vocabulary, *sinks, job_schedule, plugins
            )

        def start_score_job(job_schedule: Schedule) -> Job:
            sinks = with_ledger("score", self.results)
            return stages.start_scoring(
                self.preprocessed.stream(), vocabulary.lexicon, *sinks, job_schedule
            )

        def start_store_job(job_schedule: Schedule) -> Job:
            write_columns = {
                "comment": col("original_comment"),
                "write_id": col("message_id"),
                "stored_at": col("ts"),
            }
            writes = decode_enriched(self.results.stream()).withColumns(write_columns)
            return stages.start_copy(
                writes, *with_ledger("store", self.table), job_schedule
            )

        for topic in (self.preprocessed, self.results):
            if isinstance(topic, FolderTopic):
                topic.create()
        return _start_jobs_in_order(
            {
                "enrich": start_enrich_job,
                "score": start_score_job,
                "store": start_store_job,
            },
            schedule,
        )


def start_classification_pipeline(
    files: CsvFiles, model: PipelineModel, path: str, table: Sink, schedule: Schedule
) -> list[Job]:
    """Start the three jobs that load incoming CSV records into a table with ``CLASSIFIED_RECORD_SCHEMA``.

    The jobs publish records to a raw topic, classify them into a results topic, and store the results.
    """
    spark = files.spark
    raw_topic, results_topic = (
        FolderTopic(spark, f"{path}/{name}") for name in ("raw", "results")
    )
    csv_quarantine, raw_quarantine = (
        quarantine_table(spark, f"{path}/quarantine/{name}") for name in ("csv", "raw")
    )
    raw_topic.create()
    results_topic.create()
    result = decode_record(col("value"), stages.CLASSIFIED_FIELDS).alias("result")
    parsed = results_topic.stream().select("source_file", "record_no", result)
    classified = parsed.select(
        *RECORD_KEY, *(f"result.{name}" for name in stages.CLASSIFIED_FIELDS)
    )
    job_starters = {
        "ingest": lambda job_schedule: ingest.start_csv_ingest(
            files, raw_topic, csv_quarantine, job_schedule
        ),
        "classify": lambda job_schedule: stages.start_classification(
            raw_topic.stream(), model, results_topic, None, raw_quarantine, job_schedule
        ),
        "store": lambda job_schedule: stages.start_copy(
            classified, table, job_schedule
        ),
    }
    return _start_jobs_in_order(job_starters, schedule)


def _start_jobs_in_order(
    job_starters: Mapping[str, Callable[[Schedule], Job]], schedule: Schedule
) -> list[Job]:
    """Start each job with a checkpoint directory named after it. Without a trigger interval, jobs run sequentially."""
    jobs = []
    for name, start_job in job_starters.items():
        jobs.append(
            start_job(replace(schedule, checkpoint=f"{schedule.checkpoint}/{name}"))
        )
        if schedule.interval is None:
            jobs[-1].wait()
    return jobs
