"""Export and ingestion of labelled comments as a single-file CSV dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from commentlens.operators.messages import decode_json_fields
from commentlens.plans.workspace import Workspace
from commentlens.sources import schemas
from commentlens.sources.csv_files import CsvFiles
from commentlens.sources.data_folder import DataFolder
from commentlens.stores.datasets import export_dataset
from commentlens.streaming.ingest import start_csv_ingest


def csv_dataset_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export labelled comments to one CSV file, ingest it, and return the decoded training topic."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "dataset")
    dataset = CsvFiles(spark, workspace.path("dataset.csv"), schemas.DATASET_RECORD)
    export_dataset(data.table("video_comments"), data.vocabulary, dataset.path)
    start_csv_ingest(
        dataset, workspace.topic, workspace.quarantine, workspace.schedule
    ).wait()
    ingested_df = decode_json_fields(workspace.topic.read(), *dataset.fields)
    return ingested_df.select("record_no", *dataset.fields).withColumn(
        "comment_id", col("comment_id").cast("long")
    )
