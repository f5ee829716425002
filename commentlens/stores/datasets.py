"""Export enriched, labelled comments as a dataset file for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from commentlens.operators.common import repartition_if_few_splits
from commentlens.operators.enrichment import NO_PLUGINS, Plugins, enrich
from commentlens.operators.scoring import with_sentiment
from commentlens.operators.vocabulary import Vocabulary
from commentlens.session import materialize
from commentlens.sources import schemas
from commentlens.sources.csv_export import write_csv_file


def export_dataset(
    comments: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    plugins: Plugins = NO_PLUGINS,
) -> int:
    """Write the comments that pass enrichment to one CSV file, deduplicated and sorted by id. Return the record count.

    Each record has the original text, its English translation and the translation's lexicon-based sentiment label.
    """
    enriched_df = enrich(
        repartition_if_few_splits(comments.select("comment_id", "comment")),
        vocabulary,
        plugins=plugins,
    )
    labelled_df = with_sentiment(enriched_df, vocabulary.lexicon, "translated_comment")
    records_df = labelled_df.to(StructType.fromDDL(schemas.DATASET_RECORD)).distinct()
    return write_csv_file(materialize(records_df, "dataset"), path, ["comment_id"])
