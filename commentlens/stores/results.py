"""A table of current results whose sentiment labels can be backfilled when the lexicon changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from commentlens.operators.dictionary import LookupTable
from commentlens.operators.scoring import get_relabelled_results
from commentlens.sources import schemas
from commentlens.sources.commits import Commit
from commentlens.stores.tables import versioned_table

_SCHEMA = f"{schemas.RESULT_WRITE}, corrections int, old_sentiment string"


class ResultsBackfill:
    """The latest write for each comment, stored under ``path``.

    A corrected row supersedes the write it corrects, and is itself superseded by any later write.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = versioned_table(
            spark, path, _SCHEMA, ["comment_id"], "write_id", "corrections"
        )

    def load(self, writes: DataFrame) -> int:
        """Upsert results table writes and return the number of distinct comments in them."""
        return self._table.upsert(writes.withColumn("corrections", lit(0)), Commit())

    def rescore(self, lexicon: LookupTable) -> DataFrame:
        """Rescore every comment, then write and return only the rows whose label changed."""
        commit = Commit()
        changed_df = get_relabelled_results(self._table.read(), lexicon)
        self._table.upsert(
            changed_df.withColumn("corrections", col("corrections") + 1), commit
        )
        return self._table.read_commit(commit.name).select(
            "comment_id",
            "write_id",
            "old_sentiment",
            col("sentiment").alias("new_sentiment"),
        )

    def read(self) -> DataFrame:
        """Return the results with all corrections applied."""
        return self._table.read().drop("corrections", "old_sentiment")
