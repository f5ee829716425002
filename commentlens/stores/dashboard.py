"""The dashboard's daily summary table and the three materialized views derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit

from commentlens.functions.periods import to_utc_date
from commentlens.functions.polarity import UNKNOWN
from commentlens.operators import reports
from commentlens.operators.common import cached, join_lookup, sum_per_key
from commentlens.sources.commits import Commit
from commentlens.stores.tables import counter_table, snapshot_table
from commentlens.stores.totals import IncrementalTotals

_KEY_COLUMNS = ["day", "category", "sentiment"]
_KEY_SCHEMA = "day date, category string, sentiment string"

VIEW_SCHEMAS = {
    "sentiment_over_time": "day date, sentiment string, n bigint, share double, likes bigint",
    "top_categories": "sentiment string, rank int, category string, n bigint, likes bigint",
    "volume_trend": "day date, n bigint, previous_day date, change bigint, change_ratio double, likes bigint",
}


class DashboardTables:
    """A summary table of ``counters`` per day, category and sentiment, plus its views, stored under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        top_categories: int = 5,
        counters: Sequence[str] = ("n", "likes"),
    ) -> None:
        schema = ", ".join([_KEY_SCHEMA, *(f"{name} bigint" for name in counters)])
        self._summary = counter_table(spark, f"{path}/summary", schema, _KEY_COLUMNS)
        self._views = {
            name: snapshot_table(spark, f"{path}/{name}", ddl)
            for name, ddl in VIEW_SCHEMAS.items()
        }
        self._top_categories = top_categories
        self._counters = counters

    def summary(self) -> DataFrame:
        """Return the counters per day, category and sentiment, omitting groups with no positive counter."""
        summary_df = self._summary.read().fillna({"category": reports.UNKNOWN_CATEGORY})
        return sum_per_key(summary_df, _KEY_COLUMNS).filter(
            greatest(*self._counters) > 0
        )

    def publish_views(self, commit: Commit | None = None) -> None:
        """Overwrite the views from the summary, skipping any that this commit has already written."""
        with cached(
            self._summary.read(as_writer=True).filter(col("n") > 0)
        ) as summary_df:
            for name, view_df in self._derive_views(summary_df).items():
                self._views[name].replace(view_df, commit or Commit())

    def view(self, name: str) -> DataFrame:
        """Return the last published version of a view listed in ``VIEW_SCHEMAS``."""
        return self._views[name].read()

    def all_views(self) -> DataFrame:
        """Return the union of the three views. ``bucket`` is a day or a category; ``*`` means all sentiments."""
        views = [
            self.view(name).withColumn("view_name", lit(name)) for name in VIEW_SCHEMAS
        ]
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), views
        )
        bucket = coalesce("category", col("day").cast("string")).alias("bucket")
        sentiment = coalesce("sentiment", lit(reports.ROLLUP_ALL)).alias("sentiment")
        return combined_df.select(
            "view_name", bucket, sentiment, "n", "likes", "rank", "change"
        )

    def _derive_views(self, summary: DataFrame) -> dict[str, DataFrame]:
        def sum_by(df: DataFrame, *key: str) -> DataFrame:
            return sum_per_key(df.select(*key, "n", "likes"), key)

        opinions_df = sum_by(
            summary.filter(reports.is_opinion() & col("category").isNotNull()),
            "sentiment",
            "category",
        )
        return {
            "sentiment_over_time": reports.with_share(
                sum_by(summary, "day", "sentiment"), ["day"]
            ),
            "top_categories": reports.rank_top_categories(
                opinions_df, ["sentiment"], self._top_categories, "likes"
            ),
            "volume_trend": reports.with_daily_change(sum_by(summary, "day"), "likes"),
        }


class Dashboard(DashboardTables):
    """Comment and like counts per day, category and sentiment, stored under ``path``.

    A refresh reads only new writes. Late-arriving comments update the day they were posted, and an
    updated comment is retracted from its previous group, even if its video has since changed category.
    With ``by_time``, a comment's current write is the most recently stored one. Use this for a log of
    fetched pages, whose ids may not increase over time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        top_categories: int = 5,
        by_time: bool = False,
    ) -> None:
        super().__init__(spark, path, top_categories)
        tracked_fields = f"{_KEY_SCHEMA}, like_count bigint"
        self._totals = IncrementalTotals(
            spark, f"{path}/ledger", tracked_fields, self._summary, _tally, by_time
        )

    def refresh(
        self, writes: DataFrame, videos: DataFrame, commit: Commit | None = None
    ) -> int:
        """Merge results table writes into the summary and return the number of changed comments.

        Writes without a ``comment_id`` are dropped. A write without a ``write_id`` raises an error.
        """

        def with_group_keys(changes_df: DataFrame) -> DataFrame:
            categorized_df = join_lookup(
                changes_df, videos.select("video_id", "category"), ["video_id"]
            )
            return categorized_df.withColumn("day", to_utc_date(col("ts"))).fillna(
                {"sentiment": UNKNOWN}
            )

        valid_df = reports.select_validated_writes(
            writes,
            "comment_id",
            "video_id",
            "ts",
            "stored_at",
            "sentiment",
            "like_count",
        )
        return self._totals.apply(valid_df, commit or Commit(), with_group_keys)


def _tally(signed: DataFrame) -> DataFrame:
    likes = col("sign") * coalesce("like_count", lit(0))
    return signed.filter(col("day").isNotNull()).withColumns(
        {"n": col("sign"), "likes": likes}
    )
