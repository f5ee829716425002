"""A persistent translation cache that avoids translating the same text twice."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    lit,
    min_by,
    octet_length,
    when,
)

from commentlens.functions.language import needs_translation
from commentlens.operators.common import cached, join_lookup
from commentlens.operators.translation import TRANSLATED, Translator
from commentlens.operators.user_code import FAILED, SKIPPED
from commentlens.session import materialize
from commentlens.sources.commits import Commit
from commentlens.sources.tables import KeyedTable

_KEY_COLUMNS = ["language", "cleaned_comment"]
_SCHEMA = "language string, cleaned_comment string, translation string, first_run int, uses bigint, last_run int"

# Together, these limits cap the broadcast of hot cache entries at 10 MB.
POPULAR_ENTRIES = 1_000
MAX_BROADCAST_ENTRY_BYTES = 10_000


class TranslationMemo:
    """Translations keyed by language and cleaned text, stored under ``path``. Entries are never evicted.

    ``first_run`` is the run that created an entry, and ``uses`` is the number of rows that requested it.
    Failed translations are not cached, so later runs retry them. Entries are indexed by key hash, so a run
    reads about one small page per text, regardless of the cache size.
    """

    def __init__(self, spark: SparkSession, path: str, translator: Translator) -> None:
        self._table = KeyedTable(
            spark, path, _SCHEMA, _KEY_COLUMNS, _merge, indexed=True
        )
        self._translator = translator

    def translate(
        self, rows: DataFrame, commit: Commit | None = None, run: int | None = None
    ) -> DataFrame:
        """Return the rows with ``translated_comment``, a ``status``, and ``from_memo`` if an earlier run got the entry.

        Each call is a run of its own, unless several share a ``run`` from ``next_run``. The rows are read several
        times, so they should be cheap to read. Repeating a ``commit`` neither translates nor counts anything again.
        """
        commit = commit or Commit()
        if commit.name not in self._table.commits():
            self._table.upsert(self._entries_for(rows, run or self.next_run()), commit)
        is_cached = col("first_run").isNotNull()
        text = col("cleaned_comment")
        output_columns = {
            "translated_comment": when(is_cached, col("translation")).otherwise(text),
            "status": when(is_cached, TRANSLATED)
            .when(_is_translatable(), FAILED)
            .otherwise(SKIPPED),
            "from_memo": is_cached & (col("first_run") < col("last_run")),
        }
        joined_df = _join_cache_entries(rows, self._table.read_commit(commit.name))
        return joined_df.withColumns(output_columns).drop(
            "translation", "first_run", "last_run"
        )

    def next_run(self) -> int:
        """Return a run number greater than all previous ones."""
        return self._table.write_count() + 1

    def for_batches(self) -> Callable[[Commit], Translator]:
        """Return a factory that creates a translator per micro-batch. A batch counts as one run, even if replayed.

        Each batch stays persisted until the next one is translated.
        """
        persisted_batches: list[DataFrame] = []

        def translate_batch(batch_df: DataFrame, commit: Commit) -> DataFrame:
            while persisted_batches:
                persisted_batches.pop().unpersist()
            persisted_batches.append(batch_df.persist())
            # Use a non-streaming commit id so that different jobs can share the cache, one at a time.
            return self.translate(batch_df, Commit(commit.name))

        return lambda commit: lambda batch_df: translate_batch(batch_df, commit)

    def entries(self) -> DataFrame:
        """Return all cached translations."""
        return self._table.read().filter(col("first_run").isNotNull()).drop("last_run")

    def _entries_for(self, rows: DataFrame, run: int) -> DataFrame:
        """Build one entry per distinct text in this run, translating only the cache misses."""
        with cached(
            rows.filter(_is_translatable())
            .groupBy(*_KEY_COLUMNS)
            .agg(count("*").alias("uses"))
        ) as keys_df:
            cache_df = self._table.read_for(keys_df)
            joined_df = keys_df.join(
                cache_df.select(*_KEY_COLUMNS, "translation", "first_run"),
                _KEY_COLUMNS,
                "left",
            )
            lookup_df = materialize(joined_df, "memo-lookup")
        is_cached = col("first_run").isNotNull()

        translated_df = self._translator(
            lookup_df.filter(~is_cached).select(*_KEY_COLUMNS, "uses")
        )
        succeeded = (
            col("status") != FAILED if "status" in translated_df.columns else lit(True)
        )
        new_entries_df = translated_df.select(
            *_KEY_COLUMNS,
            "uses",
            when(succeeded, col("translated_comment")).alias("translation"),
            when(succeeded, run).alias("first_run"),
        )
        return (
            lookup_df.filter(is_cached)
            .unionByName(new_entries_df)
            .withColumn("last_run", lit(run))
        )


def _is_translatable() -> Column:
    language = col("language")
    return (
        language.isNotNull()
        & needs_translation(language)
        & col("cleaned_comment").isNotNull()
    )


def _join_cache_entries(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each row to its cache entry. Hot keys are broadcast to avoid a skewed shuffle."""
    entry_bytes = octet_length(concat_ws("", *_KEY_COLUMNS, "translation"))
    hot_df = entries.filter(entry_bytes <= MAX_BROADCAST_ENTRY_BYTES).orderBy(
        desc("uses"), *_KEY_COLUMNS
    )
    hot_df = broadcast(hot_df.limit(POPULAR_ENTRIES).drop("uses"))
    translatable_df = rows.filter(_is_translatable())
    cold_joined_df = join_lookup(
        translatable_df.join(hot_df, _KEY_COLUMNS, "left_anti"),
        entries.drop("uses"),
        _KEY_COLUMNS,
    )
    joined_df = translatable_df.join(hot_df, _KEY_COLUMNS).unionByName(cold_joined_df)
    return joined_df.unionByName(
        rows.filter(~_is_translatable()), allowMissingColumns=True
    )


def _merge(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_KEY_COLUMNS).agg(
        min_by("translation", "first_run").alias("translation"),
        F.min("first_run").alias("first_run"),
        F.sum("uses").alias("uses"),
        F.max("last_run").alias("last_run"),
    )
