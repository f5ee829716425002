"""Tests for the trained translator on a synthetic language and on held-out pairs."""

from __future__ import annotations

import json
import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from commentlens import cli
from commentlens.ml import translation
from commentlens.ml.alignment import align
from commentlens.operators.translation import with_backend_translation
from commentlens.plans.translation import (
    enrich_all_scripts,
    machine_translate,
    translation_model,
)
from commentlens.sources.commits import Commit
from commentlens.sources.data_folder import DataFolder
from commentlens.sources.schemas import TABLES
from commentlens.sources.topics import FolderTopic
from commentlens.stores.memo import TranslationMemo
from commentlens.stores.tables import quarantine_table
from commentlens.streaming.runner import Schedule
from commentlens.streaming.stages import start_translation
from tests.building import in_order, make_indexed_df
from tests.comparing import to_sorted_rows

# A synthetic verb-final language with no articles or spaces.
NOUNS = {
    "歌曲": "song",
    "电影": "film",
    "故事": "story",
    "声音": "sound",
    "课程": "lesson",
}
ADJECTIVES = {"美好": "good", "糟糕": "bad", "漫长": "long", "简短": "short"}


@pytest.fixture(scope="module")
def model_path(spark, awkward_dir, tmp_path_factory) -> str:
    base_dir, rows = tmp_path_factory.mktemp("translator"), []
    for (noun, noun_en), (adjective, adjective_en) in product(
        NOUNS.items(), ADJECTIVES.items()
    ):
        rows += [
            (f"{noun}{adjective}是", f"The {noun_en} is {adjective_en}."),
            (f"这个{noun}{adjective}是", f"This {noun_en} is {adjective_en}!"),
        ]
        rows += [(f"看{noun}", f"See the {noun_en}."), (noun, f"The {noun_en}.")] * 2
        rows += [
            (f"{adjective}{noun}", f"{adjective_en} {noun_en}"),
            (f"非常{adjective}", f"Very {adjective_en}"),
            (f"这个{noun}", f"This {noun_en}"),
        ]
    pairs = [
        ("zh", *row, False)
        for row in random.Random(1).sample(rows, len(rows))
        if "歌曲简短" not in row[0]
    ]
    pairs += [("zh", "非常美好", "Never learnt", True)] * 50 + [
        ("zh", "非常", None, False),
        (None, "非常美好", "x", False),
    ]
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], TABLES["translation_pairs"]
    )
    pairs_df.write.parquet(f"{base_dir}/pairs")
    cli.main(
        f"train-translator --pairs {base_dir}/pairs --vocabulary {awkward_dir} --model {base_dir}/model".split()
    )
    return f"{base_dir}/model"


@pytest.mark.parametrize(
    "max_bytes", [1 << 20, 600, 0], ids=["broadcast", "rare ones joined", "all joined"]
)
def test_learns_word_order_and_articles_and_passes_through_unknown_text(
    spark, model_path, max_bytes
):
    texts = ["歌曲简短是", "这个歌曲简短是", "非常美好 bob", "未知", None]
    df = make_indexed_df(spark, texts * 2, "cleaned_comment").withColumn(
        "language", expr("if(n < 5, 'zh', 'es')")
    )
    translated_df = translation.LearntTranslator(
        spark, model_path, max_broadcast_bytes=max_bytes
    )(df)
    assert (
        "Exchange" in translated_df._jdf.queryExecution().executedPlan().toString()
    ) == (max_bytes < 1_000)
    expected_translations = [
        "the song is short",
        "this song is short",
        "very good bob",
        "未知",
        None,
    ]
    assert in_order(translated_df, "translated_comment") == [
        *expected_translations,
        *texts,
    ]


@pytest.mark.parametrize(("band", "target"), [(12, -1), (None, 0)])
def test_word_outside_band_is_aligned_only_when_band_is_disabled(spark, band, target):
    rows = [(["v"], ["verb"])] * 200 + [([f"f{n}"], [f"e{n}"]) for n in range(14)] * 200
    rows.append(
        ([*(f"f{n}" for n in range(14)), "v"], ["verb", *(f"e{n}" for n in range(14))])
    )
    columns = ["pair", "language", "foreign", "english"]
    pairs_df = spark.createDataFrame(
        [(n, "xx", *row) for n, row in enumerate(rows)], columns
    )
    assert to_sorted_rows(align(pairs_df, 1, band).filter("place = 14"), "target") == [
        (target,)
    ]


def test_stream_caches_translations_across_batches_and_runs(
    spark, vocabulary, tmp_path
):
    def backend(text: str, language: str) -> str:
        with (tmp_path / "calls").open("a") as call_log:
            call_log.write(f"{text}\n")
        return {"uno": "one"}[text]

    source = FolderTopic(spark, f"{tmp_path}/source", maxFilesPerTrigger="1")
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    quarantine = quarantine_table(spark, f"{tmp_path}/quarantine")
    schedule = Schedule.once(f"{tmp_path}/progress")
    for batches in ([["¡Uno!", "roto", "12"], ["UNO"]], [["uno", "roto"]]):
        for batch in batches:
            values = [
                json.dumps({"comment": text, "language": "es"}).encode()
                for text in batch
            ]
            source.write(make_indexed_df(spark, values, "value").coalesce(1), Commit())
        cache = TranslationMemo(
            spark, f"{tmp_path}/memo", lambda df: with_backend_translation(df, backend)
        )
        job = start_translation(
            source.stream(), vocabulary.emoji, cache, topic, quarantine, schedule
        )
        assert job.wait()["translation_failures"] == 1
    published = sorted(
        tuple(json.loads(value).values())[2:]
        for (value,) in to_sorted_rows(topic.read(), "value")
    )
    assert published == [
        ("one", False),
        ("one", False),
        ("one", True),
        ("roto", False),
        ("roto", False),
    ]
    assert sorted((tmp_path / "calls").read_text().split()) == ["roto", "roto", "uno"]
    assert to_sorted_rows(quarantine.read(), "reason") == [("too_short",)]


def test_bigram_scores_clip_repeated_bigram_counts(spark):
    rows = [
        (1, "de", "a b a b", "A b, c."),
        (2, "de", "x", "x"),
        (3, "fr", "p q", "q p"),
    ]
    df = spark.createDataFrame(
        rows, "pair_id long, language string, translated_comment string, english string"
    )
    assert to_sorted_rows(translation.bigram_scores(df)) == [
        ("de", 5, 0.4),
        ("fr", 2, 0.0),
    ]


def scores(
    translated_df: DataFrame, data_dir: str, *pooled_languages: str
) -> dict[str, float]:
    """Return bigram scores per language, overall (``all``) and across ``pooled_languages`` (``together``)."""
    pairs_df = (
        DataFolder(translated_df.sparkSession, data_dir)
        .table("translation_pairs")
        .filter("english RLIKE '[a-z]'")
    )
    groups = array(
        "language",
        lit("all"),
        when(col("language").isin(*pooled_languages), "together"),
    )
    joined_df = pairs_df.join(
        translated_df.select("pair_id", "translated_comment"), "pair_id"
    )
    exploded_df = joined_df.withColumn("language", explode(array_compact(groups)))
    return dict(
        to_sorted_rows(translation.bigram_scores(exploded_df), "language", "score")
    )


def test_exported_model_translates_held_out_pairs_and_ingested_comments(
    spark, sample_dir, tmp_path, capsys
):
    data_folder = DataFolder(spark, sample_dir)
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    held_out_df = translation_model(spark, larger_sample_dir, f"{tmp_path}/model")
    renamed_df = held_out_df.withColumnRenamed("translation", "translated_comment")
    held_out_scores = scores(renamed_df, larger_sample_dir, "hi", "pa", "ja", "ko")
    assert (
        held_out_scores["all"] >= 0.7
        and held_out_scores["together"] >= 0.68
        and min(held_out_scores.values()) >= 0.6
    )
    assert held_out_df.filter("translation IS NULL").isEmpty()

    translated_df = machine_translate(spark, sample_dir, f"{tmp_path}/model")
    assert (
        translated_df.selectExpr(
            "avg(int(translated_comment <> cleaned_comment))"
        ).first()[0]
        > 0.9
    )
    input_args = f"--comments {sample_dir}/video_comments.parquet --vocabulary {sample_dir} --translator {tmp_path}/model"
    cli.main(
        f"enrich-table {input_args} --output {tmp_path}/enriched --quarantine {tmp_path}/dropped".split()
    )
    counts = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert (
        counts["enriched"] + counts["rejected"]
        == data_folder.table("video_comments").count()
    )


def test_non_latin_scripts_are_detected_and_translated(spark, sample_dir):
    labels_df = (
        DataFolder(spark, sample_dir)
        .table("translation_pairs")
        .selectExpr("pair_id", "language AS given")
    )
    enriched_df = enrich_all_scripts(spark, sample_dir)
    languages = ("hi", "pa", "zh", "ja", "ko")
    rows = (
        enriched_df.join(labels_df, "pair_id")
        .filter(col("given").isin(*languages))
        .collect()
    )
    assert scores(enriched_df, sample_dir, *languages)["together"] >= 0.3
    assert (
        sum(row.language == row.given and row.by_detector for row in rows)
        > 0.9 * len(rows)
        > 0
    )
    assert sum(row.sentiment in ("positive", "negative") for row in rows) > 0.2 * len(
        rows
    )
