"""Tests for online training of the sentiment model from a topic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from commentlens import cli
from commentlens.ml import sentiment
from commentlens.ml.evaluation import accuracy
from commentlens.ml.exchange import load_model
from commentlens.ml.online import LearningModel
from commentlens.sources.commits import Commit
from commentlens.sources.data_folder import DataFolder
from commentlens.sources.topics import FolderTopic
from commentlens.stores.tables import quarantine_table
from commentlens.streaming.learning import predict_by_version
from tests.building import delete_last_checkpoint_commit, make_indexed_df
from tests.comparing import to_sorted_rows


def test_each_run_saves_model_version_and_replay_is_idempotent(spark, tmp_path, capsys):
    def run_training() -> dict[str, int]:
        command = "learn --source @topic --folder @model --quarantine @aside --checkpoint @progress --once"
        cli.main(command.replace("@", f"{tmp_path}/").split())
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    # All examples, including the invalid ones, are synthetic.
    examples = [
        {"comment": "great", "sentiment": " Positive"},
        {"comment": "awful", "sentiment": "negative"},
    ] * 5
    examples += [
        {"comment": "", "sentiment": "neutral"},
        {"sentiment": "neutral"},
        {"comment": "x", "sentiment": "?"},
    ]
    (tmp_path / "topic").mkdir()
    assert run_training() == {"version": 1}
    messages_df = make_indexed_df(
        spark,
        [b"\xff", *(json.dumps(example).encode() for example in examples)],
        "value",
    )
    FolderTopic(spark, f"{tmp_path}/topic").write(messages_df, Commit())
    assert run_training() == {"learnt": 11, "rejected": 3, "version": 2}
    delete_last_checkpoint_commit(tmp_path / "progress")
    assert run_training() == {"learnt": 0, "rejected": 0, "version": 3}

    reasons = to_sorted_rows(
        quarantine_table(spark, f"{tmp_path}/aside").read(), "reason"
    )
    assert reasons == [("no_comment",), ("other_label",), ("unreadable",)]
    predictions_df = predict_by_version(
        make_indexed_df(spark, ["Awful!"]), LearningModel(spark, f"{tmp_path}/model")
    )
    untrained, trained, replayed = to_sorted_rows(
        predictions_df, "version", "n_learnt", "predicted", "confidence"
    )
    assert (untrained[1], untrained[3]) == (0, pytest.approx(1 / 3))
    assert (
        trained[1:] == replayed[1:]
        and trained[1:3] == (11, "negative")
        and trained[3] > 0.6
    )


def test_sharded_incremental_training_approaches_full_batch_accuracy(
    spark, sample_dir, tmp_path
):
    examples_df = DataFolder(spark, str(Path(sample_dir).with_name("sf0.1"))).table(
        "labelled_comments"
    )
    train_df = sentiment.training_set(examples_df)
    holdout_df = sentiment.held_out_set(examples_df)
    model = LearningModel(spark, str(tmp_path), shard_examples=300)
    for batch_no in range(4):
        model.learn(train_df.filter(col("example_id") % 4 == batch_no), Commit())
    version = model.save_version()
    incremental_accuracy = accuracy(
        sentiment.predict(holdout_df, load_model(version.path))
    )
    full_batch_accuracy = accuracy(
        sentiment.predict(holdout_df, sentiment.train(train_df))
    )
    majority_baseline = (
        max(n for _, n in holdout_df.groupBy("label").count().collect())
        / holdout_df.count()
    )
    assert version.n_learnt == train_df.count()
    assert incremental_accuracy > max(
        majority_baseline + 0.08, full_batch_accuracy - 0.03
    )
