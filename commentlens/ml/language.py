"""A language detector trained on labelled comments, for text that has no stop words.

The model is naive Bayes over words, character trigrams and non-Latin letters.
Training only sums integer counts, so the result does not depend on how the examples are partitioned.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    SQLTransformer,
    StringIndexerModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    java_method,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from commentlens.functions.language import UNKNOWN_LANGUAGE
from commentlens.functions.text import has_min_trimmed_length
from commentlens.operators.common import compute_once, repartition_if_few_splits

# The model holds one weight per hash bucket and language.
NUM_BUCKETS = 1 << 16
MAX_LANGUAGES = 500

# Extract character trigrams, words and non-Latin letters. URLs and handles are stripped as they carry no language signal.
_CHAR_NGRAMS_SQL = r"""
SELECT * EXCEPT (_letters), concat(
    regexp_extract_all(_letters, r'(?=(...))'), regexp_extract_all(_letters, r'(\S+)'),
    regexp_extract_all(_letters, r'([^\p{IsLatin} ])')) AS _grams
FROM (
    SELECT *, regexp_replace(
        concat(' ', lower(coalesce(comment, '')), ' '),
        r'(?:(?:https?:|www\.|@)\S+|[^\p{L}\p{M}])++', ' ') AS _letters
    FROM __THIS__)
"""

# Flag text that contains a letter from a script seen in training, ignoring URLs and handles.
_KNOWN_SCRIPT_SQL = r"""
SELECT *, coalesce(regexp_replace(comment, r'(?i)(?:https?:|www\.|@)\S+', '') RLIKE r'[\p{{L}}&&[{scripts}]]', false)
    AS is_familiar
FROM __THIS__
"""

_TEMP_COLUMNS = ("_grams", "_features", "_margins", "_probabilities", "_choice")


def filter_language_examples(examples: DataFrame) -> DataFrame:
    """Keep examples with a non-null language and a comment that meets the minimum length."""
    return examples.filter(
        col("language").isNotNull() & has_min_trimmed_length(col("comment"))
    )


def train_detector(
    examples: DataFrame, max_languages: int = MAX_LANGUAGES
) -> PipelineModel:
    """Fit a language detector on rows with ``comment`` and ``language`` columns.

    Each language adds half a megabyte to the model, so exceeding ``max_languages`` raises ``ValueError``.
    """
    language_rows = (
        examples.select("language").distinct().limit(max_languages + 1).collect()
    )
    if not 0 < len(language_rows) <= max_languages:
        raise ValueError(f"the examples must be in 1 to {max_languages} languages")
    label_indexer = StringIndexerModel.from_labels(
        sorted(row.language for row in language_rows), "language", "_class"
    )
    feature_stages = [
        SQLTransformer(statement=_CHAR_NGRAMS_SQL),
        HashingTF(
            inputCol="_grams",
            outputCol="_features",
            numFeatures=NUM_BUCKETS,
            binary=True,
        ),
    ]
    estimator = NaiveBayes(
        featuresCol="_features",
        labelCol="_class",
        rawPredictionCol="_margins",
        probabilityCol="_probabilities",
        predictionCol="_choice",
        smoothing=0.01,
    )
    indexed_df = label_indexer.transform(
        repartition_if_few_splits(examples.select("comment", "language"))
    )
    classifier = estimator.fit(PipelineModel(feature_stages).transform(indexed_df))
    label_decoder = IndexToString(
        inputCol="_choice", outputCol="predicted", labels=label_indexer.labels
    )
    scripts = (
        "".join(rf"\p{{script={name}}}" for name in _collect_scripts(examples)) or " "
    )
    return PipelineModel(
        [
            *feature_stages,
            classifier,
            label_decoder,
            SQLTransformer(statement=_KNOWN_SCRIPT_SQL.format(scripts=scripts)),
        ]
    )


def _collect_scripts(examples: DataFrame) -> list[str]:
    """Return the sorted, distinct Unicode script names of the letters in the comments."""
    letters = array_distinct(regexp_extract_all("comment", lit(r"\p{L}"), 0))
    script = java_method(
        lit("java.lang.Character$UnicodeScript"), lit("of"), F.ascii("letter")
    )
    scripts_df = (
        examples.select(explode(letters).alias("letter"))
        .distinct()
        .select(script)
        .distinct()
    )
    return sorted(name for name, in scripts_df.collect())


def predict_language(rows: DataFrame, detector: PipelineModel) -> DataFrame:
    """Add ``predicted``, the most probable language of ``comment`` among those seen in training.

    Also add ``is_familiar``, which is true if the comment contains a letter from any script seen in training.
    """
    return detector.transform(rows).drop(*_TEMP_COLUMNS)


def with_fallback(rows: DataFrame, text: str, detector: PipelineModel) -> DataFrame:
    """Fill in ``language`` with the detector's prediction where rule-based detection returned ``unknown``.

    Text in scripts not seen in training stays ``unknown``. ``by_detector`` flags every row that fell back to
    the detector, regardless of the outcome.
    """
    text_col = col(text)
    language_col = col("language")
    rows = rows.withColumn("by_detector", language_col == UNKNOWN_LANGUAGE)
    needs_prediction = col("by_detector") & has_min_trimmed_length(text_col)
    # The model reads a column named comment, so nest the original columns in a struct to avoid name collisions.
    input_df = rows.select(
        struct("*").alias("_row"), when(needs_prediction, text_col).alias("comment")
    )
    prediction = when(col("is_familiar"), col("predicted")).alias("_guess")
    predictions_df = predict_language(input_df, detector).select("_row.*", prediction)
    return compute_once(
        predictions_df, "language", coalesce("_guess", language_col)
    ).drop("_guess")
