"""A text classifier that suggests a class for unclassified items, which would otherwise miss their discounts."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import is_blank

# Caps the model size, since every task gets a copy. Feature hashing uses as many buckets as fit within the cap,
# so no words have to be dropped.
MAX_WEIGHTS = 4_000_000
# Items whose code has a SHA-1 starting with one of these hex digits form the test split (3/16 of labelled items).
TEST_SPLIT_DIGITS = ("0", "1", "2")


def examples(items: DataFrame) -> DataFrame:
    """Tokenize each item's text into ``words`` and assign a ``split_name`` based only on its code and class."""
    is_held_out = F.expr("left(sha1(item_code), 1)").isin(*TEST_SPLIT_DIGITS)
    split = (
        F.when(is_blank("item_class"), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    text = "lower(concat_ws(' ', item_name, short_description, full_description))"
    words = F.expr(rf"regexp_extract_all({text}, r'[\p{{L}}\p{{N}}]+', 0)")
    return items.select(
        "item_code", "item_class", split.alias("split_name"), words.alias("words")
    )


def train(training_data: DataFrame) -> PipelineModel:
    """Fit complement naive Bayes (Rennie et al., 2003) on word counts, using one aggregation and no iterations.

    Most classes have few items. Estimating each class from the items of all other classes keeps noisy words in
    long descriptions from outweighing the discriminative ones.
    """
    indexer = StringIndexer(
        inputCol="item_class", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training_data)
    classes = indexer.labels
    vectorizer = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=max(MAX_WEIGHTS // len(classes), 1),
    )
    classifier = NaiveBayes(modelType="complement").fit(
        vectorizer.transform(indexer.transform(training_data))
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=classes
    )
    return PipelineModel([vectorizer, classifier, label_converter])


def predict(model: PipelineModel | None, items: DataFrame) -> DataFrame:
    """Add ``predicted_class`` and ``confidence`` to the output of ``examples``, without a shuffle.

    Both are null if ``model`` is None. Confidence is the relative margin over the second most probable class:
    0 for a tie, approaching 1 as the top class dominates.
    """
    if model is None:
        return items.selectExpr(
            "*", "string(NULL) AS predicted_class", "double(NULL) AS confidence"
        )
    scored = model.transform(items).withColumn(
        "ranked", F.sort_array(vector_to_array(F.col("probability")), asc=False)
    )
    return scored.withColumn(
        "confidence", F.expr("1 - coalesce(get(ranked, 1), 0) / ranked[0]")
    )
