"""Jobs that train an item classifier on item text and predict classes for unclassified items."""

import uuid

from pyspark.ml import PipelineModel

from feedwright.jobs.job import job
from feedwright.jobs.run import Run
from feedwright.plans import class_model
from feedwright.sinks import tables

# Key of the marker that stores the published model's directory, relative to the target.
MODEL_MARKER_KEY = "item_class_model"


@job
def item_class_training(run: Run) -> None:
    """Train the item classifier, publish it with its predictions for all items, and report its test accuracy."""
    examples_df = run.share(class_model.examples(run.read(tables.ITEM)))
    train_df = examples_df.filter("split_name = 'train'")
    model = None if train_df.isEmpty() else class_model.train(train_df)

    test_count_expr = "count_if(split_name = 'test')"
    correct_count_expr = (
        "count_if(split_name = 'test' AND predicted_class = item_class)"
    )
    run.replace(
        tables.CLASS_PREDICTION,
        class_model.predict(model, examples_df),
        test_rows=test_count_expr,
        test_hits=correct_count_expr,
        test_accuracy_percent=f"bigint(try_divide(100 * {correct_count_expr}, {test_count_expr}))",
    )
    if model is not None:
        run.draft.marks[MODEL_MARKER_KEY] = f"models/item_class-{uuid.uuid4().hex}"
        model.save(_get_model_dir(run))


@job
def item_class_scoring(run: Run) -> None:
    """Predict a class for all items, including new ones, using the latest published model."""
    model = PipelineModel.load(_get_model_dir(run))
    predictions_df = class_model.predict(
        model, class_model.examples(run.read(tables.ITEM))
    )
    run.replace(tables.CLASS_PREDICTION, predictions_df, items_scored="count(*)")


def _get_model_dir(run: Run) -> str:
    snapshot = run.draft.preview()
    if MODEL_MARKER_KEY not in snapshot.marks:
        raise LookupError(
            "The target has no class model yet; run item_class_training first."
        )
    return f"{snapshot.target.folder}/{snapshot.marks[MODEL_MARKER_KEY]}"
