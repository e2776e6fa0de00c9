"""Jobs that build and update the corpus from a folder of XML pages."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from litsieve.models.words import WordModels, label
from litsieve.operators.batches import Batch, stage_citations, stage_folder
from litsieve.operators.classify import Classifier, keep_relevant
from litsieve.operators.merge import KeySet
from litsieve.plans.recipe import Recipe, RecipeError
from litsieve.schema import CORPUS_COLUMNS
from litsieve.sources import scratch
from litsieve.sources.keyed import KeyedTable
from litsieve.sources.pages import PageFolder
from litsieve.sources.store import CHANGES, MAIN, QUARANTINE, Draft, Store


@scratch.scope()
def build_corpus(
    spark: SparkSession,
    xml_folder: str,
    model: Classifier | str,
    corpus_path: str,
    parallelism: int | None = None,
    *,
    recipe: Recipe = Recipe(),
    state_path: str | None = None,
    fail_on_bad_pages: bool = False,
) -> Store:
    """Classify every record in a folder and publish the relevant ones as the Parquet table at ``corpus_path``.

    ``model`` is a classifier or the path to a saved one. Bad pages are skipped and listed in the quarantine
    table, unless ``fail_on_bad_pages`` is set. Any run date saved by a download is preserved.
    """
    recipe.check(spark)
    store = Store(spark, corpus_path, state_path)
    batch = stage_folder(spark, xml_folder, parallelism, fail_on_bad_pages)
    with store.draft("build") as draft:
        write_corpus(draft, batch, model, recipe)
    return store


@scratch.scope()
def update_corpus(
    spark: SparkSession,
    xml_folder: str,
    model: Classifier | str,
    corpus_path: str,
    changes_path: str | None = None,
    parallelism: int | None = None,
    *,
    recipe: Recipe = Recipe(),
    state_path: str | None = None,
    fail_on_bad_pages: bool = False,
    batch_id: str | None = None,
) -> Store:
    """Merge the records in a folder into the Parquet table at ``corpus_path``, and publish the change table with it.

    Rerunning the last merged batch is a no-op, so the job is safe to restart. A batch is identified by a
    fingerprint of its files. Pass a custom ``batch_id`` to reapply the same files, e.g. with another model.
    """
    recipe.check(spark)
    store = Store(spark, corpus_path, state_path)
    pages = PageFolder.at(spark, xml_folder)
    batch_id = batch_id or pages.fingerprint()
    if store.latest().state.get("merged_batch") == batch_id:
        return store
    batch = stage_citations(pages.read(parallelism), fail_on_bad_pages)
    with store.draft("update") as draft:
        merge_into_corpus(draft, batch, batch_id, model, recipe, changes_path)
    return store


@scratch.scope()
def build_corpora(
    spark: SparkSession,
    xml_folder: str,
    models: WordModels,
    corpora_path: str,
    parallelism: int | None = None,
) -> Store:
    """Publish a ``model-<name>`` corpus for each model, parsing the XML once and scoring in a single pass."""
    store = Store(spark, corpora_path)
    batch = stage_folder(spark, xml_folder, parallelism)
    labelled = models.score_each(batch.citations()).withColumn(
        "prediction", label(col("score"))
    )
    with store.draft("build") as draft:
        relevant_rows = keep_relevant(labelled).select(
            "model_name", *CORPUS_COLUMNS, "score"
        )
        draft.replace_each("model", relevant_rows, "model_name", models.names)
        draft.replace(QUARANTINE, batch.bad_pages())
    return store


def write_corpus(
    draft: Draft, batch: Batch, model: Classifier | str, recipe: Recipe
) -> None:
    """Overwrite the corpus with the relevant rows of a batch and reset its merge state."""
    relevant_rows = recipe.select(recipe.rows(batch), model)
    KeyedTable(draft, MAIN, recipe.key, relevant_rows.schema).replace(relevant_rows)
    draft.replace(QUARANTINE, batch.bad_pages())
    draft.clear(CHANGES)
    draft.remember(merged_batch=None, has_merged_pages=False, last_run=None, model=None)


def merge_into_corpus(
    draft: Draft,
    batch: Batch,
    batch_id: str,
    model: Classifier | str,
    recipe: Recipe,
    changes_path: str | None,
) -> None:
    """Merge a batch into a corpus. The change table is written first and read back, so the model runs only once.

    Extra columns in the main table, such as ``run_id``, are preserved and set to null in the new rows.
    """
    existing_rows = draft.read(MAIN)
    batch_rows = recipe.rows(batch)
    if recipe.key not in existing_rows.columns:
        raise RecipeError(
            f"The table at {draft.store.path} has no key column {recipe.key!r}"
        )
    draft.replace(CHANGES, recipe.select(batch_rows, model), at=changes_path)
    new_rows = draft.read(CHANGES)
    keys = KeySet(batch_rows, recipe.key)
    for field in existing_rows.drop(*new_rows.columns).schema:
        new_rows = new_rows.withColumn(field.name, lit(None).cast(field.dataType))
    KeyedTable(draft, MAIN, recipe.key, new_rows.schema).revise(
        keys, keys.others, new_rows
    )
    draft.replace(QUARANTINE, batch.bad_pages())
    draft.remember(merged_batch=batch_id, has_merged_pages=True)
