"""Jobs that write the corpus, and the individual steps of a merge."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, lower, nullif

from litsieve import plans
from litsieve.functions.text import parse_pmid
from litsieve.models.words import WordModels
from litsieve.operators import merge, quality
from litsieve.operators.classify import select_relevant
from litsieve.plans.maintenance import REPEATED
from litsieve.queries.inputs import CANDIDATE_MODEL, TODAY, WIDER_SEARCH, QueryInputs
from litsieve.schema import CITATION_COLUMNS, CORPUS_WITH_RUN_ID_SCHEMA
from litsieve.sources import scratch
from litsieve.sources.catalogue import CatalogueSource
from litsieve.sources.store import CHANGES, MAIN, Store

ROLLBACK_DATE = date(2024, 3, 31)

# The initial load date, followed by the incremental refresh dates.
LIFECYCLE_DAYS = (date(2024, 6, 15), date(2024, 6, 22), date(2024, 7, 1))


def corpus_build(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Classify all downloaded pages and write the relevant records as the main table."""
    inputs = QueryInputs(spark, data_dir, output)
    with inputs.page_folder() as folder:
        return plans.build_corpus(
            spark, folder, inputs.model(), inputs.new_folder("corpus")
        ).read()


def corpus_update(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge all downloaded pages into the stored corpus, deleting revised records that are no longer relevant."""
    inputs = QueryInputs(spark, data_dir, output)
    corpus_path = inputs.corpus_store().path
    changes_path = inputs.new_folder("changes")
    with inputs.page_folder() as folder:
        return _read_with_change_flags(
            plans.update_corpus(
                spark, folder, inputs.model(), corpus_path, changes_path
            )
        )


def multi_model_corpora(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build a corpus for each model from the same downloaded pages."""
    inputs = QueryInputs(spark, data_dir, output)
    models = WordModels(inputs.table("model_weights"))
    with inputs.page_folder() as folder:
        return plans.build_corpora(
            spark, folder, models, inputs.new_folder("corpora")
        ).read("model")


def corpus_setup_from_search(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    output: str | None = None,
) -> DataFrame:
    """Run the initial load: search the source, download the results and write the relevant records."""
    inputs = QueryInputs(spark, data_dir, output)
    folders = inputs.new_folder("corpus"), inputs.new_folder("downloads")
    return plans.setup_from_search(
        inputs.source(), inputs.terms(), inputs.model(), *folders, today
    ).read()


def corpus_refresh_from_search(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    output: str | None = None,
) -> DataFrame:
    """Run an incremental load: download the changes since the last run and merge them into the stored corpus."""
    inputs = QueryInputs(spark, data_dir, output)
    folders = inputs.corpus_store(inputs.last_run_date()).path, inputs.new_folder(
        "downloads"
    )
    return _read_with_change_flags(
        plans.refresh_from_search(
            inputs.source(), inputs.terms(), inputs.model(), *folders, today
        )
    )


def corpus_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[date] = LIFECYCLE_DAYS,
    parallelism: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Download and build on the first day, then refresh on each later day, as separate jobs sharing run-date state."""
    inputs = QueryInputs(spark, data_dir, output)
    terms, model = inputs.terms(), inputs.model()
    corpus_path, changes_path, downloads = map(
        inputs.new_folder, ("corpus", "changes", "downloads")
    )
    options = {"state_path": inputs.new_folder("state"), "parallelism": parallelism}

    def source_as_of(day: date) -> CatalogueSource:
        return CatalogueSource(inputs.catalogue().filter(col("entered_date") <= day))

    download = plans.download_search(
        source_as_of(days[0]), terms, downloads, days[0], **options
    )
    store = plans.build_corpus(spark, download.folder, model, corpus_path, **options)
    for day in days[1:]:
        plans.refresh_from_search(
            source_as_of(day),
            terms,
            model,
            corpus_path,
            downloads,
            day,
            changes_path,
            **options,
        )
    return _read_with_change_flags(store)


def custom_corpus_run(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build a DOI-keyed corpus from all source records using a saved classifier, then update it."""
    inputs = QueryInputs(spark, data_dir, output)
    recipe = plans.Recipe(
        _to_papers,
        key="paper_key",
        features=("body", "keywords", "mesh_terms"),
        label="include",
    )
    corpus_path = inputs.new_folder("corpus")
    changes_path = inputs.new_folder("changes")
    with inputs.classifier_file("triage") as model_file:
        with scratch.temporary_folder(spark, "pages") as folder:
            inputs.source().export(folder)
            plans.build_corpus(spark, folder, model_file, corpus_path, recipe=recipe)
        with inputs.page_folder() as folder:
            store = plans.update_corpus(
                spark, folder, model_file, corpus_path, changes_path, recipe=recipe
            )
    return _read_with_change_flags(store, recipe.key)


def search_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    output: str | None = None,
) -> DataFrame:
    """Fetch and merge only the records that match the wider search but not the main search."""
    inputs = QueryInputs(spark, data_dir, output)
    searches = inputs.terms(WIDER_SEARCH), inputs.terms()
    folders = inputs.corpus_store(inputs.last_run_date()).path, inputs.new_folder(
        "downloads"
    )
    return _read_with_change_flags(
        plans.backfill(inputs.source(), *searches, inputs.model(), *folders, today)
    )


def corpus_catch_up(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply all pending runs to the stored corpus, tagging each row with the ``run_id`` that delivered it."""
    inputs = QueryInputs(spark, data_dir, output)
    store = inputs.corpus_store()
    plans.catch_up(store, inputs.deliveries(), inputs.model())
    return store.read(schema=CORPUS_WITH_RUN_ID_SCHEMA)


def corpus_rollback(
    spark: SparkSession,
    data_dir: str,
    *,
    target: date = ROLLBACK_DATE,
    output: str | None = None,
) -> DataFrame:
    """Restore the corpus to its state as of ``target``, using the runs completed by that date."""
    inputs = QueryInputs(spark, data_dir, output)
    store = inputs.corpus_store()
    plans.roll_back(
        store, inputs.deliveries(), inputs.table("run_log"), inputs.model(), target
    )
    return store.read()


def corpus_rescore(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = CANDIDATE_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Rescore the corpus with another model, which may remove stored rows and add previously rejected deliveries."""
    inputs = QueryInputs(spark, data_dir, output)
    store = inputs.corpus_store()
    plans.rescore(store, inputs.deliveries(), inputs.model(model_name))
    return store.read().drop("run_id")


def change_tables_by_run(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the relevant rows of each pending run as that run's change table."""
    inputs = QueryInputs(spark, data_dir, output)
    store = inputs.new_store("changes")
    plans.write_change_tables(store, inputs.deliveries(), inputs.model())
    return store.read("run")


def corpus_key_repair(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Remove null-key rows and exact duplicates from the stored corpus, and return it with copy and version counts."""
    store = QueryInputs(spark, data_dir, output).corpus_store()
    plans.repair_keys(store)
    return quality.with_copy_and_version_counts(store.read(), store.read(REPEATED))


def corpus_apply_deletions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Remove the stored citations listed in the downloaded pages' deletion notices."""
    inputs = QueryInputs(spark, data_dir, output)
    store = inputs.corpus_store()
    plans.apply_deletions(store, inputs.pages())
    return store.read()


def parquet_scan(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Register the stored corpus as a snapshot and read it with its declared schema."""
    return QueryInputs(spark, data_dir, output).corpus_store().read()


def key_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys present in both the stored corpus and the pending deliveries."""
    inputs = QueryInputs(spark, data_dir)
    return merge.common_keys(inputs.table("stored_corpus"), inputs.deliveries())


def drop_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows whose key is not in the pending deliveries."""
    inputs = QueryInputs(spark, data_dir)
    return merge.drop_superseded(inputs.table("stored_corpus"), inputs.deliveries())


def corpus_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries as a single batch: drop superseded stored rows and append the relevant deliveries."""
    inputs = QueryInputs(spark, data_dir)
    batch = inputs.deliveries().select(*CITATION_COLUMNS)
    return merge.merge_batch(
        inputs.table("stored_corpus"), batch, select_relevant(batch, inputs.model())
    )


def snapshot_sink(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Overwrite the main table with a result derived from it, and read the new snapshot."""
    return (
        QueryInputs(spark, data_dir, output)
        .corpus_store()
        .publish(MAIN, corpus_append(spark, data_dir))
    )


def change_sink(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the relevant deliveries as a single batch to the change table in the corpus store."""
    inputs = QueryInputs(spark, data_dir, output)
    batch = inputs.deliveries().select(*CITATION_COLUMNS)
    return inputs.corpus_store().publish(
        CHANGES, select_relevant(batch, inputs.model())
    )


def _to_papers(records: DataFrame) -> DataFrame:
    return records.select(
        nullif(lower("doi"), lit("")).alias("paper_key"),
        parse_pmid("pmid").alias("pmid"),
        concat_ws(" ", "title", "abstract").alias("body"),
        "keywords",
        "mesh_terms",
    )


def _read_with_change_flags(store: Store, key: str = "pmid") -> DataFrame:
    previous_corpus = store.read(snapshot=store.snapshot(store.latest().number - 1))
    return merge.mark_changes(previous_corpus, store.read(), store.read(CHANGES), key)
