"""Jobs that process a deliveries table: citations in the corpus schema, each with the ``run_id`` that fetched it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from litsieve.models.words import WordModel
from litsieve.operators.classify import Classifier, select_relevant
from litsieve.operators.merge import KeySet, drop_outdated, merge_batch, get_latest_runs
from litsieve.operators.monitoring import run_sketches
from litsieve.schema import (
    CITATION_COLUMNS,
    CORPUS_COLUMNS,
    RELEVANT,
    CORPUS_WITH_RUN_ID_SCHEMA,
)
from litsieve.sources import scratch
from litsieve.sources.keyed import KeyedTable
from litsieve.sources.store import CHANGES, MAIN, Store

# Table of previously stored rows that were rejected by the most recent model change.
RETIRED = "retired"

# Table of bounded-size sketches of the distinct citations and authors in each run.
SKETCHES = "sketches"


class MissingDeliveriesError(ValueError):
    """The deliveries are missing a batch already applied to the corpus, so rebuilding from them would revert it."""


@scratch.scope()
def catch_up(
    store: Store,
    deliveries: DataFrame,
    model: Classifier,
    through_run: int | None = None,
) -> None:
    """Apply the runs after the last applied run in ``run_id`` order, up to and including ``through_run`` if given.

    All runs are merged at once: superseded rows are not classified, and only files with a delivered pmid are rewritten.
    Each run is applied with the rows available at the time. Use the streaming job for late-arriving rows.
    """
    deliveries = _filter_after_run(deliveries, store.latest().state.get("last_run"))
    if through_run is not None:
        deliveries = deliveries.filter(col("run_id") <= through_run)
    max_run_id = deliveries.agg(F.max("run_id")).first()[0]
    if max_run_id is None:
        return
    delivered_keys, new_rows = _compute_net_changes(deliveries, model)
    keys = KeySet(delivered_keys)
    with store.draft("catch-up") as draft:
        KeyedTable(
            draft, MAIN, "pmid", draft.read(MAIN, CORPUS_WITH_RUN_ID_SCHEMA).schema
        ).revise(keys, keys.others, new_rows)
        draft.clear(CHANGES)
        draft.remember(last_run=max_run_id, merged_batch=None)


@scratch.scope()
def roll_back(
    store: Store,
    deliveries: DataFrame,
    run_log: DataFrame,
    model: Classifier,
    target: date,
    base_snapshot: int = 1,
) -> None:
    """Publish the corpus as of the ``target`` date, and reset the run date to that of the last included run.

    Runs completed by that date are replayed on top of ``base_snapshot``, which must precede all deliveries.
    """
    base = store.snapshot(base_snapshot)
    completed_runs = run_log.filter(
        (col("run_status") == "done") & (col("as_of") <= target)
    )
    last_run, run_date = completed_runs.agg(F.max("run_id"), F.max("as_of")).first()
    delivered_keys, new_rows = _compute_net_changes(
        deliveries.join(completed_runs, "run_id", "left_semi"), model
    )
    with store.draft("rollback") as draft:
        draft.replace(
            MAIN,
            merge_batch(
                store.read(MAIN, CORPUS_WITH_RUN_ID_SCHEMA, base),
                delivered_keys,
                new_rows,
            ),
        )
        draft.clear(CHANGES)
        draft.remember(
            last_run=last_run, run_date=run_date or base.run_date, merged_batch=None
        )
        draft.remember(has_merged_pages=base.state.get("has_merged_pages"))


@scratch.scope()
def rescore(store: Store, deliveries: DataFrame | None, model: WordModel) -> None:
    """Switch the corpus to another model by rescoring the stored rows and the latest deliveries for each key.

    Corpus rows with a ``run_id`` are rebuilt from ``deliveries``, so the job fails unless these cover everything
    applied so far. Deliveries never include batches merged from XML. Pass None to rescore only the corpus itself.
    """
    candidates = store.read(MAIN, CORPUS_WITH_RUN_ID_SCHEMA).drop("prediction")
    state = store.latest().state
    is_from_corpus = lit(True)
    last_run = state.get("last_run")
    if deliveries is not None:
        _validate_deliveries_complete(deliveries, candidates, state)
        is_from_corpus = col("run_id").isNull()
        last_run = deliveries.agg(F.max("run_id")).first()[0]
        latest_runs, key_count = scratch.stage_and_count(get_latest_runs(deliveries))
        latest_deliveries = drop_outdated(
            deliveries.select(*candidates.columns), latest_runs, key_count
        )
        candidates = merge_batch(
            candidates.filter(is_from_corpus), latest_runs, latest_deliveries
        )
    is_relevant = col("prediction") == RELEVANT
    scored = model.transform(candidates).filter(is_relevant | is_from_corpus)
    with store.draft("rescore") as draft:
        target_table = when(is_relevant, MAIN).otherwise(RETIRED)
        draft.replace_several(
            [MAIN, RETIRED],
            scored.select(*CORPUS_COLUMNS, "score", "run_id"),
            target_table,
        )
        draft.clear(CHANGES)
        draft.remember(model=model.name, last_run=last_run)


def write_change_tables(store: Store, deliveries: DataFrame, model: Classifier) -> None:
    """Publish the relevant rows of each delivered run as table ``run-<id>``. Other runs' tables are unchanged."""
    run_ids = deliveries.select("run_id").distinct().toArrow()["run_id"].to_pylist()
    with store.draft("change tables") as draft:
        draft.replace_each("run", select_relevant(deliveries, model), "run_id", run_ids)


def sketch_new_runs(store: Store, deliveries: DataFrame) -> None:
    """Append sketches for the runs after the last sketched run, without rereading earlier runs."""
    with store.draft("sketches") as draft:
        last_run = (
            draft.read(SKETCHES).agg(F.max("run_id")).first()[0]
            if draft.has(SKETCHES)
            else None
        )
        draft.append(SKETCHES, run_sketches(_filter_after_run(deliveries, last_run)))


def _validate_deliveries_complete(
    deliveries: DataFrame, corpus: DataFrame, state: dict
) -> None:
    if state.get("has_merged_pages"):
        raise MissingDeliveriesError(
            "The corpus has been updated from XML; rescore it without deliveries"
        )
    last_run_df = corpus.sparkSession.range(1).select(
        lit(state.get("last_run")).cast("bigint")
    )
    applied_runs = corpus.select("run_id").union(last_run_df).dropna().distinct()
    if missing_run := applied_runs.join(
        deliveries.select("run_id").distinct(), "run_id", "left_anti"
    ).first():
        raise MissingDeliveriesError(
            f"The deliveries lack run {missing_run.run_id}, which the corpus has had"
        )


def _filter_after_run(deliveries: DataFrame, last_run: int | None) -> DataFrame:
    return (
        deliveries if last_run is None else deliveries.filter(col("run_id") > last_run)
    )


def _compute_net_changes(
    deliveries: DataFrame, model: Classifier
) -> tuple[DataFrame, DataFrame]:
    """Return the net effect of the delivered runs: the pmids to delete from the corpus and the rows to insert."""
    latest_runs, key_count = scratch.stage_and_count(get_latest_runs(deliveries))
    latest_deliveries = drop_outdated(
        deliveries.select(*CITATION_COLUMNS, "run_id"), latest_runs, key_count
    )
    return latest_runs, select_relevant(latest_deliveries, model)
