"""Command-line interface with one subcommand per job, for use with ``spark-submit`` or a scheduler."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from litsieve import plans, queries
from litsieve.models.saved import load_classifier
from litsieve.models.words import WordModel
from litsieve.operators.batches import BadPagesError
from litsieve.operators.classify import Classifier
from litsieve.operators.dates import RunRefusedError
from litsieve.plans.download import IncompleteDownloadError
from litsieve.plans.recipe import RecipeError
from litsieve.schema import CORPUS_SCHEMA
from litsieve.session import session_builder
from litsieve.sources.catalogue import CatalogueSource
from litsieve.sources.paged import PagedSource
from litsieve.sources.service import ServiceError, ServiceSource
from litsieve.sources.store import MissingTableError, Store
from litsieve.sources.tables import SCHEMAS

# Errors that the user can fix. These are reported without a stack trace.
_EXPECTED_ERRORS = (
    BadPagesError,
    FileNotFoundError,
    IncompleteDownloadError,
    MissingTableError,
    NotADirectoryError,
    RecipeError,
    RunRefusedError,
    ServiceError,
)

_OPTIONS = {
    "corpus": {"required": True, "help": "Parquet folder of the main table"},
    "state": {
        "help": "folder for the run date and the log, the same for all steps (default: that of the corpus)"
    },
    "changes": {
        "help": "Parquet folder of the change table (default: _tables/changes in the state folder)"
    },
    "preprocess": {
        "type": pkgutil.resolve_name,
        "help": "module:function that turns flat records into your rows",
    },
    "key": {"help": "column by which an update replaces rows (default: pmid)"},
    "features": {
        "type": lambda names: names.split(","),
        "help": "columns that the model sees, separated by commas",
    },
    "label": {"help": "the prediction that admits a row (default: Relevant)"},
    "model": {
        "required": True,
        "help": "JSON, pickle or joblib file, saved Spark model, or table of word weights",
    },
    "model-name": {"help": "the model to use if --model is a table of word weights"},
    "xml": {"required": True, "help": "folder of XML pages"},
    "parallelism": {"type": int, "help": "least number of tasks that share the pages"},
    "strict": {
        "action": "store_true",
        "help": "fail on bad pages instead of quarantining them",
    },
    "term": {
        "required": True,
        "action": "append",
        "help": "a search term; repeat it for alternatives",
    },
    "old-term": {
        "required": True,
        "action": "append",
        "help": "a term of the search before it was widened",
    },
    "downloads": {
        "required": True,
        "help": "folder under which each download gets a folder of its own",
    },
    "catalogue": {"help": "Parquet mirror to search instead of the live service"},
    "today": {
        "type": date.fromisoformat,
        "help": "date of the run (default: today in UTC)",
    },
    "changes-only": {
        "action": "store_true",
        "help": "fetch only what changed since the last download",
    },
    "table": {
        "help": "Parquet table to start from and leave unchanged (default: the one at --corpus)"
    },
    "run-date": {
        "type": date.fromisoformat,
        "help": "day up to which that table is current",
    },
    "keep": {
        "type": int,
        "default": 2,
        "help": "number of recent snapshots that must stay readable (default: 2)",
    },
    "name": {
        "required": True,
        "choices": sorted(queries.get_query_registry()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"required": True, "help": "folder of the input tables"},
    "tables": {
        "help": "folder for the tables and files that the query writes on the way"
    },
    "output": {
        "help": "new Parquet folder for the result (default: show its first rows)"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("litsieve").setLevel(logging.INFO)
    try:
        options.command(session_builder().getOrCreate(), options)
    except _EXPECTED_ERRORS as error:
        raise SystemExit(f"litsieve: {error}") from error


def _setup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Download all that a search matches and start a corpus from the relevant records."""
    job_args = (
        _load_model(spark, options),
        options.corpus,
        options.downloads,
        options.today,
    )
    _print_snapshot(
        plans.setup_from_search(
            _create_source(spark, options),
            options.term,
            *job_args,
            **_common_job_args(options),
        )
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Download what changed since the last run and merge it into the corpus."""
    job_args = (
        _load_model(spark, options),
        options.corpus,
        options.downloads,
        options.today,
        options.changes,
    )
    _print_snapshot(
        plans.refresh_from_search(
            _create_source(spark, options),
            options.term,
            *job_args,
            **_common_job_args(options),
        )
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the records that a widened search finds and the old one did not."""
    job_args = (
        _load_model(spark, options),
        options.corpus,
        options.downloads,
        options.today,
        options.changes,
    )
    _print_snapshot(
        plans.backfill(
            _create_source(spark, options),
            options.term,
            options.old_term,
            *job_args,
            **_common_job_args(options),
        )
    )


def _download(spark: SparkSession, options: argparse.Namespace) -> None:
    """Only download for a corpus, save its run date, and print the folder of the pages."""
    download_fn = (
        plans.download_changes if options.changes_only else plans.download_search
    )
    job_args = (
        options.term,
        options.downloads,
        options.today,
        options.state or options.corpus,
        options.parallelism,
    )
    print(download_fn(_create_source(spark, options), *job_args).folder)


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a corpus from XML pages that you already have."""
    job_args = options.xml, _load_model(spark, options), options.corpus
    _print_snapshot(
        plans.build_corpus(
            spark,
            *job_args,
            fail_on_bad_pages=options.strict,
            **_common_job_args(options),
        )
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge XML pages that you already have into the corpus."""
    job_args = options.xml, _load_model(spark, options), options.corpus, options.changes
    _print_snapshot(
        plans.update_corpus(
            spark,
            *job_args,
            fail_on_bad_pages=options.strict,
            **_common_job_args(options),
        )
    )


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Set the run date of a Parquet table that was written elsewhere, so that it can be refreshed."""
    store = Store(spark, options.corpus, options.state)
    if options.table:
        store.adopt(options.table, CORPUS_SCHEMA, run_date=options.run_date)
    else:
        with store.draft("adopt") as draft:
            draft.remember(run_date=options.run_date)
    _print_snapshot(store)


def _sort(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sort the main table into ranges of its key, so that updates touch few files."""
    plans.lay_out(
        Store(spark, options.corpus, options.state), options.key or plans.Recipe.key
    )


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the run date and the Parquet folders of the current tables."""
    _print_snapshot(Store(spark, options.corpus, options.state))


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders that only older snapshots need, for you to delete."""
    for folder in Store(spark, options.corpus, options.state).unused_folders(
        options.keep
    ):
        print(folder)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    query = queries.get_query_registry()[options.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result_df = (
        query(spark, options.data, output=options.tables)
        if accepts_output
        else query(spark, options.data)
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    store_options = ["corpus", "state"]
    corpus_options = [
        *store_options,
        "model",
        "model-name",
        "preprocess",
        "key",
        "features",
        "label",
        "parallelism",
    ]
    search_options = ["term", "downloads", "catalogue", "today"]
    page_options = ["xml", "strict"]
    commands = {
        _setup: [*corpus_options, *search_options],
        _refresh: [*corpus_options, *search_options, "changes"],
        _backfill: [*corpus_options, *search_options, "old-term", "changes"],
        _download: [*store_options, *search_options, "changes-only", "parallelism"],
        _build: [*corpus_options, *page_options],
        _update: [*corpus_options, *page_options, "changes"],
        _sort: [*store_options, "key"],
        _adopt: [*store_options, "table", "run-date"],
        _status: store_options,
        _unused: [*store_options, "keep"],
        _query: ["name", "data", "output"],
    }
    parser = argparse.ArgumentParser(
        prog="litsieve", description="Keep a classified corpus of citations current."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        for name in option_names:
            subparser.add_argument(f"--{name}", **_OPTIONS[name])
        subparser.set_defaults(command=command, today=datetime.now(timezone.utc).date())
    return parser


def _common_job_args(options: argparse.Namespace) -> dict:
    """Return the keyword arguments shared by all corpus jobs."""
    overrides = {
        name: value
        for name in ("preprocess", "key", "features", "label")
        if (value := getattr(options, name))
    }
    return {
        "recipe": plans.Recipe(**overrides),
        "state_path": options.state,
        "parallelism": options.parallelism,
    }


def _load_model(spark: SparkSession, options: argparse.Namespace) -> Classifier:
    if options.model_name is None:
        return load_classifier(spark, options.model)
    model = WordModel(
        spark.read.schema(SCHEMAS["model_weights"]).parquet(options.model),
        options.model_name,
    )
    if model.word_weights.isEmpty():
        raise SystemExit(
            f"litsieve: {options.model} has no model {options.model_name!r}"
        )
    return model


def _create_source(spark: SparkSession, options: argparse.Namespace) -> PagedSource:
    if options.catalogue is None:
        return ServiceSource(spark)
    return CatalogueSource(
        spark.read.schema(SCHEMAS["source_catalogue"]).parquet(options.catalogue)
    )


def _print_snapshot(store: Store) -> None:
    snapshot = store.latest()
    print(
        f"snapshot {snapshot.number} ({snapshot.job or 'nothing published'}), run date {snapshot.run_date}"
    )
    for name, folders in snapshot.folders.items():
        print(f"{name}:", *folders)
