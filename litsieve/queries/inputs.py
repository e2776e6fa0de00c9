"""Load job inputs from a folder of tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from litsieve.models.words import WordModel
from litsieve.operators.dates import last_run_date
from litsieve.operators.normalize import normalize
from litsieve.operators.search import Searches
from litsieve.schema import CORPUS_SCHEMA
from litsieve.sources import files, scratch
from litsieve.sources.catalogue import CatalogueSource
from litsieve.sources.pages import split_page_rows, unpack_archive
from litsieve.sources.store import MAIN, Store
from litsieve.sources.tables import read_spread, read_table, stream_table, table_path

# Query defaults: the run date and the names of the saved searches and models.
TODAY = date(2024, 7, 1)
MAIN_SEARCH = "main"
WIDER_SEARCH = "wider"
CURRENT_MODEL = "current"
CANDIDATE_MODEL = "candidate"


@dataclass(frozen=True)
class QueryInputs:
    """Access to the input tables in ``data_dir`` and the optional ``output`` folder that jobs write to."""

    spark: SparkSession
    data_dir: str
    output: str | None = None

    def table(self, name: str, *, spread: bool = False) -> DataFrame:
        """Read a table. Set ``spread`` for expensive per-row work, to partition even a small table across all cores."""
        return (read_spread if spread else read_table)(self.spark, self.data_dir, name)

    def pages(self) -> DataFrame:
        """Read the downloaded files in chunks, partitioned for parallel parsing."""
        return split_page_rows(self.table("xml_files", spread=True))

    def catalogue(self) -> DataFrame:
        """Read the source records, partitioned for parallel parsing."""
        return self.table("source_catalogue", spread=True)

    def deliveries(self, *, spread: bool = False) -> DataFrame:
        """Read the pending deliveries as ``record_id`` and ``run_id`` followed by the corpus columns."""
        return normalize(
            self.table("parsed_citations", spread=spread), keep=("record_id", "run_id")
        )

    def delivery_stream(self) -> DataFrame:
        """Read :meth:`deliveries` as a stream, including the ``parsed_at`` timestamp."""
        parsed = stream_table(self.spark, self.data_dir, "parsed_citations")
        return normalize(parsed, keep=("record_id", "run_id", "parsed_at"))

    def model(self, name: str = CURRENT_MODEL) -> WordModel:
        """Load a word model."""
        return WordModel(self.table("model_weights"), name)

    @contextmanager
    def classifier_file(self, name: str) -> Iterator[str]:
        """Write the named classifier to a temporary file and yield its path."""
        model_row = (
            self.table("classifier_files").filter(col("model_name") == name).first()
        )
        if model_row is None:
            raise FileNotFoundError(
                f"{self.data_dir} has no classifier file for model {name!r}"
            )
        with scratch.temporary_folder(self.spark, "classifier") as folder:
            files.make_folder(folder)
            files.write_file_atomically(
                f"{folder}/model.json", [model_row.file_text.encode()]
            )
            yield f"{folder}/model.json"

    def scored_deliveries(self) -> DataFrame:
        """Return :meth:`deliveries` with the current model's ``score`` and ``prediction`` columns."""
        return self.model().transform(self.deliveries())

    def searches(self) -> Searches:
        """Load all saved searches."""
        return Searches(self.table("search_terms"))

    def terms(self, search_name: str = MAIN_SEARCH) -> DataFrame:
        """Return the terms of a saved search."""
        return self.table("search_terms").filter(col("search_name") == search_name)

    def source(self) -> CatalogueSource:
        """Return a download source backed by the source catalogue."""
        return CatalogueSource(self.catalogue())

    def last_run_date(self) -> date | None:
        """Return the date of the latest completed run in the run log."""
        return last_run_date(self.table("run_log"))

    @contextmanager
    def page_folder(self) -> Iterator[str]:
        """Unpack the downloaded files into a temporary batch folder and yield its path."""
        with scratch.temporary_folder(self.spark, "pages") as folder:
            unpack_archive(self.table("xml_files"), folder)
            yield folder

    def corpus_store(self, run_date: date | None = None) -> Store:
        """Open the corpus store, initializing it from ``stored_corpus`` if it has no main table yet."""
        store = self.new_store("corpus")
        if MAIN not in store.latest().folders:
            store.adopt(
                table_path(self.data_dir, "stored_corpus"),
                CORPUS_SCHEMA,
                run_date=run_date,
            )
        return store

    def new_store(self, name: str) -> Store:
        """Open a store for a job's output."""
        return Store(self.spark, self.new_folder(name))

    def new_folder(self, name: str) -> str:
        """Return a job's output path: ``<output>/<name>``, or a new shared scratch folder if ``output`` is unset."""
        return (
            f"{self.output}/{name}"
            if self.output
            else scratch.new_folder(self.spark, name)
        )
