"""End-to-end jobs, from inputs to published tables. Each can be interrupted at any point and safely restarted."""

from litsieve.plans.backlog import (
    catch_up,
    rescore,
    roll_back,
    sketch_new_runs,
    write_change_tables,
)
from litsieve.plans.corpus import build_corpora, build_corpus, update_corpus
from litsieve.plans.download import download_changes, download_search, extract_changes
from litsieve.plans.harvest import harvest_searches
from litsieve.plans.maintenance import apply_deletions, lay_out, repair_keys
from litsieve.plans.recipe import Recipe
from litsieve.plans.runs import backfill, refresh_from_search, setup_from_search

__all__ = [
    "Recipe",
    "apply_deletions",
    "backfill",
    "build_corpora",
    "build_corpus",
    "catch_up",
    "download_changes",
    "download_search",
    "extract_changes",
    "harvest_searches",
    "lay_out",
    "refresh_from_search",
    "repair_keys",
    "rescore",
    "roll_back",
    "setup_from_search",
    "sketch_new_runs",
    "update_corpus",
    "write_change_tables",
]
