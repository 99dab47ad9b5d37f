"""End-to-end pipeline from landing files to a validated star schema and a worklist of unreconciled accounts."""

import logging
import posixpath
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.analysis.worklists import rank_unreconciled_accounts
from pennyproof.models.star import Star
from pennyproof.plans import build, load
from pennyproof.quality import checks
from pennyproof.sources.landing import list_files
from pennyproof.sources.store import TableStore

log = logging.getLogger(__name__)


class RunResult(NamedTuple):
    """The outputs of a pipeline run. Failed checks set `succeeded` to false but do not block publishing."""

    worklist: DataFrame
    check_report: DataFrame
    succeeded: bool


def run_pipeline(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    period_end: date = rules.PERIOD_END,
    ignore: str | None = None,
) -> RunResult:
    """Load the files into `<target_dir>/raw`, then write the marts, check report and worklist to `<target_dir>/marts`.

    Each of the two steps commits atomically, so an interrupted run is safe to restart. The load is
    skipped if it was already committed and the files have not changed since.
    """
    raw_store, marts_store = (
        TableStore(spark, posixpath.join(target_dir, layer))
        for layer in ("raw", "marts")
    )
    _load_if_stale(raw_store, list_files(spark, landing_dir, ignore))

    star = Star(spark, raw_store.root, period_end)
    with marts_store.commit("rebuild all models and the worklist") as commit:
        succeeded = build.build_and_check(star, commit).first().build_ok
        worklist = commit.replace(
            "chase_worklist", rank_unreconciled_accounts(star.fct_settlements)
        )
    if not succeeded:
        log.error("Checks failed; see %s in %s.", checks.REPORT_TABLE, marts_store.root)
    return RunResult(worklist, commit.read(checks.REPORT_TABLE), succeeded)


def _load_if_stale(raw_store: TableStore, files: DataFrame) -> None:
    (fingerprint,) = files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()
    snapshot = raw_store.snapshot()
    if snapshot.notes.get("full_load") == {
        "files": fingerprint,
        "version": snapshot.version,
    }:
        log.info("The raw tables in %s already hold these files.", raw_store.root)
        return
    with raw_store.commit("load all feeds") as commit:
        load.replace_feeds(commit, files)
        commit.replace(load.REPORT_TABLE, load.build_load_report(commit, files))
        commit.notes["full_load"] = {"files": fingerprint, "version": commit.version}
