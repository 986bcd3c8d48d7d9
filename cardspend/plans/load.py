"""The load: landing folder in, star schema out.

``prepare_load`` runs extraction, validation, cleaning and the five table
builders once and keeps every intermediate that later jobs read (the file
classification, the cleaned lines with their lineage, and the star).
``prepared`` memoises that per session and landing folder, the way a team
publishes a warehouse once and points every report at it.
"""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cardspend.operators.clean import clean_statement_lines
from cardspend.operators.star import Star, build_star
from cardspend.operators.statements import winning_files
from cardspend.session import materialize
from cardspend.sources.csv_files import read_statement_folder
from cardspend.sources.landing import Landing, classify_files, kept_lines, missing_as_null, read_landing, require_statement_files

LINEAGE = ("account_id", "closing_date", "received_at")


@dataclass(frozen=True)
class PreparedLoad:
    landing: Landing
    files: DataFrame  # every delivered file with status, line count, missing columns
    clean: DataFrame  # kept lines, cleaned, with account, closing date and arrival time
    star: Star
    _stored: dict = field(default_factory=dict, compare=False, repr=False)

    def raw(self) -> DataFrame:
        """The kept lines with their fields as delivered, as stored by the
        load."""
        if "raw" not in self._stored:
            self._stored["raw"] = materialize(kept_lines(self.landing, classified=self.files), "raw_lines")
        return self._stored["raw"]

    def current(self) -> DataFrame:
        """The cleaned lines that count today: of each statement, those of the
        file that replaced the others. Stored on first use."""
        if "current" not in self._stored:
            winners = winning_files(self.files).select("source_file")
            self._stored["current"] = materialize(self.clean.join(winners, "source_file", "left_semi"), "current_lines")
        return self._stored["current"]


def open_landing(spark: SparkSession, folder: str) -> Landing:
    """The landed tables of ``folder`` or, where it has none, the statement
    files below it, whose numbered lines are stored once."""
    try:
        return read_landing(spark, folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    landing = read_statement_folder(spark, folder)
    return Landing(files=materialize(landing.files, "files"), lines=materialize(landing.lines, "lines"))


def prepare_load(landing: Landing, partitions: int | None = None) -> PreparedLoad:
    """Validate, extract, clean and build the star from a landing."""
    require_statement_files(landing.files)
    files = materialize(classify_files(landing.files, landing.lines))
    # The kept lines are stored as delivered once: the cleaning reads them,
    # and so do the jobs that compare raw text, without a second dedup pass.
    raw = materialize(kept_lines(landing, classified=files), "raw_lines")
    clean = clean_statement_lines(missing_as_null(raw), keep=LINEAGE)
    star, staged = build_star(clean, partitions)
    return PreparedLoad(landing=landing, files=files, clean=staged, star=star, _stored={"raw": raw})


_CACHE: dict[tuple[str, str], tuple[list[tuple], PreparedLoad]] = {}
_LOCK = threading.Lock()


def landed_files(spark: SparkSession, folder: str) -> list[tuple]:
    """Path, size and time of the landed tables' files, without reading them."""
    tables = [f"{folder.rstrip('/')}/statement_{name}.parquet" for name in ("files", "lines")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables)
    return sorted(map(tuple, files.select("path", "length", "modificationTime").collect()))


def prepared(spark: SparkSession, folder: str) -> PreparedLoad:
    """The prepared load of ``folder`` for this session, built on first use and
    again when other files have landed."""
    local = "://" not in folder and not folder.startswith("file:")
    key = (spark.sparkContext.applicationId, os.path.abspath(folder) if local else folder.rstrip("/"))
    with _LOCK:
        landed = landed_files(spark, folder)
        if key not in _CACHE or _CACHE[key][0] != landed:
            _CACHE[key] = (landed, prepare_load(read_landing(spark, folder)))
        return _CACHE[key][1]


def load_star_full(spark: SparkSession, folder: str, location: str) -> tuple[PreparedLoad, "PublishedRun"]:
    """Full refresh from a landing folder, or a folder of statement CSV
    files, into a warehouse location.

    Fails when no delivered file is named like a statement; validates every
    header before reading lines; writes the quarantine list of replaced
    fields and the per-file line counts beside the run; publishes the five
    tables as one new committed run; and writes the row count of each
    published table, read back from storage, beside it.
    """
    from cardspend.operators.audit import audit_extract, audit_tables
    from cardspend.operators.quality import quarantine_bad_lines
    from cardspend.sources.warehouse import new_run_id, read_run, write_warehouse

    load = prepare_load(open_landing(spark, folder))
    run_id = new_run_id()
    base = location.rstrip("/")
    raw = load.raw()
    quarantine_bad_lines(raw).write.parquet(f"{base}/quarantine/{run_id}")
    audit_extract(load.files, load.clean).write.parquet(f"{base}/extract_audit/{run_id}")
    run = write_warehouse(load.star, base, run_id)
    audit_tables(read_run(spark, run)).write.parquet(f"{base}/table_audit/{run_id}")
    return load, run


def run_pipeline(spark: SparkSession, folder: str, location: str) -> Star:
    """The whole run: landed files in, a published star out; returns the
    published tables as read back from ``location``."""
    from cardspend.sources.warehouse import read_run

    _, run = load_star_full(spark, folder, location)
    return read_run(spark, run)
