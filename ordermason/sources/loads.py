"""Tracks which input rows are assigned to each run of an incremental job."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.types import TimestampType

from ordermason.functions.frames import create_literal_df, union_all
from ordermason.schemas import ARRIVAL_COLUMNS, INPUT_SCHEMAS
from ordermason.sources.inputs import Inputs
from ordermason.sources.journal import Journal


class LoadTracker:
    """Assigns each input row to exactly one run, without rereading fully processed files.

    Progress is tracked per file, so late-arriving files are loaded regardless of their timestamps.
    A run can defer rows at or after a cutoff; only files with deferred rows are read again. Each
    run is recorded before its rows are processed, so it gets the same rows after a restart. Input
    files must be immutable.

    The journal stores *slices*: a list of ``files`` and the time range [``since``, ``before``), in
    microseconds, of the rows to include. The driver holds only the file names, as it does for any
    read of the table.
    """

    def __init__(self, inputs: Inputs, folder: str):
        self._inputs = inputs
        self._journal = Journal(inputs.spark, folder)

    def last_run(self) -> int:
        """Return the latest run number. Runs are numbered from 1."""
        return self._journal.latest().get("number", 0)

    def start_run(self, cutoffs: Mapping[str, datetime | None]) -> bool:
        """Record a run covering each table's new rows before its cutoff.

        Return False without recording if no files are due, unless this is the first run.
        """
        latest = self._journal.latest()
        assigned = {}
        pending = dict(latest.get("waiting", {}))
        for table, cutoff in cutoffs.items():
            before = TimestampType().toInternal(cutoff)
            slices = list(pending.get(table, []))
            if new_files := sorted(
                set(self._inputs.files(table)) - self._opened(table)
            ):
                slices.append({"files": new_files, "since": None})
            due = [
                s for s in slices if None in (before, s["since"]) or s["since"] < before
            ]
            deferred = [{**s, "since": before} for s in due if before is not None]
            assigned[table] = [{**s, "before": before} for s in due]
            pending[table] = [s for s in slices if s not in due]
            pending[table] += [
                s for s in deferred if not self._read(table, [s]).isEmpty()
            ]
        if latest and not any(assigned.values()):
            return False
        self._journal.add(latest, {"taken": assigned, "waiting": pending})
        return True

    def taken_after(self, table: str, run_number: int) -> DataFrame:
        """Return the rows of ``table`` assigned to runs after ``run_number``."""
        return self._read(table, self._parts_after(table, run_number))

    def all_taken(self, table: str) -> DataFrame:
        """Return the rows of ``table`` assigned to any run."""
        pending = self._journal.latest().get("waiting", {}).get(table, [])
        completed_files = self._opened(table).difference(*(s["files"] for s in pending))
        partial_slices = [{"files": s["files"], "before": s["since"]} for s in pending]
        return self._read(table, [{"files": sorted(completed_files)}, *partial_slices])

    def _parts_after(self, table: str, run_number: int) -> list[dict]:
        entries = map(self._journal.entry, range(run_number + 1, self.last_run() + 1))
        return [s for entry in entries for s in entry["taken"].get(table, [])]

    def _opened(self, table: str) -> set[str]:
        return {path for s in self._parts_after(table, 0) for path in s["files"]}

    def _read(self, table: str, slices: list[dict]) -> DataFrame:
        arrival_time = col(ARRIVAL_COLUMNS[table])

        def read_slice(file_slice: dict) -> DataFrame:
            df = self._inputs.table(table, only_files=file_slice["files"])
            if file_slice.get("since") is not None:
                df = df.filter(
                    arrival_time >= timestamp_micros(lit(file_slice["since"]))
                )
            if file_slice.get("before") is not None:
                df = df.filter(
                    arrival_time < timestamp_micros(lit(file_slice["before"]))
                )
            return df

        empty_df = create_literal_df(
            self._inputs.spark, [], INPUT_SCHEMAS[table]
        ).limit(0)
        return union_all([read_slice(s) for s in slices if s["files"]] or [empty_df])
