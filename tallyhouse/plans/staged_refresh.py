"""Full table refresh through a staging area: export to CSV, load by column position, then purge."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import read_as
from tallyhouse.operators.conversion import convert_columns
from tallyhouse.sources.csv_files import read_csv_by_position
from tallyhouse.sources.staging import StagingArea
from tallyhouse.storage.scratch import Scratch, observe_metrics
from tallyhouse.tables.catalog import Table
from tallyhouse.tables.inserts import require_no_rejects
from tallyhouse.tables.spec import TableSpec

# Table metadata key that stores the run ID and export path of the target's last load.
_LAST_LOAD = "last_staged_load"


@dataclass(frozen=True)
class StagedRefreshReport:
    """Counts of rows staged, rows loaded and files purged in one refresh."""

    rows_staged: int
    rows_loaded: int
    files_purged: int


def stage_load_purge(
    source: DataFrame, area: StagingArea, target: Table, run_id: str
) -> StagedRefreshReport:
    """Stage ``source`` as CSV, overwrite ``target`` from the staged files, then purge them.

    Fields are mapped by position and cast to the target schema. A missing target is created with the source schema.
    Any unparseable value fails the load, leaving the table unchanged and the files staged. If ``run_id`` matches
    the last loaded run, only its pending purge is completed.
    """
    state = target.create(TableSpec.of(source), if_absent=True).state()
    last_run_id, last_export_path = state.notes.get(_LAST_LOAD, (None, None))
    if last_run_id == run_id:
        return StagedRefreshReport(
            0,
            0,
            area.purge_export() if area.current_export() == last_export_path else 0,
        )

    source, observation = observe_metrics(source)
    export_path = area.export(source, target.name)
    raw_df = read_csv_by_position(
        target.spark, export_path, state.spec.columns, area.csv_format
    )
    parsers = {
        name: (lambda col, dtype=dtype: read_as(col, dtype))
        for name, dtype in state.spec.columns.items()
    }
    with Scratch(target.spark) as scratch:
        has_parse_error = F.col("reason") != ""
        typed_df, metrics = scratch.save_measured(
            convert_columns(raw_df, parsers), unreadable=F.count_if(has_parse_error)
        )
        if metrics["unreadable"]:
            require_no_rejects(
                typed_df.filter(has_parse_error).select("given.*", "reason")
            )
        rows_loaded = target.replace(
            typed_df.drop("given", "reason"), notes={_LAST_LOAD: [run_id, export_path]}
        )
    return StagedRefreshReport(
        observation.get["rows"], rows_loaded, area.purge_export()
    )
