"""Jobs that process pending files in a bucket's inbox.

Each run saves a manifest before touching any files and writes a move log when it completes. A manifest without
a move log therefore indicates an interrupted run, which the next run resumes. Uploads must not appear under a
matching name until they are complete.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.archive import move_files, plan_moves
from loadbay.operators.dead_letters import dead_letters
from loadbay.operators.frames import cached
from loadbay.operators.orders import parse_file_lines, with_table_row
from loadbay.session import materialize, generate_unique_name
from loadbay.sinks.destination import (
    Destination,
    get_companion_table_name,
    commit_all,
    sorted_out,
    get_table_state_folder,
)
from loadbay.sinks.tables import Table
from loadbay.sources.bucket import ARCHIVE_PATTERN, INBOX_FOLDER, INBOX_PATTERN, Bucket


class Inbox:
    """Tracks the bucket files matching ``pattern``, storing each run's manifest and move log under ``state``."""

    def __init__(self, spark: SparkSession, bucket: str, pattern: str, state: str):
        if INBOX_FOLDER not in pattern:
            raise ValueError(
                f"{pattern} does not name {INBOX_FOLDER}, so its files would be archived onto themselves"
            )
        self.bucket = Bucket(spark, bucket)
        self.pattern = pattern
        self.manifests = Table(spark, f"{state}/manifests")
        self.moves = Table(spark, f"{state}/moves")

    def waiting(self) -> DataFrame:
        return self.bucket.manifest(self.pattern)

    def claim(self, run: str) -> DataFrame | None:
        """Return the run's manifest, snapshotting pending files on the first call. Return None if there are none."""
        if not self.manifests.holds(run):
            with cached(self.waiting()) as files:
                if not files.count():
                    return None
                self.manifests.append(plan_moves(self.bucket, files), run)
        return self.manifests.read(run)

    def interrupted_run(self) -> str | None:
        """Return the latest run if it did not finish moving its files, otherwise None."""
        runs = self.manifests.loads()
        return runs[-1] if runs and not self.moves.holds(runs[-1]) else None

    def run_for(self, destination: Destination) -> str:
        """Return the interrupted run if it committed rows or failures (which pins its manifest), else a new run."""
        run = self.interrupted_run()
        has_commits = run and (
            destination.table.holds(run) or destination.quarantine.table.holds(run)
        )
        return run if has_commits else generate_unique_name("run")

    def claim_some(self, run: str) -> DataFrame:
        if (files := self.claim(run)) is None:
            raise FileNotFoundError(
                f"no file in {self.bucket.root} matches {self.pattern}"
            )
        return files

    def archive(self, run: str, only: Column | None = None) -> DataFrame:
        """Archive a run's files unless already archived, and return the log of source and destination paths."""
        planned = self.manifests.read(run)
        moves = move_files(
            self.bucket, planned if only is None else planned.where(only), run
        )
        return self.moves.append(moves, run).read(run)


def validate_order_files(bucket: Bucket, manifest: DataFrame) -> DataFrame:
    """Parse the files in a manifest and return each line with its table ``row`` or its ``error``."""
    return with_table_row(
        parse_file_lines(bucket.lines(manifest.select("file_path", "size_bytes")))
    )


def with_file_validation_stats(bucket: Bucket, manifest: DataFrame) -> DataFrame:
    """Add each file's ``lines`` and ``invalid_lines`` counts, and its first invalid line if any, to a manifest."""
    is_invalid = F.isnotnull("error")
    first_invalid_line = F.min(
        F.when(is_invalid, F.struct("line_no", "line_text", "error"))
    )
    file_stats = (
        validate_order_files(bucket, manifest)
        .groupBy("file_path")
        .agg(
            F.count("line_no").alias("lines"),
            F.count_if(is_invalid & F.isnotnull("line_no")).alias("invalid_lines"),
            first_invalid_line.alias("first_bad"),
        )
        .select("file_path", "lines", "invalid_lines", "first_bad.*")
    )
    return manifest.join(file_stats, "file_path", "left").fillna(
        0, ["lines", "invalid_lines"]
    )


def archive_inbox(
    spark: SparkSession, bucket: str, state: str, *, pattern: str = INBOX_PATTERN
) -> Table:
    """Move pending files to the archive without loading them.

    Returns the move log table, which does not exist until the first move.
    """
    inbox = Inbox(spark, bucket, pattern, state)
    if interrupted := inbox.interrupted_run():
        inbox.archive(interrupted)
    run = generate_unique_name("run")
    if inbox.claim(run) is not None:
        inbox.archive(run)
    return inbox.moves


def reload_from_inbox(
    spark: SparkSession,
    bucket: str,
    table: str,
    *,
    pattern: str = INBOX_PATTERN,
    errors: str | None = None,
    strict: bool = False,
    append: bool = False,
) -> Table:
    """Overwrite the order table with the rows from all pending files, then archive those files.

    Files are moved only after the load commits. If the previous run stopped after its first commit, this call only
    resumes it, because loading the remaining inbox files would overwrite the full table with partial data.
    """
    inbox = Inbox(
        spark, bucket, pattern, f"{get_table_state_folder(spark, table)}/reload"
    )
    destination = Destination(spark, table, errors, strict)
    if not destination.table.holds(run := inbox.run_for(destination)):
        destination.load(
            validate_order_files(inbox.bucket, inbox.claim_some(run)),
            run,
            replace=not append,
        )
    inbox.archive(run)
    return destination.table


def sync_bucket(
    spark: SparkSession, bucket: str, table: str, *, errors: str | None = None
) -> Table:
    """Sync a table with a bucket: each pending file overwrites the rows with its file name and is then archived.

    The first run also loads the archive. Each row records its ``file_name``, its ``line_no`` and the file's ``status``
    at load time: ``kept`` (from the archive), ``added`` or ``replaced``. The table is updated atomically.
    """
    inbox = Inbox(
        spark, bucket, INBOX_PATTERN, f"{get_table_state_folder(spark, table)}/sync"
    )
    destination = Destination(spark, table, errors)
    name_expr = "substring_index(file_path, '/', -1) AS file_name"
    if not destination.table.holds(run := inbox.run_for(destination)):
        status_expr = "if(occupant IS NULL, 'added', 'replaced') AS status"
        files = inbox.claim_some(run).selectExpr(
            name_expr, "file_path", "size_bytes", status_expr
        )
        if is_initial_load := not destination.table.exists():
            archived = inbox.bucket.manifest(ARCHIVE_PATTERN).selectExpr(
                name_expr, "file_path", "size_bytes", "'kept'"
            )
            files = materialize(
                files.union(archived.join(files, "file_name", "left_anti"))
            )
        validated = with_table_row(
            parse_file_lines(inbox.bucket.lines(files)),
            ("file_name", "line_no", "status"),
        )
        with sorted_out(validated, destination.table.location) as (
            valid_rows,
            failures,
        ):
            if is_initial_load:
                staged_load = destination.table.stage_replace(valid_rows, run)
            else:
                staged_load = destination.table.stage_overwrite(
                    files.select("file_name"), valid_rows, run
                )
            commit_all(destination.quarantine.stage(failures, run), staged_load)
    inbox.archive(run)
    return destination.table


def load_whole_files(
    spark: SparkSession,
    bucket: str,
    table: str,
    *,
    pattern: str = INBOX_PATTERN,
    errors: str | None = None,
) -> Table:
    """Append and archive pending files with no invalid lines, leaving the others in the inbox for repair.

    Each rejected file is reported once in the error table, with its first invalid line. Valid files are read again
    for loading, which is cheaper than caching or shuffling every line until its file has been validated.
    """
    inbox = Inbox(
        spark, bucket, pattern, f"{get_table_state_folder(spark, table)}/whole-files"
    )
    destination = Destination(spark, table, errors)
    is_valid = F.isnull("error")
    if not destination.table.holds(run := inbox.run_for(destination)):
        manifest = plan_moves(
            inbox.bucket,
            with_file_validation_stats(inbox.bucket, materialize(inbox.waiting())),
        )
        manifest = inbox.manifests.append(manifest, run).read(run)
        validated = validate_order_files(inbox.bucket, manifest.where(is_valid))
        unreported = manifest
        if completed_runs := inbox.moves.loads():
            join_keys = ["file_path", "size_bytes", "modified_at"]
            unreported = manifest.join(
                inbox.manifests.read(completed_runs[-1]), join_keys, "left_anti"
            )
        validity_check = F.assert_true(
            is_valid, F.concat("file_path", F.lit(" has changed since it was checked"))
        )
        destination.commit(
            validated.where(validity_check.isNull()).select("row.*"),
            dead_letters(unreported),
            run,
        )
    inbox.archive(run, only=is_valid)
    return destination.table


def land_lines(
    spark: SparkSession,
    bucket: str,
    table: str,
    *,
    pattern: str = f"{INBOX_FOLDER}/**",
    errors: str | None = None,
) -> Table:
    """Overwrite a raw table with every line of the matching files, along with its file path and line number.

    The file manifest is stored in ``<table>_manifest``, and unreadable files are reported in the error table.
    """
    source_bucket = Bucket(spark, bucket)
    manifest = (
        Table(spark, get_companion_table_name(table, "manifest"))
        .replace(source_bucket.manifest(pattern))
        .read()
    )
    validated = source_bucket.lines(manifest).withColumns(
        {
            "row": F.struct("file_path", "line_no", "line_text"),
            "error": F.col("read_error"),
        }
    )
    return Destination(spark, table, errors).load(validated, replace=True)
