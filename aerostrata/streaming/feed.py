"""Stream a raw folder as size-bounded micro-batches in landing order.

Spark's file source picks up files by modification time, up to a byte limit. The raw folder does not fit that
model: its archive is ordered by path, and a loose (unarchived) file may be overwritten. New landings are therefore
sorted into small inbox files, whose modification times are set in that order. A batch replayed after a restart
then has the same content, even if the raw folder has since changed.

Files are split by byte size rather than row count: a backfill lands in one run, and each of its documents is as
large as hundreds of hourly ones.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame

from aerostrata.frames import passing_tables, materialize_with_metrics
from aerostrata.operators.flatten import LANDING_ORDER
from aerostrata.operators.numbering import range_partition_by_size
from aerostrata.schemas import LANDINGS_SCHEMA
from aerostrata.sources import files
from aerostrata.sources.raw_zone import RawZone
from aerostrata.sources.table import MAX_VERSIONS, Table
from aerostrata.sources.versions import VersionLog

MAX_BATCH_BYTES = 2**30

# Approximate limit on uncompressed text per inbox file; the compressed size is about a tenth of this.
_TEXT_BYTES_PER_FILE = 2**28
_SIZE_EXPR = "octet_length(doc_path) + zeroifnull(octet_length(body)) AS size"
_QUEUE_SCHEMA = "landing_id bigint, doc_path string, landed_at timestamp"
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*\.parquet")


class LandingFeed:
    """Queues every landing of ``raw`` under ``folder``. A batch holds up to ``batch_bytes``, or one larger file.

    Progress is tracked as the maximum id queued from the log, plus a manifest of the loose files queued so far.
    Inbox files that the stream has already processed can be cleaned up.
    """

    def __init__(self, raw: RawZone, folder: str, batch_bytes: int = MAX_BATCH_BYTES):
        self.spark = raw.spark
        self.raw = raw
        self.batch_bytes = batch_bytes
        self.inbox = f"{folder}/inbox"
        self.manifest = Table(self.spark, f"{folder}/manifest", _QUEUE_SCHEMA)
        self._sorted = VersionLog(self.spark, f"{folder}/sorted")

    def poll(self) -> int:
        """Queue the landings that are new since the last poll, and return their count.

        Delivery is at-least-once: an interruption may queue loose files twice, which stream jobs must tolerate anyway.
        """
        self._admit()
        with passing_tables(self.spark):
            count = self._sort_new()
        self._admit()
        return count

    def stream(self) -> DataFrame:
        """Poll the raw folder, and return a streaming DataFrame of all queued landings."""
        self.poll()
        return self.spark.readStream.load(
            self.inbox, "parquet", LANDINGS_SCHEMA, maxBytesPerTrigger=self.batch_bytes
        )

    def _sort_new(self) -> int:
        progress = self._sorted.note()
        last_id = progress.get("last_id", -1)
        loose_df, (loose_count,) = materialize_with_metrics(
            self.raw.loose(known=self.manifest.read()), "loose", "count(*)"
        )
        new_df = self.raw.logged(after=last_id).union(loose_df)
        sizes_df, (count, total_bytes, max_id) = materialize_with_metrics(
            new_df.selectExpr(*LANDING_ORDER, _SIZE_EXPR),
            "sizes",
            "count(*)",
            "sum(size)",
            "max(landing_id)",
        )
        if not count:
            return 0
        max_bytes = min(self.batch_bytes, _TEXT_BYTES_PER_FILE)
        ordered_df, num_files = (
            range_partition_by_size(new_df, sizes_df, LANDING_ORDER, max_bytes)
            if total_bytes > max_bytes
            else (new_df.repartition(1), 1)
        )
        first_mtime = max(time.time_ns() // 10**6, progress.get("next_stamp", 0))
        metadata = {
            "last_id": max(max_id, last_id),
            "first_stamp": first_mtime,
            "next_stamp": first_mtime + num_files,
        }
        with self._sorted.write("replace", metadata) as folder:
            ordered_df.write.parquet(folder, compression="zstd")
        if loose_count:
            self.manifest.append(loose_df)
            self.manifest.compact(beyond=MAX_VERSIONS)
        return count

    def _admit(self) -> None:
        """Move the staged files to the inbox in order, including any left by an interrupted poll."""
        files.create_folder(self.spark, self.inbox)
        folder = self._sorted.current()
        matches = (
            filter(
                None,
                map(_PART_FILE_PATTERN.fullmatch, files.list_names(self.spark, folder)),
            )
            if folder
            else ()
        )
        first_mtime = self._sorted.note().get("first_stamp")
        for mtime, name in sorted(
            (first_mtime + int(match[1]), match[0]) for match in matches
        ):
            files.set_modification_time(self.spark, f"{folder}/{name}", mtime)
            files.move(self.spark, f"{folder}/{name}", f"{self.inbox}/{mtime}.parquet")
