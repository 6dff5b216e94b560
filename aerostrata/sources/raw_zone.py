"""The raw zone, which stores every provider response unmodified."""

from __future__ import annotations

import time
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    substring_index,
    timestamp_micros,
    url_encode,
)

from aerostrata.frames import checkpoint_and_count, empty_frame, union_all
from aerostrata.operators.flatten import get_current_files, get_latest_landings
from aerostrata.operators.joins import lookup_join
from aerostrata.operators.numbering import with_sequence
from aerostrata.schemas import LANDINGS_SCHEMA
from aerostrata.session import task_count
from aerostrata.sources.folders import read_json_lines, write_partitioned
from aerostrata.sources.loose_files import list_files, read_files
from aerostrata.sources.table import Table

_JSON_LINES_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.json",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<city>/*.json`` as landings, one document per file. A missing folder yields no rows."""
    return read_files(list_files(spark, folder), folder)


class RawZone:
    """A log of landings in which each document supersedes earlier ones with the same path.

    Reads combine three storage formats: loose ``<city>/<name>.json`` files written by external tools, uncompacted
    landings as JSON Lines partitioned by city, and the Parquet archive into which :meth:`compact` merges both.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._packed = Table(spark, f"{folder}/_landings", LANDINGS_SCHEMA)
        self.versions = self._packed.versions

    def start_from(self, source: str) -> None:
        """Initialize the raw zone as a working copy of the Parquet landings at ``source``."""
        self._packed.start_from(source)

    def landings(self) -> DataFrame:
        """Return all landings, including superseded ones."""
        return union_all(
            [self.archive(), self.fresh(), read_files(self._unpacked(), self.folder)]
        )

    def logged(self, after: int) -> DataFrame:
        """Return logged landings with an ID above ``after``, compacted or not. Older JSON Lines files are skipped."""
        return (
            self.archive()
            .union(self.fresh(after))
            .filter(col("landing_id") > max(after, -1))
        )

    def loose(self, known: DataFrame) -> DataFrame:
        """Return landings from loose files, compacted or not, excluding ``known`` IDs without opening their files."""
        compacted, manifest = self.archive().filter("landing_id < 0"), self._unpacked()
        compacted, manifest = (
            df.join(known.select("landing_id"), "landing_id", "left_anti")
            for df in (compacted, manifest)
        )
        return compacted.union(read_files(manifest, self.folder))

    def fresh(self, after: int | None = None) -> DataFrame:
        """Return uncompacted landings from :meth:`land`, optionally only from versions with IDs above ``after``."""
        json_versions = [
            version for version in self.versions.live() if version.kind == "json"
        ]
        if after is not None:
            json_versions = takewhile(
                lambda version: self.versions.note(version)["newest"][0] > after,
                reversed(json_versions),
            )
        folders = [self.versions.folder(version) for version in json_versions]
        if not folders:
            return empty_frame(self.spark, LANDINGS_SCHEMA)
        return read_json_lines(
            self.spark, folders, LANDINGS_SCHEMA, _JSON_LINES_OPTIONS
        )

    def archive(self) -> DataFrame:
        """Return the compacted landings."""
        return self._packed.read()

    def files(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current file for each path, optionally limited to the ``doc_path`` values in ``among``."""
        if among is None:
            return get_current_files(self.landings())
        paths, path_count = checkpoint_and_count(among.select("doc_path"))
        return get_latest_landings(
            lookup_join(
                self.landings(),
                paths,
                ["doc_path"],
                ["landing_id"],
                "left_semi",
                path_count,
            )
        )

    def land(self, documents: DataFrame) -> int:
        """Store each ``body`` under its ``doc_path`` in one atomic write and return the document count.

        The output is partitioned by city, which is the first segment of each path.
        """
        last_id, last_micros = self._high_water_mark()
        landed_micros = max(last_micros, time.time_ns() // 1000)
        city = url_encode(substring_index("doc_path", "/", 1)).alias("city")
        by_city = documents.select("doc_path", "body", city).repartition(
            task_count(self.spark), "city"
        )
        with_ids, doc_count = with_sequence(
            by_city.sortWithinPartitions("city", "doc_path"), "landing_id", last_id + 1
        )
        if not doc_count:
            return 0
        landings = with_ids.withColumn(
            "landed_at", timestamp_micros(lit(landed_micros))
        )
        with self.versions.write(
            "json", {"newest": [last_id + doc_count, landed_micros]}
        ) as folder:
            write_partitioned(landings, "city", folder, "json", _JSON_LINES_OPTIONS)
        return doc_count

    def compact(self) -> bool:
        """Compact the latest landing per path into large Parquet files. Return False if there was nothing to do."""
        (last_id, last_micros), manifest = self._high_water_mark(), self._unpacked()
        if [version.kind for version in self.versions.live()] == [
            "replace"
        ] and manifest.isEmpty():
            return False
        landings = union_all(
            [self.archive(), self.fresh(), read_files(manifest, self.folder)]
        )
        self._packed.replace(
            get_latest_landings(landings), {"newest": [last_id, last_micros]}
        )
        return True

    def _unpacked(self) -> DataFrame:
        """Return the manifest of loose files that are missing from the archive or newer than their compacted copy."""
        compacted = self.archive().selectExpr(
            "doc_path AS packed_path", "landed_at AS packed_at"
        )
        is_compacted = expr("doc_path = packed_path AND landed_at <= packed_at")
        return list_files(self.spark, self.folder).join(
            compacted, is_compacted, "left_anti"
        )

    def _high_water_mark(self) -> tuple[int, int]:
        """Return the maximum ID and timestamp, which a new landing must sort after to supersede one at its path."""
        if stored_mark := self.versions.note().get("newest"):
            return tuple(stored_mark)
        max_exprs = [
            "greatest(max(landing_id), 0L)",
            "greatest(unix_micros(max(landed_at)), 0L)",
        ]
        return tuple(self._packed.read().selectExpr(*max_exprs).first())
