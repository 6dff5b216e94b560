"""A content-addressed store for WARC records, with deduplicated payloads and exact headers in separate tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    pmod,
    raise_error,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from aerostrata.frames import union_all
from aerostrata.llm.tables import (
    releasing_shuffles,
    unique_column_name,
    materialize_with_metrics,
)
from aerostrata.llm.warc import RECORD_PARTS, header_field, build_revisit_header
from aerostrata.operators.dedup import keep_first
from aerostrata.operators.joins import lookup_join
from aerostrata.sources import files

PAYLOAD_HASH_COLUMN = "payload_sha256"

# Payloads shared by more than this many records are replicated across salted join keys to limit skew.
RECORDS_PER_KEY = 1_000

_PAYLOADS_SCHEMA = f"{PAYLOAD_HASH_COLUMN} binary, payload binary"


def _payload_hash() -> Column:
    return unhex(sha2("payload", 256))


def _verified_payload() -> Column:
    error_message = concat(
        lit("the archive has lost or damaged the payload "), F.hex(PAYLOAD_HASH_COLUMN)
    )
    return when(_payload_hash() == col(PAYLOAD_HASH_COLUMN), col("payload")).otherwise(
        raise_error(error_message)
    )


def _join_payloads(
    headers: DataFrame, payloads: DataFrame, *salt_cols: str
) -> DataFrame:
    # Force a sort-merge join: payloads compress so well that their file size could trigger an oversized broadcast.
    return headers.join(
        payloads.hint("merge"), [PAYLOAD_HASH_COLUMN, *salt_cols], "left"
    ).withColumn("payload", _verified_payload())


def _collides_with_hash_column(column: str) -> bool:
    return column.lower().lstrip("_") == PAYLOAD_HASH_COLUMN


def _with_payload_hash(records: DataFrame) -> DataFrame:
    """Add the payload hash column, escaping colliding input column names with an extra leading underscore."""
    names = (
        f"_{column}" if _collides_with_hash_column(column) else column
        for column in records.columns
    )
    return records.toDF(*names).withColumn(PAYLOAD_HASH_COLUMN, _payload_hash())


def _drop_payload_hash(records: DataFrame) -> DataFrame:
    without_hash = records.drop(PAYLOAD_HASH_COLUMN)
    return without_hash.toDF(
        *(
            column[1:] if _collides_with_hash_column(column) else column
            for column in without_hash.columns
        )
    )


@dataclass(frozen=True)
class Archive:
    """Two Parquet tables under ``path``, joined on the SHA-256 of the payload.

    ``payloads`` stores each distinct payload once. Its number of ``buckets`` is fixed when the archive is created:
    allow one for every few gigabytes of expected size. The default is the session's shuffle partition count.
    ``headers`` has one row per record, with its raw header bytes and any additional input columns.
    The SHA-1 digest in the headers is never used as a key, because SHA-1 has known collisions.
    """

    spark: SparkSession
    path: str
    buckets: int | None = None

    def store(self, records: DataFrame, batch: str | None = None) -> None:
        """Append records, unless a ``batch`` with that name is already stored. Unnamed batches are always appended.

        Null record parts are stored as empty bytes, duplicate records are kept, and empty input creates an empty archive.
        ``records`` is read once per table. Payloads are written first, so an interrupted write never leaves orphaned
        headers. Payloads are deduplicated in each task before the shuffle, and those already stored are skipped.
        """
        attempt_id = uuid.uuid4().hex
        batch_path = f"{self.path}/headers/batch-{attempt_id if batch is None else quote(batch, safe='')}"
        if files.exists(self.spark, batch_path):
            return
        hashed = _with_payload_hash(
            records.withColumns(
                {part: coalesce(part, lit(b"")) for part in RECORD_PARTS}
            )
        )
        if not files.exists(self.spark, f"{self.path}/buckets"):
            files.create_folder(self.spark, f"{self.path}/payloads")
            num_buckets = self.buckets or self.spark.conf.get(
                "spark.sql.shuffle.partitions"
            )
            files.create_text(self.spark, f"{self.path}/buckets", str(num_buckets))
        distinct = keep_first(
            hashed.select(PAYLOAD_HASH_COLUMN, "payload"),
            [PAYLOAD_HASH_COLUMN],
            [PAYLOAD_HASH_COLUMN],
        )
        existing = self.payloads().select(col(PAYLOAD_HASH_COLUMN).alias("known"))
        # An outer join runs after the deduplication and reuses its shuffle; an anti join would be pushed below it.
        new_payloads = (
            distinct.join(existing, col(PAYLOAD_HASH_COLUMN) == col("known"), "left")
            .filter("known IS NULL")
            .drop("known")
        )
        with releasing_shuffles(self.spark), self._bucketed_table() as table_name:
            new_payloads.write.insertInto(table_name)
        hashed.drop("payload").write.parquet(
            f"{self.path}/headers/_{attempt_id}", compression="zstd"
        )
        files.move(self.spark, f"{self.path}/headers/_{attempt_id}", batch_path)

    def headers(self) -> DataFrame:
        """Return one row per record, without its payload."""
        return self.spark.read.parquet(f"{self.path}/headers", recursiveFileLookup=True)

    def payloads(self) -> DataFrame:
        """Return one row per distinct payload."""
        return self.spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{self.path}/payloads")

    @contextmanager
    def _bucketed_table(self) -> Iterator[str]:
        """Temporarily register the payloads as an external table, since Spark reads bucketing only from its catalog."""
        table_name = f"warc_payloads_{uuid.uuid4().hex}"
        num_buckets = int(files.read_text(self.spark, f"{self.path}/buckets"))
        location = re.sub(
            r"['\\]",
            r"\\\g<0>",
            files.qualified_path(self.spark, f"{self.path}/payloads"),
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_PAYLOADS_SCHEMA}) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY ({PAYLOAD_HASH_COLUMN}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def records(self) -> DataFrame:
        """Reconstruct the original records, byte for byte. A missing payload or a digest mismatch fails the job.

        Bucketing is not used here, so that Spark can split header partitions skewed by a very common payload.
        """
        return _drop_payload_hash(_join_payloads(self.headers(), self.payloads()))

    def deduplicated(self, order_by: Sequence[str] = ()) -> DataFrame:
        """Return the records, keeping the first response per payload and converting the rest to revisit records.

        Responses are ranked by ``order_by``, nulls last, then by date and record id, with ties broken arbitrarily.
        Other record types are unchanged. Headers are shuffled to match the payload buckets; payloads are
        shuffled only for hot keys, such as the empty payload of requests.
        """
        headers = self.headers()
        rank_col, first_col, num_salts_col, salt_col = (
            unique_column_name(headers, name)
            for name in ("_own", "_first", "_salts", "_spread")
        )
        sort_keys = [
            key for column in order_by for key in (col(column).isNull(), col(column))
        ]
        file_metadata = headers.metadataColumn("_metadata")
        rank_key = struct(
            *(key.alias(f"rank{i}") for i, key in enumerate(sort_keys)),
            *(
                header_field(name).alias(name)
                for name in ("WARC-Date", "WARC-Record-ID", "WARC-Target-URI")
            ),
            xxhash64(file_metadata["file_path"], file_metadata["row_index"]).alias(
                "row"
            ),
        )
        ranked = headers.withColumn(
            rank_col, when(lower(header_field("WARC-Type")) == "response", rank_key)
        )
        num_salts = ceil(count("*") / RECORDS_PER_KEY).alias(num_salts_col)
        shared_keys = ranked.groupBy(PAYLOAD_HASH_COLUMN).agg(
            when(count(rank_col) > 1, F.min(rank_col)).alias(first_col), num_salts
        )
        shared_keys, (num_hot_keys,) = materialize_with_metrics(
            shared_keys.filter(f"{first_col} IS NOT NULL OR {num_salts_col} > 1"),
            "originals",
            f"count_if({num_salts_col} > 1)",
        )
        original = col(first_col)
        is_revisit = coalesce(original["row"] != col(rank_col)["row"], lit(False))
        with self._bucketed_table() as table_name:
            payloads = self.spark.table(table_name)
            hot_keys = shared_keys.filter(f"{num_salts_col} > 1")
            unskewed = (
                lookup_join(
                    ranked,
                    hot_keys,
                    [PAYLOAD_HASH_COLUMN],
                    how="left_anti",
                    count=num_hot_keys,
                )
                if num_hot_keys
                else ranked
            )
            header_dfs = [unskewed.join(shared_keys, PAYLOAD_HASH_COLUMN, "left")]
            record_dfs = [_join_payloads(header_dfs[0].filter(~is_revisit), payloads)]
            if num_hot_keys:
                header_dfs.append(
                    lookup_join(
                        ranked, hot_keys, [PAYLOAD_HASH_COLUMN], count=num_hot_keys
                    )
                )
                salt = pmod(
                    xxhash64("warc_header", spark_partition_id()), col(num_salts_col)
                )
                salted_keys = hot_keys.selectExpr(
                    PAYLOAD_HASH_COLUMN,
                    f"explode(sequence(0, {num_salts_col} - 1)) AS {salt_col}",
                )
                replicated = payloads.hint("merge").join(
                    salted_keys, PAYLOAD_HASH_COLUMN
                )
                record_dfs.append(
                    _join_payloads(
                        header_dfs[1].filter(~is_revisit).withColumn(salt_col, salt),
                        replicated,
                        salt_col,
                    ).drop(salt_col)
                )
        revisit_header = build_revisit_header(
            original["WARC-Record-ID"],
            original["WARC-Target-URI"],
            original["WARC-Date"],
        )
        revisits = (
            union_all(header_dfs)
            .filter(is_revisit)
            .withColumns({"warc_header": revisit_header, "payload": lit(b"")})
        )
        return _drop_payload_hash(
            union_all([*record_dfs, revisits]).drop(rank_col, first_col, num_salts_col)
        )
