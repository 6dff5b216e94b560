"""Merkle tree manifests for datasets, with per-row inclusion proofs computed by pointer jumping.

Each row is a leaf. A partition's leaves are sorted by key and hashed in sibling groups, level by level, into a
subroot. Subroots are hashed into the root the same way. A proof verifies a single row against a trusted root.

Each node starts with one proof step: its siblings and a pointer to its parent. Each self-join appends the steps
of the target node, doubling the distance covered, so a tree of depth ``d`` takes ``log2(d)`` joins. No node points
to a leaf, so leaves are joined only once, at the end, and the largest table is never shuffled with long proofs.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from aerostrata.frames import union_all
from aerostrata.llm.copies import SOURCE_PARTITION, with_source_partition
from aerostrata.llm.model_files import read_model, write_model
from aerostrata.llm.tables import materialize, materialize_with_metrics
from aerostrata.operators.dedup import keep_first
from aerostrata.operators.joins import lookup_join
from aerostrata.operators.numbering import with_sorted_sequence
from aerostrata.session import run_in_parallel

# Approximate limit on nodes per join key. Ancestors with more descendants are salted to avoid skew.
NODES_PER_KEY = 4096

# Node ID = index of the node's first leaf * _LEVELS + the node's level.
_LEVELS = 256
_TABLES = ("leaves", "steps", "paths", "subroots")
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: binary, after: binary>>)"


@dataclass(frozen=True)
class MerkleScheme:
    """Tree settings: the ``fields`` hashed into a leaf, the sort ``key`` within a ``partition``, and the ``fanout``."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    partition: str = "lang"
    fanout: int = 8

    def __post_init__(self) -> None:
        if self.fanout < 2 or not {self.key, self.partition} <= set(self.fields):
            raise ValueError(
                f"a run needs two nodes, and a leaf must cover the key and the partition: {self}"
            )

    def leaf(self) -> Column:
        """Return a row's SHA-256. Fields are encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
        values = (col(field).cast("string") for field in self.fields)
        encoded = (
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        )
        return sha2(concat(*encoded), 256)


def _hex(digests: Column | str) -> Column:
    return lower(F.hex(digests))


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a ``leaf`` and its proof. Each step holds the siblings ``before`` and ``after``, as hex."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all siblings in a proof, ordered from leaf to root and left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _build_trees(
    nodes: DataFrame, max_width: int, fanout: int, levels: list[DataFrame]
) -> DataFrame:
    """Hash the ``nodes`` of each ``tree`` bottom-up and return the roots, appending each new level to ``levels``.

    Each node has a ``position`` among the ``width`` nodes in its tree and level. ``max_width`` bounds that width.
    """
    roots = [nodes.filter("width = 1")]
    while max_width > 1:
        children = sort_array(collect_list(struct("node", "digest"))).alias("children")
        sibling_groups = nodes.filter("width > 1").groupBy(
            "tree", "width", expr(f"position div {fanout} AS position")
        )
        parents = sibling_groups.agg(children).withColumns(
            {
                "width": expr(f"(width + {fanout - 1}) div {fanout}"),
                "node": expr(
                    f"children[0].node div {_LEVELS} * {_LEVELS} + {len(levels) + 1}"
                ),
                "digest": unhex(
                    sha2(array_join(transform("children.digest", _hex), ""), 256)
                ),
            }
        )
        nodes = materialize(parents, "runs")
        max_width = -(-max_width // fanout)
        levels.append(nodes)
        roots.append(nodes.filter("width = 1"))
    return union_all(df.select("tree", "node", "digest") for df in roots)


def _build_dataset_tree(
    leaves: DataFrame,
    partition_count: int,
    max_width: int,
    fanout: int,
    levels: list[DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the partition subroots and the root node for ``leaves``, appending each new level to ``levels``."""
    subroots = materialize(_build_trees(leaves, max_width, fanout, levels), "subroots")
    numbered, _ = with_sorted_sequence(
        subroots, ["tree"], "position", start=0, count=partition_count
    )
    top_tree_leaves = numbered.withColumns(
        {"tree": lit(-1), "width": lit(partition_count)}
    )
    return subroots, _build_trees(top_tree_leaves, partition_count, fanout, levels)


def _collect_root(root_node: DataFrame) -> str | None:
    (root,) = root_node.select(_hex("digest")).first() or [None]
    return root


def _parent_pointers(parents: DataFrame) -> DataFrame:
    """Return a row per child of ``parents``: its ``node``, its parent as ``ancestor``, and a one-step ``segment``."""

    def concat_siblings(start: Column | int, count: Column) -> Column:
        return aggregate(
            F.slice("digests", start, count),
            lit(b""),
            lambda acc, digest: concat(acc, digest),
        )

    children = parents.selectExpr(
        "node AS ancestor",
        "children.digest AS digests",
        "posexplode(children.node) AS (place, node)",
    )
    before = concat_siblings(1, col("place"))
    after = concat_siblings(col("place") + 2, size("digests"))
    step = struct(before.alias("before"), after.alias("after"))
    return children.select("node", "ancestor", array(step).alias("segment"))


def _jump_pointers(pointers: DataFrame, distance: int, salt_count: int) -> DataFrame:
    """Double the ``distance`` that each node's ``segment`` spans. ``ancestor`` becomes null past the root.

    Only nodes above level ``distance`` can be join targets. Each is replicated ``salt_count`` times, since
    skew grows as the targets get fewer.
    """
    targets = pointers.filter(f"node % {_LEVELS} > {distance}").selectExpr(
        "node AS ancestor",
        "ancestor AS further",
        "segment AS rest",
        f"explode(sequence(0, {salt_count - 1})) AS salt",
    )
    pending = pointers.filter("ancestor IS NOT NULL").withColumn(
        "salt", pmod(F.hash("node"), lit(salt_count))
    )
    advanced = pending.join(targets, ["ancestor", "salt"]).selectExpr(
        "node", "further", "concat(segment, rest)"
    )
    return pointers.filter("ancestor IS NULL").union(advanced)


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root`` (None if the dataset is empty) and the tables used to build its proofs.

    ``steps`` holds each leaf's siblings, and ``paths`` holds the rest of the proof, stored once per parent.
    """

    scheme: MerkleScheme
    root: str | None
    partitions: int
    leaves: DataFrame
    steps: DataFrame
    paths: DataFrame
    subroots: DataFrame

    def proofs(self) -> DataFrame:
        """Return the key, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row of the dataset."""
        return self._with_proofs(self.leaves)

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify each row of ``df``, returning the :meth:`proofs` columns plus ``folded_root`` and ``verified``.

        ``folded_root`` is recomputed from the current row and the stored siblings, so any change to a hashed
        field makes it differ from the root. If several leaves share a key, including null, a row is checked
        against the first exact match, falling back to the key's first leaf. A key missing from the manifest gets
        only the root and fails verification. Duplicate rows each produce a result, and other columns are ignored.
        """
        by_digest, by_key = run_in_parallel(
            df.sparkSession, lambda: self._firsts("digest"), lambda: self._firsts("key")
        )
        hashed = df.select(
            col(self.scheme.key).alias("key"), unhex(self.scheme.leaf()).alias("found")
        )
        matched = (
            hashed.join(by_digest.toDF("found", "equal"), "found", "left")
            .join(by_key.toDF("listed", "namesake"), expr("key <=> listed"), "left")
            .select("key", "found", coalesce("equal", "namesake").alias("entry"))
        )
        proofs = self._with_proofs(matched.select("key", "found", "entry.*"), "found")
        recomputed = proofs.withColumn(
            "folded_root", root_from_proof(_hex("found"), col("proof"))
        ).drop("found")
        return recomputed.withColumn("verified", expr("(folded_root = root) IS TRUE"))

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the key and ``leaf`` of each manifest row that is missing from ``df`` or was modified."""
        current_digests = materialize(
            df.select(unhex(self.scheme.leaf()).alias("digest")).distinct(), "found"
        )
        missing_leaves = self.leaves.join(current_digests, "digest", "left_anti")
        return missing_leaves.select(
            col("key").alias(self.scheme.key), _hex("digest").alias("leaf")
        )

    def changes(self, newer: Manifest) -> DataFrame:
        """Count the rows ``removed`` and ``added`` per changed key in ``newer``. An update counts as one of each.

        Neither dataset is read, and partitions with matching subroots are skipped. Duplicate rows are counted
        individually, and null keys are treated like any other key.
        """
        if newer.scheme != self.scheme:
            raise ValueError("manifests of different schemes cannot be compared")
        deltas = self._leaves_apart_from(newer, sign=-1).union(
            newer._leaves_apart_from(self, sign=1)
        )
        net_changes = (
            deltas.groupBy("key", "digest")
            .agg(F.sum("sign").alias("net"))
            .filter("net <> 0")
        )
        aggregations = expr("sum(greatest(-net, 0)) AS removed"), expr(
            "sum(greatest(net, 0)) AS added"
        )
        return net_changes.groupBy(col("key").alias(self.scheme.key)).agg(*aggregations)

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. ``root.json`` is written last and serves as the commit marker."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        metadata = {
            "root": self.root,
            "partitions": self.partitions,
            **asdict(self.scheme),
        }
        write_model(
            self.leaves.sparkSession, f"{path}/root.json", "manifest", **metadata
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, trusted_root: str | None = None
    ) -> Manifest:
        """Load a saved manifest. If ``trusted_root`` is given, raise unless the stored and recomputed roots match it.

        A proof only shows that a row is included. Only this check detects a row deleted together with its leaf,
        and :meth:`missing` and :meth:`changes` rely on the leaves being complete.
        """
        metadata = read_model(spark, f"{path}/root.json", "manifest")
        scheme = MerkleScheme(
            tuple(metadata["fields"]),
            metadata["key"],
            metadata["partition"],
            metadata["fanout"],
        )
        tables = (spark.read.parquet(f"{path}/{name}") for name in _TABLES)
        manifest = cls(scheme, metadata["root"], metadata["partitions"], *tables)
        if (
            trusted_root is not None
            and not trusted_root == manifest.root == manifest._root_of_leaves()
        ):
            raise ValueError(
                f"the manifest at {path} is not that of the root {trusted_root}"
            )
        return manifest

    def _root_of_leaves(self) -> str | None:
        leaves, _, partition_count, max_width = _numbered_leaves(
            self.leaves.select("tree", "key", "digest")
        )
        _, root_node = _build_dataset_tree(
            leaves, partition_count, max_width, self.scheme.fanout, []
        )
        return _collect_root(root_node)

    def _leaves_apart_from(self, other: Manifest, sign: int) -> DataFrame:
        """Return the leaves of partitions whose subroot is not in ``other``, tagged with ``sign``."""
        changed_trees = self.subroots.join(
            other.subroots, "subroot", "left_anti"
        ).select("tree")
        leaves = lookup_join(
            self.leaves, changed_trees, ["tree"], ["node"], "left_semi", self.partitions
        )
        return leaves.select("key", "digest", lit(sign).alias("sign"))

    def _firsts(self, column: str) -> DataFrame:
        first_leaves = keep_first(self.leaves, [column], ["node"])
        return materialize(
            first_leaves.select(
                column, struct("node", "tree", "digest").alias("entry")
            ),
            "first-leaves",
        )

    def _with_proofs(self, leaves: DataFrame, *extra_columns: str) -> DataFrame:
        # Give unmatched rows negative IDs, which match no node, to avoid skew on a null join key.
        placeholder_id = expr("xxhash64(key) | shiftleft(1L, 63)")
        joined = (
            lookup_join(
                leaves,
                self.subroots,
                ["tree"],
                ["node", "key"],
                "left",
                self.partitions,
            )
            .withColumn("node", coalesce("node", placeholder_id))
            .join(self.steps, "node", "left")
            .withColumn("ancestor", coalesce("ancestor", placeholder_id))
            # Force a sort-merge join: adjacent paths compress so well that file size could wrongly trigger a broadcast.
            .join(self.paths.hint("merge"), "ancestor", "left")
        )
        steps_sql = f"concat(segment, coalesce(rest, {_EMPTY_PROOF_SQL}))"
        hex_step_sql = (
            "struct(lower(hex(step.before)) AS before, lower(hex(step.after)) AS after)"
        )
        return joined.select(
            col("key").alias(self.scheme.key),
            _hex("digest").alias("leaf"),
            _hex("subroot").alias("subroot"),
            lit(self.root).cast("string").alias("root"),
            expr(f"transform({steps_sql}, step -> {hex_step_sql}) AS proof"),
            *extra_columns,
        )


def _numbered_leaves(hashed: DataFrame) -> tuple[DataFrame, int, int, int]:
    """Number (partition, key, digest) rows and return the leaves, leaf count, tree count and maximum tree width."""
    hashed = with_source_partition(hashed.toDF("part", "key", "digest"))
    # Use the source partition as the last sort key so that even duplicate rows can be split across tasks.
    numbered, leaf_count = with_sorted_sequence(
        materialize(hashed, "digests"),
        ["part", "key", "digest", SOURCE_PARTITION],
        "number",
        start=0,
    )
    # Wrap the partition value in an array to make the join null-safe.
    numbered = numbered.withColumn("part", array("part"))
    trees = numbered.groupBy("part").agg(
        F.min("number").alias("tree"), F.count("*").alias("width")
    )
    trees, (partition_count, max_width) = materialize_with_metrics(
        trees, "trees", "count(*)", "max(width)"
    )
    leaves = lookup_join(
        numbered, trees, ["part"], ["number"], count=partition_count
    ).selectExpr(
        "key",
        "digest",
        "tree",
        "width",
        "number - tree AS position",
        f"number * {_LEVELS} AS node",
    )
    return materialize(leaves, "leaves"), leaf_count, partition_count, max_width


def build_manifest(
    df: DataFrame,
    scheme: MerkleScheme = MerkleScheme(),
    nodes_per_key: int = NODES_PER_KEY,
) -> Manifest:
    """Build the manifest of ``df``, reading it once and shuffling digests rather than full rows.

    Each group of ``fanout`` nodes is reduced to the SHA-256 of their hex digests until one node per partition
    remains; the last group may be smaller, even a single node. Subroots are sorted bytewise by the partition
    value as a string. Null partitions and null keys sort first. Key ties are broken by leaf digest, and duplicate
    rows each get a leaf, so the root depends only on the rows. Fields are never truncated, and an empty value
    hashes differently from null. Other columns are ignored. ``nodes_per_key`` controls join salting and does
    not affect the result.
    """
    hashed = df.select(
        col(scheme.partition).cast("string"), scheme.key, unhex(scheme.leaf())
    )
    leaves, leaf_count, partition_count, max_width = _numbered_leaves(hashed)
    levels: list[DataFrame] = []
    subroots, root_node = _build_dataset_tree(
        leaves, partition_count, max_width, scheme.fanout, levels
    )
    root_pointer = root_node.selectExpr(
        "node", "bigint(null) AS ancestor", f"{_EMPTY_PROOF_SQL} AS segment"
    )
    pointers = materialize(
        (
            root_pointer.union(_parent_pointers(union_all(levels)))
            if levels
            else root_pointer
        ),
        "steps",
    )
    internal_nodes = pointers.filter(f"node % {_LEVELS} > 0")
    distance = 1
    while distance < len(levels) - 1:
        salt_count = -(-min(scheme.fanout**distance, leaf_count) // nodes_per_key)
        internal_nodes = materialize(
            _jump_pointers(internal_nodes, distance, salt_count), "paths"
        )
        distance = 2 * distance
    return Manifest(
        scheme,
        _collect_root(root_node),
        partition_count,
        leaves=leaves.select("key", "node", "tree", "digest"),
        steps=pointers.filter(f"node % {_LEVELS} = 0"),
        paths=internal_nodes.selectExpr("node AS ancestor", "segment AS rest"),
        subroots=subroots.selectExpr("tree", "digest AS subroot"),
    )
