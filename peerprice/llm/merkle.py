"""Merkle tree manifests for datasets, with cached SHA-256 midstates for rehashing changed leaves.

Each row is a leaf. The leaves of a source form a tree with a `subroot`, and the subroots form a tree
with the `root`. Digests are lowercase hex strings, and a parent is the hash of its concatenated children.

Each tree is partitioned into tiles, which are subtrees a few levels deep. Tile roots are computed
bottom-up and become the input nodes of the next tile level. Paths to the root are then propagated
top-down to every tile. A task therefore holds one tile and one path at a time, regardless of source
size, and only counts and the root are collected to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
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
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    try_element_at,
    when,
)

from peerprice import files
from peerprice.llm.frames import map_batches, stored, materialize_with_cleanup
from peerprice.operators.relational import block_join, single_row_df, union_by_name
from peerprice.operators.sequences import add_running_totals

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
MAX_TILE_NODES = 1024

_TILE_KEYS = ["tree", "tile"]
_LEAF_COLUMNS = ["source", "doc_id", "leaf"]
_PATH_SCHEMA = "array<struct<slot: int, children: array<string>>>"
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"


class ParentNode:
    """An internal node that caches the hash state preceding each child's slot."""

    def __init__(self, children: Sequence[str]) -> None:
        state = hashlib.sha256()
        self.children, self._states = children, []
        for child in children:
            self._states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()
        slots = range(len(children))
        self.siblings = [
            ("".join(children[:slot]), "".join(children[slot + 1 :])) for slot in slots
        ]

    def fold(self, slot: int, replacement: str) -> str:
        """Return the digest with the child at `slot` replaced, without rehashing its left siblings."""
        state = self._states[slot].copy()
        state.update((replacement + self.siblings[slot][1]).encode())
        return state.hexdigest()


Path = list[tuple[ParentNode, int]]


def fold(leaf: str, path: Path) -> str:
    """Compute the root digest by hashing `leaf` up through `path`."""
    for parent, slot in path:
        leaf = parent.fold(slot, leaf)
    return leaf


class _Tile:
    """A subtree over consecutive `nodes`, with enough levels to reduce `width` nodes to one root."""

    def __init__(self, nodes: Sequence[str], width: int, fanout: int) -> None:
        self._count = len(nodes)
        self._fanout = fanout
        self._levels = []
        while fanout ** len(self._levels) < width:
            parents = [
                ParentNode(nodes[start : start + fanout])
                for start in range(0, len(nodes), fanout)
            ]
            self._levels.append(parents)
            nodes = [parent.digest for parent in parents]
        (self.top,) = nodes

    def paths(self) -> Iterator[Path]:
        """Yield each node's path to the tile root as (parent, child slot) pairs."""
        for index in range(self._count):
            path = []
            for parents in self._levels:
                index, slot = divmod(index, self._fanout)
                path.append((parents[index], slot))
            yield path


def _iter_tiles(batch: pa.RecordBatch, fanout: int) -> Iterator[_Tile]:
    for nodes, width in zip(batch["nodes"], batch["width"].to_pylist()):
        yield _Tile(nodes.values.field("digest").to_pylist(), width, fanout)


@dataclass(frozen=True)
class TreeLayout:
    """Tree settings: the `fields` hashed into a leaf, the grouping and sort columns, and the `fanout`."""

    fields: Sequence[str] = DOCUMENT_FIELDS
    source: str = "source"
    doc_id: str = "doc_id"
    fanout: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("a parent needs room for at least two children")

    def leaf(self) -> Column:
        """Return the row digest. Each field is encoded as '<byte length>:<text>', or '-' if null."""
        values = [col(name).cast("string") for name in self.fields]
        length_prefixed = [
            concat(octet_length(v).cast("string"), lit(":"), v) for v in values
        ]
        return sha2(
            concat(*[coalesce(field, lit("-")) for field in length_prefixed]), 256
        )

    def leaves(self, docs: DataFrame) -> DataFrame:
        """Return the `source`, `doc_id` and `leaf` digest of each row."""
        return docs.select(
            col(self.source).cast("string"), self.doc_id, self.leaf()
        ).toDF(*_LEAF_COLUMNS)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf and its inclusion proof, without needing the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def _gathered(nodes: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate to one row per tile, with its `nodes` sorted by position."""
    sorted_nodes = sort_array(collect_list(struct("position", "digest", *extra_cols)))
    return nodes.groupBy(*_TILE_KEYS, "width").agg(sorted_nodes.alias("nodes"))


def _assign_tiles(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add each node's `tile` and the `width` of its tree's first tile, based on `position` and `size`."""
    tile_capacity = fanout
    while tile_capacity * fanout <= MAX_TILE_NODES:
        tile_capacity *= fanout
    width = least("size", lit(tile_capacity))
    return nodes.withColumns(
        {"tile": expr(f"position div {tile_capacity}"), "width": width}
    )


def _build_tile_levels(
    nodes: DataFrame, fanout: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the tile levels over the nodes of each `tree`, lowest first, and each tree's root `digest`."""

    def compute_tile_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            digests = [tile.top for tile in _iter_tiles(batch, fanout)]
            yield [batch["tree"], batch["tile"], batch["tiles"], digests]

    levels = []
    while not (levels and nodes.where(col("size") > 1).isEmpty()):
        levels.append(_gathered(_assign_tiles(nodes, fanout), "size"))
        with_tile_count = levels[-1].withColumn(
            "tiles", expr("(nodes[0].size + width - 1) div width")
        )
        schema = "tree long, position long, size long, digest string"
        nodes = stored(
            map_batches(with_tile_count, compute_tile_roots, schema), "nodes"
        )
    return levels, nodes.select("tree", "digest")


def _descend(
    levels: Sequence[DataFrame], tree_paths: DataFrame, fanout: int
) -> DataFrame:
    """Extend the `path` above the root of each `tree` down to every `position` in the lowest level."""

    def extend_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            rows = zip(
                batch["tree"].to_pylist(), batch["nodes"], batch["path"].to_pylist()
            )
            for tile, (tree, nodes, upper_path) in zip(
                _iter_tiles(batch, fanout), rows
            ):
                paths = [
                    [
                        {"slot": slot, "children": parent.children}
                        for parent, slot in path
                    ]
                    + upper_path
                    for path in tile.paths()
                ]
                yield [[tree] * len(paths), nodes.values.field("position"), paths]

    paths = tree_paths.withColumn("position", lit(0).cast("long"))
    for level in reversed(levels):
        joined = level.join(paths.withColumnRenamed("position", "tile"), _TILE_KEYS)
        paths = map_batches(
            joined, extend_paths, f"tree long, position long, path {_PATH_SCHEMA}"
        )
    return paths


def _entries(leaves: DataFrame, fanout: int) -> DataFrame:
    """Assign each `leaf` its source's `tree` index and its `position` among that tree's `size` leaves."""
    sort_cols = [*_LEAF_COLUMNS, "copy"]
    leaves = stored(leaves.withColumn("copy", monotonically_increasing_id()), "leaves")
    sizes = leaves.groupBy("source").agg(count("*").alias("size"))
    trees = add_running_totals(sizes, ["source"], {"trees": lit(1), "end": col("size")})
    ranked = block_join(
        add_running_totals(leaves, sort_cols, {"rank": lit(1)}), trees, ["source"]
    )
    position = col("rank") - (col("end") - col("size")) - 1
    indexed = ranked.withColumns({"tree": col("trees") - 1, "position": position})
    return _assign_tiles(
        indexed.select(*_LEAF_COLUMNS, "tree", "position", "size"), fanout
    )


def _build_tile_paths(entries: DataFrame, fanout: int) -> DataFrame:
    """For each leaf tile, compute its tree's `subroot` and the `path` from the tile to the manifest root."""
    levels, subroots = _build_tile_levels(
        entries.withColumnRenamed("leaf", "digest"), fanout
    )
    root_tree_cols = {
        "tree": lit(0),
        "position": col("tree"),
        "size": lit(subroots.count()),
    }
    upper_levels, root = _build_tile_levels(
        stored(subroots.withColumns(root_tree_cols), "subroots"), fanout
    )
    tree_paths = _descend(
        upper_levels,
        root.select("tree", array().cast(_PATH_SCHEMA).alias("path")),
        fanout,
    )
    paths = _descend(
        levels[1:], tree_paths.select(col("position").alias("tree"), "path"), fanout
    )
    with_subroots = paths.join(subroots.toDF("tree", "subroot"), "tree")
    return with_subroots.withColumnRenamed("position", "tile")


def _recorded_root() -> Column:
    """Return the root digest from a tile's stored path, independently of the tile's entries."""
    root_children = try_element_at("path", lit(-1))["children"]
    return coalesce(sha2(array_join(root_children, ""), 256), "subroot")


@dataclass(frozen=True)
class Manifest:
    """The `entries` of a dataset, one per row, and the `paths` from their tiles to the root."""

    entries: DataFrame
    paths: DataFrame
    layout: TreeLayout

    def root(self) -> str | None:
        """Return the root digest to publish, or None if empty. Raise ValueError if the paths disagree."""
        min_root, max_root = self.paths.agg(
            F.min(_recorded_root()), F.max(_recorded_root())
        ).first()
        if min_root != max_root:
            raise ValueError("the paths of the manifest end at different roots")
        return min_root

    def proofs(self) -> DataFrame:
        """Return each entry's `doc_id`, `leaf`, `subroot`, `root` and inclusion `proof`.

        A proof lists the `left` and `right` siblings at each level, from the leaf up.
        """
        proof_inputs = self.entries.withColumn("found", lit(None).cast("string"))
        return self._folded(proof_inputs).drop("folded_root")

    def audit(self, docs: DataFrame, root: str | None = None) -> DataFrame:
        """Verify `docs`, returning the `proofs` with each recomputed `folded_root` and a `verified` flag.

        Entries are matched to rows by leaf digest, falling back to the changed row with the same id
        (the one with the smallest digest, if there are several). An unmatched entry has a null
        `folded_root` and fails verification.

        A tampered entry fails along with the rest of its tile, since it invalidates their proofs. Pass
        the published `root` to also detect an entirely forged manifest.
        """
        actual = docs.select(col(self.layout.doc_id), self.layout.leaf()).toDF(
            "doc_id", "leaf"
        )
        actual = stored(actual.dropDuplicates(["leaf"]), "offered")
        changed = actual.join(
            self.entries.select("leaf").distinct(), "leaf", "left_anti"
        )
        changed = stored(
            changed.groupBy("doc_id").agg(F.min("leaf").alias("changed")), "changed"
        )
        intact = actual.select("leaf", lit(True).alias("is_intact"))
        joined = block_join(
            self.entries.join(intact, "leaf", "left"), changed, ["doc_id"], "left"
        )
        matched_leaf = when(col("is_intact"), col("leaf")).otherwise(col("changed"))
        recomputed = self._folded(joined.withColumn("found", matched_leaf))
        expected_root = col("root") if root is None else lit(root)
        return recomputed.withColumn(
            "verified", col("folded_root").eqNullSafe(expected_root)
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` added or changed since the manifest was built, with all columns."""
        leaves = self.entries.select("leaf").distinct()
        hashed_rows = docs.select(
            struct("*").alias("row"), self.layout.leaf().alias("leaf")
        )
        return hashed_rows.join(leaves, "leaf", "left_anti").select("row.*")

    def updated(self, docs: DataFrame, removed: DataFrame | None = None) -> Manifest:
        """Return a new manifest with the ids in `removed` deleted and `docs` upserted by id.

        The result matches a full rebuild, but only the text in `docs` is read. Null ids match each
        other, each duplicate row gets its own leaf, and empty inputs are a no-op.
        """
        new_leaves = stored(self.layout.leaves(docs), "new-leaves")
        stale_ids = new_leaves.select("doc_id")
        if removed is not None:
            stale_ids = stale_ids.union(removed.select(self.layout.doc_id))
        unchanged = block_join(
            self.entries.select(*_LEAF_COLUMNS),
            stale_ids.distinct(),
            ["doc_id"],
            "left_anti",
        )
        return _build_manifest_from_leaves(
            unchanged.unionByName(new_leaves), self.layout
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each `doc_id` whose rows differ, with its `change`: 'added', 'removed' or 'changed' (both).

        Sources with an unchanged subroot are skipped. A new duplicate of a row counts as added.
        """
        deltas = [self._outside(previous).withColumn("step", lit(1))]
        deltas += [previous._outside(self).withColumn("step", lit(-1))]
        net = (
            union_by_name(deltas)
            .groupBy("doc_id", "leaf")
            .agg(F.sum("step").alias("net"))
            .where("net != 0")
        )
        change = (
            when(F.min("net") > 0, "added")
            .when(F.max("net") < 0, "removed")
            .otherwise("changed")
        )
        return net.groupBy("doc_id").agg(change.alias("change"))

    def write(self, folder: str) -> None:
        """Write the manifest as three Parquet tables, swapped in together to replace any existing manifest."""
        settings = asdict(self.layout) | {"fields": [*self.layout.fields]}
        layout = single_row_df(self.entries.sparkSession).withColumns(
            {name: lit(value) for name, value in settings.items()}
        )
        tables = {"entries": self.entries, "paths": self.paths, "layout": layout}

        def write_tables(output_dir: str) -> None:
            for name, df in tables.items():
                df.write.parquet(f"{output_dir}/{name}")

        files.write_and_swap(
            self.entries.sparkSession, folder, write_tables, subfolders=tuple(tables)
        )

    def _outside(self, other: Manifest) -> DataFrame:
        """Return the leaves whose subroot does not appear in `other`."""
        tiles = self.paths.join(
            other.paths.where("tile = 0").select("subroot"), "subroot", "left_anti"
        )
        return self.entries.join(
            tiles.select(*_TILE_KEYS), _TILE_KEYS, "left_semi"
        ).select("doc_id", "leaf")

    def _folded(self, entries: DataFrame) -> DataFrame:
        """Rebuild each tile and its ancestors to produce proofs and recompute each `found` leaf's root."""
        fanout = self.layout.fanout

        def build_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                rows = zip(
                    batch["nodes"],
                    *(batch[name].to_pylist() for name in ("subroot", "root", "path")),
                )
                for tile, (nodes, subroot, root, steps) in zip(
                    _iter_tiles(batch, fanout), rows
                ):
                    upper_path = [
                        (ParentNode(step["children"]), step["slot"]) for step in steps
                    ]
                    paths = [path + upper_path for path in tile.paths()]
                    matched_leaves = nodes.values.field("found").to_pylist()
                    yield [
                        nodes.values.field("doc_id"),
                        nodes.values.field("digest"),
                        [subroot] * len(paths),
                        [root] * len(paths),
                        [
                            [parent.siblings[slot] for parent, slot in path]
                            for path in paths
                        ],
                        [
                            leaf and fold(leaf, path)
                            for leaf, path in zip(matched_leaves, paths)
                        ],
                    ]

        tiles = _gathered(
            entries.withColumnRenamed("leaf", "digest"), "doc_id", "found"
        )
        schema = (
            f"doc_id {dict(entries.dtypes)['doc_id']}, leaf string, subroot string, root string, "
            f"proof {_PROOF_SCHEMA}, folded_root string"
        )
        paths_with_root = self.paths.withColumn("root", _recorded_root())
        return map_batches(
            tiles.join(paths_with_root, _TILE_KEYS), build_proofs, schema
        )


def _build_manifest_from_leaves(leaves: DataFrame, layout: TreeLayout) -> Manifest:
    spark = leaves.sparkSession
    entries = materialize_with_cleanup(
        spark, "entries", lambda: _entries(leaves, layout.fanout)
    )
    paths = materialize_with_cleanup(
        spark, "paths", lambda: _build_tile_paths(entries, layout.fanout)
    )
    return Manifest(entries, paths, layout)


def build_manifest(docs: DataFrame, layout: TreeLayout = TreeLayout()) -> Manifest:
    """Build a manifest of all rows. Full texts are hashed map-side, so only digests are shuffled.

    Leaves are sorted by id within each source. Each group of `fanout` consecutive nodes, including a
    partial last group, is hashed into a parent until one node remains. Subroots are sorted by source
    in byte order.

    Null sources form their own group, and null sources and ids sort first. Ties on id are broken by
    leaf digest, and each duplicate row gets its own leaf. Null and empty fields hash differently.
    Other columns are ignored, and empty input produces a manifest with no entries.
    """
    return _build_manifest_from_leaves(layout.leaves(docs), layout)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Read a manifest from `folder`, including the layout it was built with."""
    entries, paths, layout = (
        spark.read.parquet(f"{folder}/{name}")
        for name in ("entries", "paths", "layout")
    )
    settings = layout.first().asDict()
    return Manifest(
        entries, paths, TreeLayout(**settings | {"fields": tuple(settings["fields"])})
    )
