"""Merkle manifests for a corpus: one root hash over all documents, plus an inclusion proof for each.

Each source has a tree over its documents, and a top-level tree combines their subroots. Each level across all trees is
one table of nodes (`tree`, `index`, the tree's `width` at that level, `digest`). A self-join on computed sibling
indices builds the next level, so the rows per join key are bounded by the fan-out regardless of source size.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, octet_length, sha2

from airshed.llm.joins import with_group_aggregates
from airshed.llm.ordering import with_row_index
from airshed.plans.checkpoints import SINGLE_TASK_MAX_ROWS, working_tables, written
from airshed.plans.frames import with_columns, project, union_by_name, aggregate_by

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16

# One entry per level on the path to the root: the concatenated sibling digests before and after the node.
_PROOF_SCHEMA = "array<struct<before: string, after: string>>"


def leaf_digest(overrides: Mapping[str, Column] | None = None) -> Column:
    """Return the SHA-256 of a row's `LEAF_FIELDS`, each encoded as `<byte length>:<value>`, or `-` if null."""

    def encode_field(name: str) -> Column:
        value = (overrides or {}).get(name, col(name)).cast("string")
        return coalesce(
            concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
        )

    return sha2(concat(*map(encode_field, LEAF_FIELDS)), 256)


def build_manifest(docs: DataFrame, fan_out: int = FAN_OUT) -> DataFrame:
    """Return each row's `doc_id`, `source`, `leaf` digest, source `subroot`, corpus `root` and inclusion `proof`.

    Leaves are sorted by id within a source, and subroots by source. Each group of `fan_out` nodes, including a partial
    last group, is hashed into a parent until one node remains. Null ids and the null source sort first. Rows that
    share an id are ordered by leaf, and each duplicate row gets its own leaf. Null and empty texts hash differently.
    Texts are hashed in full and never shuffled. Empty input returns no rows, and other columns are ignored.
    """
    return _build_proofs(
        docs.select("doc_id", "source", leaf_digest().alias("leaf")), fan_out
    )


def verify_leaves(manifest: DataFrame, leaf_col: str) -> DataFrame:
    """Add `folded_root`, recomputed from `leaf_col` and the proof, and `verified`, true if it equals `root`."""
    root_sql = f"aggregate(proof, {leaf_col}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"
    return with_columns(
        with_columns(manifest, folded_root=root_sql), verified="folded_root <=> root"
    )


def audit_documents(
    docs: DataFrame, overrides: Mapping[str, Column], fan_out: int = FAN_OUT
) -> DataFrame:
    """Build a manifest as in `build_manifest`, then run `verify_leaves` on each row with `overrides` applied."""
    leaves = docs.select(
        "doc_id",
        "source",
        leaf_digest().alias("leaf"),
        leaf_digest(overrides).alias("received"),
    )
    return verify_leaves(_build_proofs(leaves, fan_out), "received").drop("received")


def audit_copy(copy_df: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Reconcile a copy of a corpus with its manifest, using only manifest rows that verify against a trusted `root`.

    For each `doc_id` in either table, count the rows in both (`n_intact`), only in the manifest (`n_missing`) and only
    in the copy (`n_unlisted`). `status` is intact, missing, unlisted, or altered if there are both missing and unlisted
    rows. A row deleted from both tables can only be detected by recomputing the root with `build_manifest`.

    Duplicate rows are counted individually, and null ids are grouped into one result. Texts are hashed in full and
    never shuffled. Two empty tables return no rows, and other columns are ignored.
    """
    checked = verify_leaves(
        manifest.select("doc_id", "leaf", "proof", lit(root).alias("root")), "leaf"
    )
    expected = project(checked.where("verified"), "doc_id", "leaf", listed="true")
    actual = with_columns(
        copy_df.select("doc_id", leaf_digest().alias("leaf")), held="true"
    )
    leaves = aggregate_by(
        union_by_name(expected, actual),
        ["doc_id", "leaf"],
        listed="count(listed)",
        held="count(held)",
    )
    doc_counts = aggregate_by(
        leaves,
        ["doc_id"],
        n_intact="sum(least(listed, held))",
        n_missing="sum(greatest(listed - held, 0))",
        n_unlisted="sum(greatest(held - listed, 0))",
    )
    status = "IF(n_missing > 0, IF(n_unlisted > 0, 'altered', 'missing'), IF(n_unlisted > 0, 'unlisted', 'intact'))"
    return with_columns(doc_counts, status=status)


def proof_digest() -> Column:
    """Return the SHA-256 of all sibling digests in a `proof`, concatenated level by level from left to right."""
    return expr(
        "sha2(array_join(transform(proof, step -> concat(step.before, step.after)), ''), 256)"
    )


def _build_proofs(leaves: DataFrame, fan_out: int) -> DataFrame:
    if fan_out < 2:
        raise ValueError("A node needs at least two children")
    with working_tables(leaves.sparkSession) as checkpoint:
        # Wrap the source in a struct to make the join key null-safe.
        indexed = with_columns(
            with_row_index(
                checkpoint(leaves), ["source", "doc_id", "leaf"], checkpoint
            ),
            origin="struct(source)",
        )
        with_tree = with_group_aggregates(
            indexed, ["origin"], "position", tree="min(position)", width="count(1)"
        )
        nodes = project(
            with_tree,
            *leaves.columns,
            "tree",
            "width",
            index="position - tree",
            digest="leaf",
        )
        *source_levels, subroots = _build_levels(nodes, fan_out)

        sources = with_row_index(
            project(subroots, "digest", subtree="tree"), ["subtree"], checkpoint
        )
        nodes = project(
            sources,
            "subtree",
            "digest",
            tree="0L",
            width=f"{subroots.count()}L",
            index="position",
        )
        *top_levels, root = _build_levels(nodes, fan_out)

    top_proofs = _propagate_proofs(
        with_columns(root, root="digest", proof=f"CAST(array() AS {_PROOF_SCHEMA})"),
        top_levels,
        fan_out,
        "root",
    )
    subroot_proofs = project(
        top_proofs, "root", "proof", tree="subtree", subroot="digest"
    ).hint("merge")
    leaf_proofs = _propagate_proofs(
        subroots.join(subroot_proofs, "tree"), source_levels, fan_out, "subroot", "root"
    )
    return leaf_proofs.select(*leaves.columns, "subroot", "root", "proof")


def _build_levels(nodes: DataFrame, fan_out: int) -> list[DataFrame]:
    """Build and materialise each level from `nodes` upwards, until every tree has a single node."""

    def materialise(level: DataFrame) -> DataFrame:
        level = written(level)
        return level.coalesce(1) if level.count() <= SINGLE_TASK_MAX_ROWS else level

    levels = [materialise(nodes)]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    while fan_out ** (len(levels) - 1) < max_width:
        levels.append(materialise(_build_parent_level(levels[-1], fan_out)))
    return levels


def _build_parent_level(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Build the parent nodes, each with its `children`. A single-node tree passes its digest through unchanged.

    Only the first node in each sibling group emits a parent, so only that node is joined to its siblings.
    """
    siblings = (
        "array(index, index ^ 1)"
        if fan_out == 2
        else f"sequence(index, least(index + {fan_out}, width) - 1)"
    )
    keys = project(
        nodes.where(f"index % {fan_out} = 0"),
        "tree",
        "index",
        "width",
        sibling=f"explode({siblings})",
    )
    joined = keys.join(
        project(nodes, "tree", "digest", sibling="index").hint("merge"),
        ["tree", "sibling"],
    )
    children = "sort_array(collect_list(struct(sibling, digest))).digest"
    return project(
        aggregate_by(joined, ["tree", "index", "width"], children=children),
        "tree",
        "children",
        index=f"index DIV {fan_out}",
        width=f"(width + {fan_out - 1}) DIV {fan_out}",
        digest="IF(width = 1, children[0], sha2(array_join(children, ''), 256))",
    )


def _propagate_proofs(
    proofs: DataFrame, lower_levels: list[DataFrame], fan_out: int, *inherited: str
) -> DataFrame:
    """Propagate proofs down through `lower_levels`, prepending each node's siblings to its parent's proof.

    Proofs are shuffled only to join a level to its children, so leaf proofs are never shuffled. They compress so well
    that Spark would underestimate their size, so the merge hint prevents a broadcast join.
    """
    slot = f"int(index % {fan_out})"
    before = f"slice(run, 1, {slot})"
    after = f"slice(run, {slot} + 2, {fan_out})"
    step = f"named_struct('before', array_join({before}, ''), 'after', array_join({after}, ''))"
    for nodes in reversed(lower_levels):
        parents = project(
            proofs, "tree", "proof", *inherited, parent="index", run="children"
        ).hint("merge")
        joined = with_columns(nodes, parent=f"index DIV {fan_out}").join(
            parents, ["tree", "parent"]
        )
        proofs = with_columns(
            joined, proof=f"IF(width = 1, proof, concat(array({step}), proof))"
        ).drop("parent", "run")
    return proofs
