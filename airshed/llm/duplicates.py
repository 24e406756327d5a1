"""Near-duplicate removal: find candidates with MinHash LSH, prefilter with odd sketches, verify on full shingle sets.

The pairs in a bucket are never materialised. Identical shingle sets are deduplicated first. Each document is then
compared with the most central document in its buckets, which links a near-duplicate cluster of any size in linear time.
Only buckets that still span multiple components are searched exhaustively, in bounded tiles, so no candidate is missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.llm.bloom import filter_probable_matches, flag_probable_matches
from airshed.llm.components import connected_components
from airshed.llm.joins import (
    skew_safe_join,
    pack_columns,
    with_group_aggregates,
    filter_to_duplicate_keys,
)
from airshed.llm.minhash import SKETCH_SCHEMA, MinHash
from airshed.llm.texts import map_text_blocks
from airshed.plans.checkpoints import CheckpointFn, working_tables, written
from airshed.plans.frames import with_columns, project, union_by_name, aggregate_by

# Target shingles per block (a tile is a pair of blocks). A fixed per-document overhead bounds the documents per block.
BLOCK_SHINGLES = 250_000
SHINGLES_PER_DOCUMENT = 200

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (the smallest id in its cluster) and `kept` flag.

    Text is tokenized on ASCII whitespace, with A to Z lower-cased. A text shorter than a shingle counts as one shingle.
    Null texts and texts with no words have no shingles and never match. The output has one row per id: null ids are
    dropped, and the text with the smallest `text_hash` represents all `n_rows` rows that share an id. Long texts are
    sketched and compared without truncation.
    """
    texts = project(
        docs, "text", doc_id="CAST(doc_id AS bigint)", text_hash="xxhash64(text)"
    )
    texts = texts.where("doc_id IS NOT NULL")
    with working_tables(docs.sparkSession) as store:
        sketched = texts.select(
            *_DOCUMENT_KEY_COLUMNS,
            map_text_blocks(minhash.sketches, SKETCH_SCHEMA).alias("sketch"),
        )
        sketches = store(sketched.select(*_DOCUMENT_KEY_COLUMNS, "sketch.*"))
        per_id = aggregate_by(
            sketches,
            ["doc_id"],
            n_rows="count(1)",
            text="min(struct(text_hash, n_shingles, fingerprint))",
        )
        documents = store(per_id.select("doc_id", "n_rows", "text.*"))
        canonical_keys = aggregate_by(
            documents.where("n_shingles > 0"),
            ["fingerprint"],
            first="min(struct(doc_id, text_hash))",
        )
        unique_sketches = store(
            sketches.join(
                canonical_keys.select("first.*"), _DOCUMENT_KEY_COLUMNS, "semi"
            ).dropDuplicates(_DOCUMENT_KEY_COLUMNS)
        )
        labels = _label_components(
            texts, unique_sketches, minhash, block_shingles, store
        )

        labelled = unique_sketches.join(labels, "doc_id", "left")
        clusters = store(
            project(labelled, "fingerprint", label="coalesce(label, doc_id)")
        )
        members = skew_safe_join(documents, clusters, "fingerprint", "doc_id", "left")
        members = with_columns(
            members,
            component_id="coalesce(label, doc_id)",
            kept="coalesce(label = doc_id, true)",
        )
        return written(
            members.select(
                "doc_id", "n_shingles", "component_id", "kept", "text_hash", "n_rows"
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, preserving all columns. Rows with null ids are all kept.

    If several texts share an id, only its representative text can be dropped as a near duplicate; the others are kept
    once each. Only rows that are candidates for removal are shuffled.
    """
    clusters = cluster_near_duplicates(docs, minhash)
    rows = with_columns(
        pack_columns(docs),
        doc_id="CAST(row.doc_id AS bigint)",
        text_hash="xxhash64(row.text)",
    )
    rows = flag_probable_matches(
        rows, clusters.where("NOT kept OR n_rows > 1"), "doc_id"
    )
    deduplicated = (
        rows.where("is_likely")
        .join(clusters.where("NOT kept"), _DOCUMENT_KEY_COLUMNS, "anti")
        .dropDuplicates(_DOCUMENT_KEY_COLUMNS)
    )
    return union_by_name(rows.where("NOT is_likely"), deduplicated).select("row.*")


def _label_components(
    texts: DataFrame,
    unique_sketches: DataFrame,
    minhash: MinHash,
    block_shingles: int,
    store: CheckpointFn,
) -> DataFrame:
    """Return the connected component `label` of every distinct shingle set that has a near duplicate."""
    candidates = store(_find_bucket_collisions(unique_sketches, store))
    candidate_sketches = _semi_join_documents(unique_sketches, candidates).select(
        *_DOCUMENT_KEY_COLUMNS, "parity"
    )
    shingles = map_text_blocks(minhash.shingle_sets, "array<bigint>").alias("shingles")
    candidate_texts = (
        filter_probable_matches(texts, candidates, "doc_id")
        .join(candidate_sketches, _DOCUMENT_KEY_COLUMNS)
        .dropDuplicates(_DOCUMENT_KEY_COLUMNS)
    )
    shingle_sets = store(
        with_columns(
            candidate_texts.select("doc_id", "parity", shingles),
            n_shingles="size(shingles)",
        )
    )
    sizes = shingle_sets.select("doc_id", "n_shingles")

    def find_edges(
        members: DataFrame,
        member_sets: DataFrame,
        block_size: int,
        among_visitors: bool,
    ) -> DataFrame:
        tiles = _assign_block_pairs(store(members), block_size, among_visitors).join(
            member_sets.drop("n_shingles"), "doc_id"
        )
        tiled = project(
            tiles, "host", "label", "parity", "shingles", tile="explode(tiles)"
        ).groupBy("host", "tile")
        return store(
            tiled.applyInArrow(
                lambda tile: minhash.links_within(tile), "a bigint, b bigint"
            )
        )

    # Only the host is replicated per block here, so small blocks are cheap and parallelise large groups better.
    centre_groups = _around_centres(candidates).join(sizes, "doc_id")
    centre_edges = find_edges(
        centre_groups, shingle_sets, block_shingles // 8, among_visitors=False
    )
    labels = connected_components(centre_edges, store)
    labelled = store(
        with_columns(
            candidates.join(labels, "doc_id", "left"), label="coalesce(label, doc_id)"
        )
    )
    unresolved = store(
        project(
            _assign_bucket_hosts(labelled), "doc_id", "label", host="host.label"
        ).distinct()
    )
    if unresolved.isEmpty():
        return labels

    unresolved_sets = store(_semi_join_documents(shingle_sets, unresolved))
    eligible = _filter_by_similarity_bound(
        unresolved.join(sizes, "doc_id"), unresolved_sets, minhash, store
    )
    remaining_edges = find_edges(
        eligible, unresolved_sets, block_shingles, among_visitors=True
    )
    return connected_components(union_by_name(centre_edges, remaining_edges), store)


def _semi_join_documents(rows: DataFrame, documents: DataFrame) -> DataFrame:
    return filter_probable_matches(rows, documents, "doc_id").join(
        documents, "doc_id", "semi"
    )


def _find_bucket_collisions(
    unique_sketches: DataFrame, store: CheckpointFn
) -> DataFrame:
    """Return documents that share an LSH bucket, with their shared `buckets` and total bucket size as `centrality`."""
    entries = project(unique_sketches, "doc_id", bucket="explode(buckets)")
    collisions = filter_to_duplicate_keys(entries, "bucket", "doc_id", store)
    return aggregate_by(
        collisions,
        ["doc_id"],
        buckets="collect_list(bucket)",
        centrality="sum(members)",
    )


def _assign_bucket_hosts(labelled: DataFrame) -> DataFrame:
    """Return entries of buckets with multiple labels. `host` holds the label of the bucket's most central document."""
    entries = project(
        labelled, "doc_id", "label", "centrality", bucket="explode(buckets)"
    )
    aggregates = {
        "is_mixed": "min(label) < max(label)",
        "host": "max(struct(centrality, label))",
    }
    return with_group_aggregates(
        entries, ["bucket"], "doc_id", "is_mixed", **aggregates
    )


def _around_centres(candidates: DataFrame) -> DataFrame:
    """Assign each document to the most central `host` across its buckets, and add each such host to its own group."""
    assignments = aggregate_by(
        _assign_bucket_hosts(with_columns(candidates, label="doc_id")),
        ["doc_id"],
        host="max(host).label",
    )
    members = project(
        assignments.where("doc_id != host"),
        "host",
        doc_id="explode(array(doc_id, host))",
    )
    return with_columns(members.distinct(), label="doc_id")


def _filter_by_similarity_bound(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash, store: CheckpointFn
) -> DataFrame:
    """Prune documents whose upper bound on Jaccard similarity is below the threshold.

    An intersection can only contain shingles that occur in more than one document, and the other set is at least as
    large as the smallest in the host's group. This avoids comparing documents that only share a common passage, or
    that are each too heavily edited from the same original.
    """
    doc_shingles = project(shingle_sets, "doc_id", shingle="explode(shingles)")
    doc_frequencies = aggregate_by(
        doc_shingles, ["shingle"], owners="count(1)", doc_id="min(doc_id)"
    )
    unshared_counts = aggregate_by(
        doc_frequencies.where("owners = 1"), ["doc_id"], unshared="count(1)"
    )
    bounds = with_columns(
        members.join(unshared_counts, "doc_id", "left"),
        shared="n_shingles - coalesce(unshared, 0)",
    )

    def can_reach_threshold(other_size: str) -> str:
        return (
            f"100 * shared >= {minhash.percent} * (n_shingles + {other_size} - shared)"
        )

    eligible = store(bounds.where(can_reach_threshold("shared")))
    return with_group_aggregates(
        eligible, ["host"], "doc_id", smallest="min(n_shingles)"
    ).where(can_reach_threshold("smallest"))


def _assign_block_pairs(
    members: DataFrame, block_shingles: int, among_visitors: bool
) -> DataFrame:
    """Hash-partition each host's group into blocks, and list the block pairs (`tiles`) each document belongs to.

    Documents outside the host's component (visitors) go in the first blocks, and those inside it (residents) in the
    rest. Each visitor block is paired with every resident block and, if `among_visitors`, every other visitor block.
    """

    def block_count_expr(condition: str) -> str:
        # A document is never split across blocks, so cap its weight at one block.
        weight = f"least(n_shingles + {SHINGLES_PER_DOCUMENT}, {block_shingles - 1})"
        return (
            f"CAST(sum(IF({condition}, {weight}, 0)) DIV {block_shingles} + 1 AS int)"
        )

    block_counts = {
        "visiting": block_count_expr("label != host"),
        "resident": block_count_expr("label = host"),
    }
    block_id = "IF(label = host, visiting + pmod(xxhash64(doc_id), resident), pmod(xxhash64(doc_id), visiting))"
    assigned = with_columns(
        with_group_aggregates(members, ["host"], "doc_id", **block_counts),
        block=f"CAST({block_id} AS int)",
    )
    first_block = "0" if among_visitors else "visiting"
    paired_blocks = f"IF(label = host, sequence(0, visiting - 1), sequence({first_block}, visiting + resident - 1))"
    pairs = f"transform(array_remove({paired_blocks}, block), other -> struct(least(block, other), greatest(block, other)))"
    return assigned.select("host", "doc_id", "label", expr(pairs).alias("tiles"))
