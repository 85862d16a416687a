"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

The join is a dual-tree traversal of signature trees (``kernels.signature_tree``). A single tree over the whole
corpus would not fit in a task, and could not prune because its upper-level bitmaps would be saturated. Spark
therefore first assigns the sets to blocks, such that any two similar sets share a block:

1. Deduplicate identical sets by linking them to the lowest doc_id, which becomes their representative.
2. Prune sets with too many shingles that occur in no other set, as they can't meet the similarity threshold.
   This removes most sets.
3. Apply prefix filtering: order the remaining shingles by ascending frequency. Two similar sets must share one of
   their rarest few. For each of these, a set is assigned to the block keyed by the lowest doc_id containing it.

Each block is partitioned by set size into tiles of bounded volume, and each tile is self-joined in one task.
Adjacent tiles overlap, so a large group of near duplicates is connected at linear cost. The traversal then
continues in Spark across the tiles' roots: two tiles are joined only if their size ranges and overlap bounds
allow a link and they aren't already known to form one cluster. Links that wouldn't change the clustering are
skipped, except by ``count_links``, which enumerates them all.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from polltide.core.components import connected_components
from polltide.core.joins import broadcast_if_small, join_lookup
from polltide.core.partitioning import repartition_by_keys
from polltide.core.scratch import materialise
from polltide.llm.batches import (
    Columns,
    make_batch_udf,
    select_document_fields,
    sanitise_text,
)
from polltide.llm.buckets import bucketed_entries
from polltide.llm.kernels.ragged import (
    sizes_to_offsets,
    run_start_mask,
    pack_lists,
    concat_ranges,
    unpack_lists,
)
from polltide.llm.kernels.signature_tree import (
    find_cross_cluster_links,
    merge_similar_sets,
)
from polltide.llm.kernels.words import rolling_hashes, split_on_whitespace
from polltide.llm.shuffles import materialise_with_shuffle_cleanup

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Tile capacity, in shingles. Each set adds an overhead of _SET_VOLUME, which also bounds the sets per tile.
TILE_VOLUME = 2**19
_SET_VOLUME = 256

# Oversampling factor: probe 50% of a set's shingles to prove that 20% are unique to it. Only affects performance.
_PROBE_MARGIN = 2.5

_SET_HASH_COLUMNS = ["set_key", "set_check"]


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    tile_volume: int = TILE_VOLUME,
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the lowest doc_id in the connected component) for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct sequences
    of ``width`` consecutive words; a shorter text forms a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``percent`` percent.

    A text that is null or has no words has an empty set and no links. A row with a null id also has no links, and
    its component_id is null. Rows with the same id are treated as one document, linked through any of their
    texts. Empty input gives an empty result.
    """
    profiles = _build_profile_table(docs, width, percent)
    representatives = _deduplicate_sets(profiles)
    exact_links = join_lookup(
        _filter_linkable(profiles), representatives, _SET_HASH_COLUMNS
    ).select("high", "low")

    sets = _find_candidate_sets(docs, representatives, width, percent)
    sets = materialise_with_shuffle_cleanup(
        sets.select("doc_id", "shingles").distinct()
    )
    members = materialise(
        _assign_tiles(
            _assign_blocks(sets, percent).withColumn("stray", lit(False)), tile_volume
        )
    )
    within_tile_links = _link_similar_sets(
        _overlapping_tiles(members, tile_volume), sets, percent
    )
    components = connected_components(exact_links.unionByName(within_tile_links))

    split_block_members = members.filter("n_tiles > 1").select(
        "block", "doc_id", "size", "reach"
    )
    if not split_block_members.isEmpty():
        unresolved_members = materialise(
            _assign_tiles(
                _flag_minority_members(split_block_members, components), tile_volume
            )
        )
        cross_tile_links = materialise(
            _link_similar_sets(
                _candidate_tile_pairs(unresolved_members, percent), sets, percent
            )
        )
        if not cross_tile_links.isEmpty():
            components = connected_components(components.unionByName(cross_tile_links))
    return _with_component_labels(profiles, components).select(
        "doc_id", "n_shingles", col("label").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the rows with the lowest doc_id in each cluster from ``cluster_near_duplicates``, preserving all columns."""
    duplicate_ids = (
        cluster_near_duplicates(docs, width, percent)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    duplicate_ids = broadcast_if_small(materialise(duplicate_ids))
    return docs.join(duplicate_ids, docs.doc_id == duplicate_ids.doc_id, "left_anti")


def count_links(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    tile_volume: int = TILE_VOLUME,
) -> DataFrame:
    """Return doc_id, n_shingles and n_links (the number of other rows directly linked to it) for each row.

    Sets and links are defined as in ``cluster_near_duplicates``. The counts distinguish dense clusters from long
    chains. Identical sets are compared once, and tasks return counts rather than pairs. Every link between distinct
    sets is still verified, so the cost is quadratic in the size of a near-duplicate group, spread over tile pairs.

    A row with no words or a null id has no links. Rows are counted individually, so duplicate rows link to each
    other. Empty input gives an empty result.
    """
    profiles = _build_profile_table(docs, width, percent)
    representatives = _deduplicate_sets(profiles)
    row_counts = representatives.select(*_SET_HASH_COLUMNS, "n_rows")
    distinct_sets = (
        _find_candidate_sets(docs, representatives, width, percent)
        .select(*_SET_HASH_COLUMNS, "shingles")
        .distinct()
    )
    # Rows with the same id may have different sets, so give each set a surrogate key.
    sets = materialise(
        distinct_sets.join(row_counts, _SET_HASH_COLUMNS).withColumn(
            "doc_id", monotonically_increasing_id()
        )
    )
    neighbour_counts = _count_linked_rows(sets, percent, tile_volume).join(
        sets.select("doc_id", *_SET_HASH_COLUMNS), "doc_id"
    )
    n_links = col("n_rows") - 1 + coalesce("n_partners", lit(0))
    link_counts = row_counts.join(neighbour_counts, _SET_HASH_COLUMNS, "left").select(
        *_SET_HASH_COLUMNS, n_links.alias("n_links")
    )
    n_links_or_zero = coalesce(when(col("doc_id").isNotNull(), col("n_links")), lit(0))
    return join_lookup(profiles, link_counts, _SET_HASH_COLUMNS, "left").select(
        "doc_id", "n_shingles", n_links_or_zero.alias("n_links")
    )


def _build_profile_table(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return doc_id, n_shingles and the two halves of the shingle set's hash for each row."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be above 0 and at most 100 percent"
        )
    profile_udf = make_batch_udf(
        partial(_compute_profiles, width=width),
        "n_shingles long, set_key long, set_check long",
    )
    return materialise(select_document_fields(docs, profile_udf(sanitise_text())))


def _filter_linkable(profiles: DataFrame) -> DataFrame:
    return profiles.filter("doc_id IS NOT NULL AND n_shingles > 0").withColumn(
        "high", col("doc_id").cast("long")
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct set, with its size, lowest doc_id (``low``) and row count (``n_rows``)."""
    grouped_by_set = _filter_linkable(profiles).groupBy(
        *_SET_HASH_COLUMNS, "n_shingles"
    )
    return grouped_by_set.agg(F.min("high").alias("low"), count("*").alias("n_rows"))


def _find_candidate_sets(
    docs: DataFrame, representatives: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return each representative's doc_id, set hash and ``shingles``, pruning sets that can't meet the threshold.

    All documents sample the same range of hash values, so a sampled shingle seen in only one set is unique to it.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), sanitise_text().alias("text")
    )
    share = min(1.0, _PROBE_MARGIN * (100 - percent) / 100)
    probes = bucketed_entries(
        texts,
        partial(_sample_probe_shingles, width=width, share=share),
        "shingle long, set_key long",
    )
    set_key_ranges = probes.groupBy("bucket", "shingle").agg(
        F.min("set_key").alias("set_key"), F.max("set_key").alias("last")
    )
    unique_counts = (
        set_key_ranges.filter("set_key = last")
        .groupBy("set_key")
        .agg(count("*").alias("n_own"))
    )
    max_overlap = col("n_shingles") - coalesce("n_own", lit(0))
    set_stats = representatives.join(
        materialise_with_shuffle_cleanup(unique_counts), "set_key", "left"
    )
    candidates = set_stats.filter(100 * max_overlap >= percent * col("n_shingles"))
    candidates = broadcast_if_small(
        materialise(candidates.select(col("low").alias("doc_id")))
    )
    shingles_udf = make_batch_udf(
        partial(_compute_profiles, width=width),
        "set_key long, set_check long, shingles array<long>",
    )
    return select_document_fields(
        texts.join(candidates, "doc_id", "left_semi"), shingles_udf("text")
    )


def _assign_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Assign sets to blocks by prefix filtering, returning block, doc_id, ``size`` and ``reach``.

    ``reach`` is an upper bound on the set's overlap with any set whose first shared shingle maps to that block.

    Shingles are ordered by frequency, then by block key (the lowest doc_id containing the shingle). Two similar
    sets each have enough shingles from their first shared one onwards to meet the threshold, so both are assigned
    to that shingle's block.
    """
    size = F.size("shingles").cast("long").alias("size")
    tokens = sets.select("doc_id", size, "shingles").select(
        "doc_id", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = tokens.groupBy("shingle").agg(
        count("*").alias("frequency"), F.min("doc_id").alias("block")
    )
    by_frequency_desc = Window.partitionBy("doc_id", "size").orderBy(
        desc("frequency"), desc("block")
    )
    return (
        join_lookup(tokens, shingle_stats.filter("frequency > 1"), ["shingle"])
        .groupBy("doc_id", "size", "frequency", "block")
        .count()
        .withColumn("reach", F.sum("count").over(by_frequency_desc))
        .filter(100 * col("reach") >= percent * col("size"))
        .groupBy("doc_id", "size", "block")
        .agg(F.max("reach").alias("reach"))
    )


def _assign_tiles(members: DataFrame, tile_volume: int) -> DataFrame:
    """Partition each block into tiles by set size, ``stray`` rows last, adding ``position``, ``tile`` and ``n_tiles``.

    The running total is computed over one row per size, and members of the same size are hash-distributed over
    their position range, so no task processes a whole block. Single-member blocks are dropped.
    """
    group_keys = ["block", "stray", "size"]
    block_window = Window.partitionBy("block")
    volume = col("count") * (col("size") + _SET_VOLUME)
    size_groups = (
        members.groupBy(*group_keys)
        .count()
        .select(
            *group_keys,
            volume.alias("volume"),
            (F.sum(volume).over(block_window.orderBy("stray", "size")) - volume).alias(
                "before"
            ),
            ceil(F.sum(volume).over(block_window) / tile_volume).alias("n_tiles"),
            F.sum("count").over(block_window).alias("n_members"),
        )
    )
    position = col("before") + pmod(xxhash64("doc_id"), "volume")
    return (
        join_lookup(members, size_groups.filter("n_members > 1"), group_keys)
        .withColumns({"position": position, "tile": floor(position / tile_volume)})
        .drop("volume", "before", "n_members")
    )


def _overlapping_tiles(members: DataFrame, tile_volume: int) -> DataFrame:
    """Build one ``cell`` per tile, holding its members and those in the first eighth of the next tile."""
    first_tile = greatest(floor(col("position") / tile_volume - 1 / 8), lit(0))
    tiles = members.select(
        "block", "doc_id", explode(sequence(first_tile, "tile")).alias("tile")
    )
    return tiles.select(
        struct("block", "tile").alias("cell"), "doc_id", col("doc_id").alias("label")
    )


def _flag_minority_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-cluster blocks, flagging those outside their block's largest cluster as ``stray``."""
    members = _with_component_labels(members, components)
    block_stats = (
        members.groupBy("block", "label")
        .count()
        .groupBy("block")
        .agg(
            F.max(struct("count", "label")).label.alias("largest"),
            count("*").alias("n_classes"),
        )
    )
    unresolved_members = join_lookup(
        members, block_stats.filter("n_classes > 1"), ["block"]
    )
    return unresolved_members.withColumn("stray", col("label") != col("largest")).drop(
        "largest", "n_classes"
    )


def _candidate_tile_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Build one ``cell`` per tile pair that could produce a new link.

    A pair qualifies if one tile has ``stray`` members and the upper bound on similarity meets the threshold.
    """
    tile_stats = members.groupBy("block", "tile").agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("reach"),
        bool_or("stray").alias("has_strays"),
    )
    max_overlap = least("a.reach", "b.reach")
    union_size = (
        greatest("a.smallest", max_overlap)
        + greatest("b.smallest", max_overlap)
        - max_overlap
    )
    pairs = (
        tile_stats.filter("has_strays")
        .alias("a")
        .join(tile_stats.alias("b"), "block")
        .filter(
            (col("b.tile") <= col("a.tile"))
            & (100 * max_overlap >= percent * union_size)
        )
        .select("block", array_distinct(array("a.tile", "b.tile")).alias("tiles"))
    )
    cells = pairs.select(
        struct("block", "tiles").alias("cell"), "block", explode("tiles").alias("tile")
    )
    return members.join(cells, ["block", "tile"]).select("cell", "doc_id", "label")


def _link_similar_sets(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Run the similarity join within each cell and link every label to the lowest label in its merged cluster."""

    def find_cell_links(cell: pa.Table) -> pa.Table:
        labels = cell["label"].to_numpy()
        merged = merge_similar_sets(*unpack_lists(cell["shingles"]), labels, percent)
        return pa.table(
            {"high": labels[merged != labels], "low": merged[merged != labels]}
        )

    return (
        repartition_by_keys(cells.join(sets, "doc_id"), "cell")
        .groupBy("cell")
        .applyInArrow(find_cell_links, "high long, low long")
    )


def _count_linked_rows(sets: DataFrame, percent: int, tile_volume: int) -> DataFrame:
    """For each set with a link, return the total row count of the other sets it links to as ``n_partners``."""
    members = materialise(
        _assign_tiles(
            _assign_blocks(sets, percent).withColumn("stray", lit(True)), tile_volume
        )
    )
    # A pair that shares several blocks is counted in the one with the lowest key, where only set sizes bound the overlap.
    cells = _candidate_tile_pairs(
        members.withColumns({"reach": col("size"), "label": col("tile")}), percent
    )
    blocks_by_set = members.groupBy("doc_id").agg(collect_list("block").alias("blocks"))
    earlier_blocks = F.filter("blocks", lambda block: block < col("cell.block")).alias(
        "earlier"
    )
    cells = cells.join(sets.join(blocks_by_set, "doc_id"), "doc_id")
    cells = cells.select(
        "cell", "doc_id", "label", "shingles", "n_rows", earlier_blocks
    )

    def count_cell_links(cell: pa.Table) -> pa.Table:
        tiles = cell["label"].to_numpy()
        n_rows = cell["n_rows"].to_numpy()
        labels = tiles if tiles.min() < tiles.max() else np.arange(len(cell))
        earlier_block_sets = [
            set(block_ids) for block_ids in cell["earlier"].to_pylist()
        ]
        link_counts = np.zeros(len(cell), np.int64)
        for left, right in find_cross_cluster_links(
            *unpack_lists(cell["shingles"]), labels, percent
        ):
            if earlier_block_sets[left].isdisjoint(earlier_block_sets[right]):
                link_counts[left] += n_rows[right]
                link_counts[right] += n_rows[left]
        return pa.table({"doc_id": cell["doc_id"], "n": link_counts}).filter(
            link_counts > 0
        )

    partial_counts = (
        repartition_by_keys(cells, "cell")
        .groupBy("cell")
        .applyInArrow(count_cell_links, "doc_id long, n long")
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("n").alias("n_partners"))


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    labels = components.select(col("high").alias("doc_id"), col("low").alias("label"))
    return df.join(labels, "doc_id", "left").withColumn(
        "label", coalesce("label", "doc_id")
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a flat array and per-text offsets."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, width)
    n_windows = words.counts - widths + 1
    starts = concat_ranges(words.offsets[:-1], n_windows)
    hashes = rolling_hashes(
        words.hashes()[0][words.codes], starts, np.repeat(widths, n_windows)
    )
    offsets = sizes_to_offsets(n_windows)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][n_windows > 0]] = True
    return hashes[distinct_mask], sizes_to_offsets(distinct_mask)[offsets]


def _hash_sets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each set's 128-bit hash as two 64-bit halves."""
    digests = b"".join(
        xxhash.xxh3_128_digest(shingle_set.tobytes())
        for shingle_set in np.split(shingles, offsets[1:-1])
    )
    return np.frombuffer(digests, "<i8").reshape(-1, 2).T


def _compute_profiles(texts: pa.Array, width: int) -> Columns:
    shingles, offsets = _shingle_sets(texts, width)
    set_keys, set_checks = _hash_sets(shingles, offsets)
    shingle_lists = pack_lists(shingles, offsets)
    return {
        "n_shingles": np.diff(offsets),
        "set_key": set_keys,
        "set_check": set_checks,
        "shingles": shingle_lists,
    }


def _sample_probe_shingles(
    batch: pa.RecordBatch, width: int, share: float
) -> tuple[np.ndarray, Columns]:
    """Sample a fraction ``share`` of the shingles by hash, paired with the keys of the sets that contain them.

    Two distinct set keys prove that a shingle is shared, so each batch emits at most two per shingle.
    """
    shingles, offsets = _shingle_sets(batch["text"], width)
    set_keys = np.repeat(_hash_sets(shingles, offsets)[0], np.diff(offsets))
    sample_indices = np.flatnonzero(((shingles >> 16) & 0xFFFF) < share * 0x10000)
    sample_indices = sample_indices[np.argsort(shingles[sample_indices])]
    shingles = shingles[sample_indices]
    set_keys = set_keys[sample_indices]
    run_starts = np.flatnonzero(run_start_mask(shingles))
    min_keys = np.minimum.reduceat(set_keys, run_starts)
    max_keys = np.maximum.reduceat(set_keys, run_starts)
    shingles = np.concatenate(
        [shingles[run_starts], shingles[run_starts][min_keys != max_keys]]
    )
    return shingles, {
        "shingle": shingles,
        "set_key": np.concatenate([min_keys, max_keys[min_keys != max_keys]]),
    }
