"""Exact Jaccard similarity self-join on word-shingle sets, using set-relation skipping.

1. Deduplicate identical shingle sets.
2. Apply prefix filtering. With shingles ordered from rare to frequent, two similar sets share at
   least two prefix shingles, so only prefixes are indexed.
3. Cluster sets with heavily overlapping prefixes into a *family*, which is a single posting list
   entry. Scan the posting lists in blocks by size and position to generate candidate group pairs.
4. Verify candidates in tiles of bounded size, deriving each set's overlaps from those of a similar
   set. A tile emits only the edges needed to connect its sets.
5. If a family is too large for one tile, split the sets close to its leader into a *core*. Their
   similarity to the leader determines how they are connected, so a core needs no self-join.

The grouping affects performance only, never the result.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyledger.llm import frames
from skyledger.llm.arrays import distinct, sizes_to_offsets, run_offsets
from skyledger.llm.components import connected_components
from skyledger.llm.frames import MISSING_ID, ROW_KEY
from skyledger.llm.set_index import (
    OverlapIndex,
    are_similar,
    difference,
    probe_posting_list,
    build_shingle_sets,
)

# The shingle ordering tracks this many frequent shingles by their low bits. The rest count as rare.
_MAX_FREQUENT_SHINGLES = 200_000
_SLOT_MASK = (1 << 22) - 1
_COUNT_BATCH_SIZE = 1 << 22

# A set's weight is its shingle count. This minimum also bounds the number of sets per tile.
_MIN_SET_WEIGHT = 512


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking sets of `shingle_words`-word shingles at Jaccard similarity >= `percent`.

    `count_links` also counts each document's links. This requires comparing pairs within a family
    unless they are provably linked, which is much more expensive for large families. `tile_weight`
    and `list_entries` control the work per task and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    count_links: bool = False
    tile_weight: int = 512 * _MIN_SET_WEIGHT
    list_entries: int = 256

    def __post_init__(self):
        # Above 50%, any two distinct linked sets share at least two shingles.
        if not (50 < self.percent <= 100 and self.shingle_words > 0):
            raise ValueError("percent must be from 51 to 100, and shingles need a word")


def find_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the connected component's smallest doc_id).

    With `count_links`, `n_links` is the number of other rows linked to each row. Returns one row
    per input row. Duplicate rows link to each other, and null ids sort last. A text that is null or
    has no words has no shingles and no links. The similarity threshold is inclusive.
    """
    components = _assign_components(frames.with_row_key(documents), settings)
    component_id = nullif(col("first.id"), lit(MISSING_ID)).alias("component_id")
    return components.select(
        "row.doc_id", "n_shingles", component_id, *["n_links"] * settings.count_links
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the first row of each `find_near_duplicates` component, with all its columns.

    Rows without words are deduplicated only by id and text.
    """
    rows = frames.with_row_key(documents, documents.drop("doc_id", "text").columns)
    first_keys = _assign_components(frames.with_row_key(documents), settings).select(
        "first.*"
    )
    deduplicated = rows.join(
        first_keys.distinct(), ROW_KEY, "left_semi"
    ).dropDuplicates(ROW_KEY)
    return deduplicated.select("row.*", col("text").cast("string")).select(
        *documents.columns
    )


def _assign_components(rows: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return `row`, `n_shingles`, `n_links` and `first`, the component's smallest `ROW_KEY`."""
    texts = rows.select(*ROW_KEY, "text")
    with frames.scratch_tables(rows.sparkSession) as store:
        profiles = store(
            _build_set_profiles(rows, _frequency_levels(texts, settings), settings)
        )
        sets = store(
            profiles.filter("size > 0")
            .groupBy("content", "size")
            .agg(F.min(struct(*ROW_KEY)).alias("first"), count("*").alias("copies"))
            .select("first.*", "content", "size", "copies")
            .withColumn("set", monotonically_increasing_id())
        )
        postings = _build_shared_postings(profiles, sets, settings, store)
        family_sets = store(
            _assign_families(postings)
            .join(sets, "set")
            .join(texts, ROW_KEY)
            .dropDuplicates(ROW_KEY)
        )
        members, core_links = _split_off_cores(family_sets, settings, store)
        candidate_pairs = store(
            _find_candidate_group_pairs(postings, members, settings, store)
        )
        links = store(
            _verify_candidates(members, candidate_pairs, settings, store).unionByName(
                core_links
            )
        )

        roots = connected_components(links.select("a", "b"), store).withColumnRenamed(
            "node", "set"
        )
        sets_with_root = sets.join(roots, "set", "left").withColumn(
            "root", coalesce("root", "set")
        )
        degrees = links.groupBy(col("a").alias("set")).agg(
            F.sum("links").alias("links")
        )
        sets_with_root = store(sets_with_root.join(degrees, "set", "left"))
        first_keys = store(
            sets_with_root.groupBy("root").agg(F.min(struct(*ROW_KEY)).alias("first"))
        )
        n_links = coalesce("links", lit(0)) + col("copies") - 1
        labelled = sets_with_root.join(first_keys, "root").select(
            "content", "first", n_links.alias("n_links")
        )
        return frames.store(
            profiles.join(labelled, "content", "left").select(
                "row",
                col("size").alias("n_shingles"),
                coalesce("n_links", lit(0)).alias("n_links"),
                coalesce("first", struct(*ROW_KEY)).alias("first"),
            )
        )


def _frequency_levels(texts: DataFrame, settings: JoinSettings) -> np.ndarray:
    """Build a lookup table of log2 frequency, indexed by a shingle's low bits; 0 means rare.

    All documents are counted, but each task emits only the shingles it sees more than once.
    """

    def count_repeated(sets: list[np.ndarray]) -> frames.Columns:
        shingles = np.concatenate([np.empty(0, np.int64), *sets])
        shingles.sort()
        duplicates = shingles[1:][shingles[1:] == shingles[:-1]]
        runs = run_offsets(duplicates)
        return {"shingle": duplicates[runs[:-1]], "uses": np.diff(runs) + 1}

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        buffer, buffer_size = [], 0
        for batch in frames.iter_text_slices(batches):
            buffer.append(
                np.concatenate(
                    build_shingle_sets(batch["text"], settings.shingle_words)
                )
            )
            buffer_size += len(buffer[-1])
            if buffer_size >= _COUNT_BATCH_SIZE:
                yield count_repeated(buffer)
                buffer, buffer_size = [], 0
        yield count_repeated(buffer)

    frequent = (
        frames.map_batches(
            texts.select("text"), count_shingles, "shingle long, uses long"
        )
        .groupBy("shingle")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 3")
        .orderBy(desc("uses"), "shingle")
        .limit(_MAX_FREQUENT_SHINGLES)
        .toArrow()
    )
    shingles, counts = (column.to_numpy() for column in frequent.columns)
    levels = np.zeros(_SLOT_MASK + 1, np.uint8)
    np.maximum.at(levels, shingles & _SLOT_MASK, np.log2(counts).astype(np.uint8))
    return levels


def _build_set_profiles(
    rows: DataFrame, levels: np.ndarray, settings: JoinSettings
) -> DataFrame:
    """Compute the `size`, 128-bit `content` hash and `prefix` of each row's shingle set."""

    def get_prefix(shingles: np.ndarray) -> np.ndarray:
        max_mismatches = len(shingles) * (100 - settings.percent) // 100
        return shingles[
            levels[shingles & _SLOT_MASK].argsort(kind="stable")[: max_mismatches + 2]
        ]

    def profile_batch(batch: pa.RecordBatch) -> frames.Columns:
        sets = build_shingle_sets(batch["text"], settings.shingle_words)
        prefixes = list(map(get_prefix, sets))
        offsets = sizes_to_offsets(list(map(len, prefixes))).astype(np.int32)
        return {
            "size": list(map(len, sets)),
            "content": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
            ],
            "prefix": pa.ListArray.from_arrays(offsets, np.concatenate(prefixes)),
        }

    schema = "size long, content binary, prefix array<long>"
    return frames.map_texts(rows, profile_batch, schema, keep=[*ROW_KEY, "row"])


def _build_shared_postings(
    profiles: DataFrame, sets: DataFrame, settings: JoinSettings, store: frames.Store
) -> DataFrame:
    """Build postings (`token`, `set`, `size`, `reach`, list `head`) for tokens in multiple sets."""
    postings = (
        profiles.select(*ROW_KEY, "prefix")
        .join(sets, ROW_KEY)
        .select("set", "size", posexplode("prefix").alias("position", "token"))
    )
    list_bounds = postings.groupBy("token").agg(
        F.min("set").alias("head"), F.max("set").alias("tail")
    )
    shared_tokens = store(list_bounds.filter("head < tail").drop("tail"))
    # Positional filter: if this is the second shared shingle, the overlap is at most the first
    # shared shingle plus all shingles from this position on.
    max_overlap = least(col("size") - col("position") + 1, col("size"))
    max_match_size = floor(
        max_overlap * (100 + settings.percent) / settings.percent
    ) - col("size")
    return store(
        postings.join(shared_tokens, "token")
        .withColumn("reach", max_match_size)
        .drop("position")
    )


def _assign_families(postings: DataFrame) -> DataFrame:
    """Assign a `family` to each `set` in two or more posting lists, by most frequent list head."""
    head_counts = postings.groupBy("set", "head").count()
    top_head = F.max(struct("count", (-col("head")).alias("negated"))).alias("best")
    family = when(col("best.count") > 1, -col("best.negated")).otherwise(col("set"))
    top_heads = (
        head_counts.groupBy("set")
        .agg(top_head, F.sum("count").alias("lists"))
        .filter("lists > 1")
    )
    return top_heads.select("set", family.alias("family"))


def _total_weight() -> Column:
    return F.sum(greatest("size", lit(_MIN_SET_WEIGHT))).alias("weight")


def _split_off_cores(
    family_sets: DataFrame, settings: JoinSettings, store: frames.Store
) -> tuple[DataFrame, DataFrame]:
    """Return the sets with their `group` (negative for a core), and the links implied by cores.

    Every set in a core links to its leader. When counting links, the maximum distance to the leader
    is halved: Jaccard distance obeys the triangle inequality, so all pairs in the core then link.
    """
    percent = (100 + settings.percent) / 2 if settings.count_links else settings.percent

    def compare_to_leader(batch: pa.RecordBatch) -> frames.Columns:
        leaders = batch["leader"].dictionary_encode()
        leader_sets = build_shingle_sets(leaders.dictionary, settings.shingle_words)
        sets = build_shingle_sets(batch["text"], settings.shingle_words)
        is_close = []
        for shingles, leader_idx in zip(sets, leaders.indices.to_numpy(), strict=True):
            overlap = len(shingles) - len(difference(shingles, leader_sets[leader_idx]))
            is_close.append(
                are_similar(
                    overlap, len(shingles), len(leader_sets[leader_idx]), percent
                )
            )
        return {"close": is_close}

    large_families = (
        family_sets.groupBy("family")
        .agg(_total_weight())
        .filter(col("weight") > settings.tile_weight)
    )
    leaders = store(
        family_sets.selectExpr(
            "set AS family", "size AS leader_size", "text AS leader"
        ).join(large_families, "family", "left_semi")
    )
    min_size = least("size", "leader_size")
    max_size = greatest("size", "leader_size")
    candidates = family_sets.join(leaders, "family").filter(
        100 * min_size >= percent * max_size
    )
    compared = frames.map_texts(
        candidates, compare_to_leader, "close boolean", ["set", "family", "copies"]
    )
    cores = store(compared.filter("close"))

    group = when(col("close"), -1 - col("family")).otherwise(col("family"))
    members = family_sets.join(cores.select("set", "close"), "set", "left")
    totals = store(cores.groupBy("family").agg(F.sum("copies").alias("total")))
    links = cores.join(totals, "family").selectExpr(
        "set AS a", "family AS b", "total - copies AS links"
    )
    return (
        store(members.select("set", group.alias("group"), "size", "copies", "text")),
        links,
    )


def _find_candidate_group_pairs(
    postings: DataFrame, members: DataFrame, settings: JoinSettings, store: frames.Store
) -> DataFrame:
    """Return group pairs (`one`, `other`) that pass the filters on at least two posting lists."""
    entries = store(
        postings.join(members.select("set", "group"), "set")
        .groupBy("token", "group")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    list_lengths = store(entries.groupBy("token").count().filter("count > 1"))
    # Split long posting lists into parts to limit skew. Each pair of parts is processed separately.
    n_parts = ceil(col("count") / settings.list_entries)
    replicated = (
        entries.join(list_lengths, "token")
        .withColumn("part", pmod(xxhash64("group"), n_parts))
        .withColumn("met", explode(sequence(lit(0), n_parts - 1)))
        .withColumns({"low": least("part", "met"), "high": greatest("part", "met")})
        .withColumn("lateness", -col("reach"))
    )

    def count_pairs(batch: pa.RecordBatch, list_offsets: np.ndarray) -> frames.Columns:
        columns = frames.columns_to_numpy(
            batch, "size", "reach", "group", "part", "met"
        )
        rows = list(zip(*(column.tolist() for column in columns), strict=True))
        support = Counter(
            (min(group, other_group), max(group, other_group))
            for start, end in pairwise(list_offsets.tolist())
            for (*_, group, _, target_part), (
                *_,
                other_group,
                part,
                _,
            ) in probe_posting_list(rows[start:end])
            if target_part == part
        )
        left, right = np.array(list(support), np.int64).reshape(-1, 2).T
        return {"one": left, "other": right, "lists": list(support.values())}

    keys = ["token", "low", "high"]
    schema = "one long, other long, lists long"
    pair_counts = frames.map_groups(
        replicated, keys, ["size", "lateness"], count_pairs, schema
    )
    return (
        pair_counts.groupBy("one", "other")
        .agg(F.sum("lists").alias("lists"))
        .filter("lists > 1")
    )


def _verify_candidates(
    members: DataFrame, pairs: DataFrame, settings: JoinSettings, store: frames.Store
) -> DataFrame:
    """Return links (`a`, `b`) connecting all similar sets within groups and across group `pairs`.

    In each pair, the group with the larger weight is the build side (`host`) and the other is the
    probe side (`is_guest`). A tile indexes one block of a build group's sets and probes it with one
    slice of the sets from all of its probe groups.
    """
    groups = store(
        members.groupBy("group").agg(_total_weight(), count("*").alias("sets"))
    )

    def select_weights(side: str) -> DataFrame:
        return groups.selectExpr(
            f"group AS {side}", f"struct(weight, group) AS {side}_side"
        )

    build_side = greatest("one_side", "other_side")
    probe_side = least("one_side", "other_side")
    cross_pairs = pairs.join(select_weights("one"), "one").join(
        select_weights("other"), "other"
    )
    self_pairs = groups.filter("group >= 0 AND sets > 1").select(
        "group", "group", "weight"
    )
    cross_pairs = cross_pairs.select(
        build_side.group, probe_side.group, probe_side.weight
    ).toDF("host", "group", "weight")
    comparisons = store(cross_pairs.union(self_pairs))
    layouts = store(
        comparisons.groupBy("host")
        .agg(ceil(F.sum("weight") / settings.tile_weight).alias("slices"))
        .join(groups.withColumnRenamed("group", "host"), "host")
        .select(
            "host", "slices", ceil(col("weight") / settings.tile_weight).alias("blocks")
        )
    )

    def assign_tiles(
        sets: DataFrame, is_probe: bool, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return sets.select(
            "host",
            pmod(xxhash64("set"), col(f"{hash_axis}s")).alias(hash_axis),
            explode(sequence(lit(0), col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
            lit(is_probe).alias("is_guest"),
            *("group", "set", "copies", "text"),
        )

    build_sets = members.join(layouts, col("group") == col("host"))
    probe_sets = members.join(comparisons.join(layouts, "host"), "group")
    return frames.map_groups(
        assign_tiles(build_sets, False, "block", "slice").unionByName(
            assign_tiles(probe_sets, True, "slice", "block")
        ),
        ["host", "block", "slice"],
        ["is_guest", "group", "set"],
        lambda batch, tile_offsets: _verify_tiles(batch, tile_offsets, settings),
        "a long, b long, links long",
    )


def _verify_tiles(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, settings: JoinSettings
) -> frames.Columns:
    """Return each tile's spanning forest, plus a self-loop per linked set with its `links` count."""
    sets = build_shingle_sets(batch["text"], settings.shingle_words)
    is_probe, groups, ids, copies = frames.columns_to_numpy(
        batch, "is_guest", "group", "set", "copies"
    )
    edges = []
    link_counts = np.zeros(len(batch), np.int64)
    for start, end in pairwise(tile_offsets.tolist()):
        probe_start = end - int(is_probe[start:end].sum())
        if probe_start == start:
            continue
        index = OverlapIndex(sets[start:probe_start])
        roots = ids[start:probe_start].copy()
        for probe_idx in range(probe_start, end):
            overlaps = index.overlaps(sets[probe_idx])
            is_linked = are_similar(
                overlaps, index.sizes, len(sets[probe_idx]), settings.percent
            )
            if groups[probe_idx] == groups[start]:
                is_linked &= ids[start:probe_start] < ids[probe_idx]
            if is_linked.any():
                link_counts[start:probe_start][is_linked] += copies[probe_idx]
                link_counts[probe_idx] += copies[start:probe_start][is_linked].sum()
                linked_roots = distinct(roots[is_linked])
                edges += [(ids[probe_idx], root) for root in linked_roots]
                for root in linked_roots[1:]:
                    roots[roots == root] = linked_roots[0]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    linked_rows = np.flatnonzero(link_counts)
    return {
        "a": np.append(src, ids[linked_rows]),
        "b": np.append(dst, ids[linked_rows]),
        "links": np.append(np.zeros(len(src), np.int64), link_counts[linked_rows]),
    }
