"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Compute an adaptive prefix per document, and collapse identical shingle sets into one representative.
2. Drop prefix tokens that occur in only one set, then drop sets with too few tokens left.
3. Block the remaining sets by ``leader``, the set most often first for their tokens, to co-locate near-duplicates.
4. Where near-duplicates span several blocks, link those close to their common core as a clique, in linear time.
   If link counts are not needed, treat connected components as cliques, and find them by random blocking.
5. Compare each block (``host``) with the smaller blocks that share enough tokens, in bounded batches (``bundle``),
   skipping pairs within a clique. Verify only documents that share their required number of prefix tokens.

Each comparison emits one row per linked document, so duplicate groups are never expanded into pairs.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, mode

from ledgerlens.functions.expressions import exprs
from ledgerlens.llm.common.arrays import parent_indices, run_offsets, runs
from ledgerlens.llm.common.batches import (
    Batches,
    Columns,
    from_lists,
    map_groups,
    whole,
)
from ledgerlens.llm.common.documents import select_texts_with_id
from ledgerlens.llm.common.groups import (
    apply_bloom_filter,
    with_group_aggregates,
    workspace,
)
from ledgerlens.llm.dedup.cliques import NO_CLIQUE, summarize_clique_links, find_cliques
from ledgerlens.llm.dedup.links import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    with_components,
    with_representatives,
)
from ledgerlens.llm.dedup.prefixes import adaptive_prefixes, shingle_sets
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.joins import lookup_join
from ledgerlens.sources.storage import TempWorkspace, materialize

# A document occupies one block slot per 1024 shingles, rounded up.
_BLOCK_SLOTS_AGG = ("sum", "ceil(n_shingles / 1024)")
_MATRIX_COLUMNS = 4096


def find_jaccard_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    max_matches: int = 16,
    block_size: int = 512,
    frequency_bits: int = 22,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``kept`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and that document is kept. Words are split
    on ASCII whitespace, with A-Z lowercased; shingles are compared by 64-bit hashes.

    A text of fewer than ``shingle_words`` words forms one shingle, and long texts are not truncated. Null or
    blank texts have no shingles and no links. Rows with a null id are dropped, and duplicate rows count once.

    Counting links requires all-pairs comparison within loose clusters of near-duplicates. ``count_links=False``
    omits ``n_links`` and skips comparisons between already connected documents. The components are the same.

    The other settings affect only performance: ``max_matches`` caps the prefix matches a document may require,
    ``block_size`` sets the documents per block, and ``frequency_bits`` sizes the broadcast frequency table,
    which uses one byte per cell.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    texts = select_texts_with_id(docs)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with workspace(docs.sparkSession) as work:
        prefixes = work.store(
            adaptive_prefixes(
                texts, shingle_words, exact_threshold, max_matches, frequency_bits
            )
        )
        # Empty sets never match, so each gets a unique fingerprint.
        fingerprints = prefixes.selectExpr(
            "doc_id",
            "n_shingles",
            "set_id",
            "IF(n_shingles = 0, doc_id, set_check) AS set_check",
        )
        members = work.store(
            with_representatives(
                fingerprints.distinct(), "doc_id", ["set_id", "set_check"]
            )
        )
        representatives = members.where("doc_id = representative AND n_shingles > 0")
        candidates = representatives.join(_find_candidates(prefixes, work), "set_id")
        blocks = work.store(
            _assign_blocks(
                candidates.selectExpr("*", f"{NO_CLIQUE}L AS clique"), block_size
            )
        )
        verify = partial(
            _verify_candidates, threshold=exact_threshold, width=shingle_words
        )
        if count_links:
            cliques = work.store(
                find_cliques(
                    _join_texts(blocks.where("crowded"), texts),
                    exact_threshold,
                    shingle_words,
                )
            )
        else:
            cliques = work.store(
                _find_large_components(blocks, texts, verify, block_size, work)
            )
        if not cliques.isEmpty():
            blocks = work.store(
                _assign_blocks(_regroup_by_clique(blocks, cliques), block_size)
            )

        bundles = _bundled(work.store(_find_block_pairs(blocks, work)), block_size)
        comparison_rows = _join_texts(blocks, texts).join(bundles, "block")
        summaries = map_groups(
            comparison_rows, ["host", "bundle"], verify, LINK_SUMMARY_SCHEMA
        ).union(summarize_clique_links(blocks))
        components = with_components(members, "doc_id", summaries, work)
        return materialize(
            components.select(
                "doc_id",
                "n_shingles",
                "component_id",
                *["n_links"] * count_links,
                "kept",
            )
        )


def _find_candidates(prefixes: DataFrame, work: TempWorkspace) -> DataFrame:
    """Return the sets that share enough prefix ``tokens`` to possibly match, with their blocking key ``leader``.

    ``elder`` is the smallest set id with any of those tokens. Near-duplicates with different leaders usually share it.
    """
    postings = prefixes.selectExpr("set_id", "matches", "explode(prefix) AS token")
    shared_tokens = work.store(
        postings.groupBy("token")
        .agg(
            *exprs(
                "min(set_id) AS first_set",
                "max(set_id) AS last_set",
                "min(matches) AS fewest",
            )
        )
        .where("first_set != last_set")
        .drop("last_set")
    )
    candidate_postings = work.store(
        apply_bloom_filter(postings, shared_tokens, ["token"]).distinct()
    )
    return (
        lookup_join(candidate_postings, shared_tokens, ["token"], spread_by=["set_id"])
        .groupBy("set_id")
        .agg(
            *exprs(
                "collect_list(token) AS tokens",
                "min(matches) AS matches",
                "min(fewest) AS fewest",
            ),
            mode("first_set", deterministic=True).alias("leader"),
            F.min("first_set").alias("elder"),
        )
        .where("size(tokens) >= fewest")
    )


def _assign_blocks(candidates: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each ``leader`` group into blocks, flagged ``crowded`` if the group needs more than one."""
    num_blocks_expr = f"ceil(places / {block_size})"
    return with_group_aggregates(
        candidates, ["leader"], "doc_id", places=_BLOCK_SLOTS_AGG
    ).selectExpr(
        f"xxhash64(leader, clique, pmod(xxhash64(doc_id), {num_blocks_expr})) AS block",
        f"places div {num_blocks_expr} AS places",
        f"{num_blocks_expr} > 1 AS crowded",
        *(
            "leader",
            "elder",
            "clique",
            "doc_id",
            "copies",
            "n_shingles",
            "matches",
            "tokens",
        ),
    )


def _find_large_components(
    blocks: DataFrame,
    texts: DataFrame,
    verify: Callable[..., Columns],
    block_size: int,
    work: TempWorkspace,
) -> DataFrame:
    """Return ``doc_id`` and ``clique`` for members of large components found by two rounds of random blocking.

    Each cluster is hash-partitioned into blocks twice, with independent seeds, and compared only within blocks. Each
    block from one round overlaps many from the other, so links within blocks connect documents across blocks.
    """
    num_blocks_expr = f"ceil(places / {block_size})"
    block_ids_expr = ", ".join(
        f"xxhash64({seed}, elder, pmod(xxhash64({seed}, doc_id), {num_blocks_expr}))"
        for seed in range(2)
    )
    members = work.store(
        with_group_aggregates(
            blocks.drop("places", "block"), ["elder"], "doc_id", places=_BLOCK_SLOTS_AGG
        )
        .where(f"{num_blocks_expr} > 1")
        .selectExpr("*", f"array({block_ids_expr}) AS meetings")
    )
    if members.isEmpty():
        return members.select("doc_id", "clique")
    comparison_rows = _join_texts(members, texts).selectExpr(
        "*", "explode(meetings) AS block", "0 AS bundle", "true AS is_guest"
    )
    links = map_groups(
        comparison_rows, ["block", "bundle"], verify, LINK_SUMMARY_SCHEMA
    )
    roots = connected_components(links, "representative", "reached")
    nodes = work.store(
        roots.selectExpr("explode(array(node, root)) AS doc_id", "root").distinct()
    )
    # Small components would create small blocks and many block pairs. Clique ids are odd, so never NO_CLIQUE.
    large_components = with_group_aggregates(
        nodes, ["root"], "doc_id", size=("sum", "1")
    ).where(f"2 * size > {block_size}")
    return large_components.selectExpr("doc_id", "xxhash64(root) | 1 AS clique")


def _regroup_by_clique(blocks: DataFrame, cliques: DataFrame) -> DataFrame:
    """Prepare documents for block reassignment, using the clique id as ``leader`` for clique members."""
    joined = blocks.drop("places", "clique").join(cliques, "doc_id", "left")
    return joined.withColumn("leader", coalesce("clique", "leader")).withColumn(
        "clique", coalesce("clique", lit(NO_CLIQUE))
    )


def _join_texts(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    block_members = blocks.drop("crowded", "leader", "elder", "clique")
    return (
        apply_bloom_filter(texts, block_members, ["doc_id"])
        .join(block_members, "doc_id")
        .dropDuplicates(["doc_id"])
    )


def _find_block_pairs(blocks: DataFrame, work: TempWorkspace) -> DataFrame:
    """Pair each ``block`` with every ``host`` (itself or a larger block) that may contain a match for its members.

    Tokens are joined to cliques first and then to their blocks, so block pairs within a clique are never generated.
    """
    postings = work.store(
        blocks.selectExpr(
            "clique", "block", "places", "matches", "explode(tokens) AS token"
        )
        .groupBy("token", "clique", "block", "places")
        .agg(*exprs("min(matches) AS matches", "count(*) AS holders"))
    )
    host_postings = postings.selectExpr(
        "token",
        "clique AS host_clique",
        "block AS host",
        "places AS host_places",
        "matches AS host_matches",
    )
    return (
        postings.join(host_postings.select("token", "host_clique").distinct(), "token")
        .where(f"clique = {NO_CLIQUE} OR clique != host_clique")
        .join(host_postings, ["token", "host_clique"])
        .where(
            "array(places, block) < array(host_places, host) OR block = host AND holders > 1"
        )
        .groupBy("host", "block", "places")
        .agg(*exprs("count(*) >= min(least(host_matches, matches)) AS enough"))
        .where("enough")
    )


def _bundled(pairs: DataFrame, block_size: int) -> DataFrame:
    """Batch the blocks paired with each ``host``, so a large block is not shuffled again for every small one."""
    return (
        with_group_aggregates(pairs, ["host"], "block", guests=("sum", "places"))
        .selectExpr(
            "host",
            f"pmod(xxhash64(block), ceil(guests / {block_size})) AS bundle",
            "stack(2, block, true, host, false) AS (block, is_guest)",
        )
        .groupBy("host", "bundle", "block")
        .agg(*exprs("bool_or(is_guest) AS is_guest"))
    )


def _verify_candidates(
    host: int, bundle: int, batches: Batches, threshold: Fraction, width: int
) -> Columns:
    docs = whole(batches)
    ids, copies, blocks, sizes, required_matches = (
        docs[name].to_numpy()
        for name in ("doc_id", "copies", "block", "n_shingles", "matches")
    )
    rows = np.flatnonzero(blocks == host)
    columns = np.flatnonzero(docs["is_guest"])
    # Minimum overlap needed to reach the threshold, rounded up.
    divisor = threshold.numerator + threshold.denominator
    min_overlap = -(
        -threshold.numerator * np.add.outer(sizes[rows], sizes[columns]) // divisor
    )
    shared_tokens = _intersection_sizes(*from_lists(docs["tokens"]), rows, columns)
    is_candidate = shared_tokens >= np.minimum.outer(
        required_matches[rows], required_matches[columns]
    )
    is_candidate &= np.minimum.outer(sizes[rows], sizes[columns]) >= min_overlap
    is_candidate &= (blocks[columns] != host) | np.less.outer(ids[rows], ids[columns])
    if is_candidate.any():
        overlaps = _intersection_sizes(
            *shingle_sets(docs["text"], width), rows, columns
        )
        left, right = np.nonzero(is_candidate & (overlaps >= min_overlap))
        yield LinkAccumulator(ids, copies).add(rows[left], columns[right]).summary()


def _intersection_sizes(
    values: np.ndarray, sizes: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set in ``rows`` with each other set in ``columns``."""
    order = np.argsort(values)
    frequencies = np.diff(run_offsets(values[order]))
    set_indices = parent_indices(sizes)[order][np.repeat(frequencies > 1, frequencies)]
    value_indices = parent_indices(frequencies[frequencies > 1])
    overlaps = np.zeros((len(rows), len(columns)))
    for chunk in runs(value_indices // _MATRIX_COLUMNS):
        chunk_columns = value_indices[chunk] % _MATRIX_COLUMNS
        membership = np.zeros((len(sizes), chunk_columns[-1] + 1), np.float32)
        membership[set_indices[chunk], chunk_columns] = 1
        overlaps += membership[rows] @ membership[columns].T
    return overlaps
