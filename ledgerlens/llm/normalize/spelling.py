"""Map rare spelling variants to frequent words at edit distance 1.

Each word is inserted into a prefix trie and, reversed, into a second trie. A position in a word is then a pair of
integers: the node ids of its prefix and suffix (Brodal and Gasieniec, 1996). Two words with the same pair around a
skipped code point differ by a substitution. If one has the pair around a skipped code point and the other at the
boundary between two code points, they differ by an insertion. Nothing is hashed, so matches need no verification.
Regardless of vocabulary size, the number of words per pair is at most the alphabet size plus one.
"""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
)

from ledgerlens.functions.expressions import exprs
from ledgerlens.llm.common.groups import workspace
from ledgerlens.llm.normalize.trie_nodes import with_trie_nodes
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.sizing import shuffle_partitions
from ledgerlens.sources.storage import TempWorkspace, materialize

# A-Z, a-z and the upper quarter of Latin-1, which contains the Western European accented letters.
LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# Target number of code points per range partition when building either trie.
_LETTERS_PER_RANGE = 1 << 24


def extract_letter_runs(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lower-casing only A-Z.

    Null and empty texts produce no rows. Long texts are not truncated, and rows are not deduplicated.
    """
    runs = regexp_extract_all("text", lit(f"{letter_pattern}{{{min_length},}}"), 0)
    lower_expr = f"IF(word RLIKE '[A-Z]', translate(word, '{ascii_uppercase}', '{ascii_lowercase}'), word)"
    return docs.select("doc_id", explode(runs).alias("word")).selectExpr(
        "doc_id", f"{lower_expr} AS word"
    )


def find_spelling_variants(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Return each distinct ``word`` with its canonical ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included. Two words are
    neighbours if they differ by one inserted, deleted or substituted code point. ``form`` is the most frequent
    neighbour, with ties broken by code point order, if it is at least ``ratio`` times as frequent; otherwise ``form``
    and ``form_n`` are null. ``root`` is the end of the chain of forms, which may be the word itself.

    Each input row is one occurrence. Null words are dropped, and long words are not truncated.
    """
    if ratio < 2:
        raise ValueError(f"ratio must be at least 2, not {ratio}")
    spark = occurrences.sparkSession
    valid_df = occurrences.selectExpr("make_valid_utf8(word) AS word").where(
        f"length(word) >= {min_length}"
    )
    with workspace(spark) as ws:
        counts = ws.store(
            valid_df.groupBy("word")
            .agg(*exprs("count(*) AS n"))
            .where(f"n >= {min_count}")
        )
        total_chars, max_count_ratio = counts.selectExpr(
            "nvl(sum(length(word)), 0)", "nvl(max(n) div min(n), 0)"
        ).first()
        num_partitions = max(
            shuffle_partitions(spark), math.ceil(total_chars / _LETTERS_PER_RANGE)
        )
        # Rank words so that the lowest rank in any group is the preferred form.
        words = ws.store(
            counts.orderBy(desc("n"), "word").withColumn(
                "rank", monotonically_increasing_id()
            )
        )
        neighbours = ws.store(
            _aggregate_neighbours(build_node_pair_index(words, num_partitions))
        )
        forms = ws.store(_select_canonical_forms(words, neighbours, ratio))
        return materialize(
            words.join(neighbours, "rank", "left")
            .join(_resolve_roots(forms, ratio, max_count_ratio, ws), "word", "left")
            .selectExpr(
                "word",
                "form",
                "nvl(root, word) AS root",
                "n",
                "nvl(n_near, 0) AS n_near",
                "form_n",
            )
        )


def build_node_pair_index(words: DataFrame, num_partitions: int) -> DataFrame:
    """Index each word's ``rank`` by every (``prefix``, ``suffix``) node pair that another word might share.

    ``skips`` is true if a code point lies between the prefix and suffix. Deleting any code point from a run of
    identical ones gives the same word, so ``shortens`` is true only for the first in the run.
    """
    prefixes_df = with_trie_nodes(
        words.select("rank", "word"), "word", "prefixes", num_partitions
    )
    nodes_df = with_trie_nodes(prefixes_df, "reverse(word)", "suffixes", num_partitions)
    # Split once to stay linear in word length: accessing a string's i-th code point scans all earlier ones.
    letters_df = nodes_df.selectExpr(
        "rank",
        "prefixes",
        "suffixes",
        "length(word) AS length",
        "split(word, '') AS letters",
    )
    return (
        letters_df.selectExpr("*", "posexplode(prefixes) AS (place, prefix)")
        .selectExpr("*", "explode(array(false, true)) AS skips")
        .selectExpr(
            "prefix",
            "get(suffixes, length - place - int(skips)) AS suffix",
            "rank",
            "skips",
            "skips AND NOT get(letters, place) <=> get(letters, place - 1) AS shortens",
        )
        .where("suffix IS NOT NULL")
    )


def _aggregate_neighbours(pair_index: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` and ``best`` rank (possibly its own) for each word with neighbours.

    Uses window aggregates over each node pair, which avoids a self-join of the words that share it.
    """
    window = "OVER (PARTITION BY prefix, suffix)"
    edit_conditions = {
        "replaced": "skips",
        "longer": "shortens",
        "shorter": "NOT skips",
    }
    pair_stats = pair_index.selectExpr(
        "*",
        *(
            f"count_if({condition}) {window} AS n_{kind}"
            for kind, condition in edit_conditions.items()
        ),
        *(
            f"min(IF({condition}, rank, NULL)) {window} AS {kind}"
            for kind, condition in edit_conditions.items()
        ),
    )
    matches = pair_stats.selectExpr(
        "rank",
        "IF(skips, n_replaced - 1 + IF(shortens, n_shorter, 0), n_longer) AS n_near",
        "IF(skips, least(replaced, IF(shortens, shorter, NULL)), longer) AS best",
    )
    return (
        matches.where("n_near > 0")
        .groupBy("rank")
        .agg(*exprs("sum(n_near) AS n_near", "min(best) AS best"))
    )


def _select_canonical_forms(
    words: DataFrame, neighbours: DataFrame, ratio: int
) -> DataFrame:
    form_lookup = words.selectExpr("rank AS best", "word AS form", "n AS form_n")
    candidates = (
        neighbours.where("best < rank").join(words, "rank").join(form_lookup, "best")
    )
    return candidates.where(f"form_n >= {ratio} * n").select("word", "form", "form_n")


def _resolve_roots(
    forms: DataFrame, ratio: int, max_count_ratio: int, ws: TempWorkspace
) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow at least ``ratio``-fold per hop, which bounds chain length."""
    roots = forms.withColumn("root", col("form"))
    stride = 1
    while ratio ** (stride + 1) <= max_count_ratio:
        root_lookup = roots.selectExpr("word AS root", "root AS further")
        joined_df = lookup_join(
            roots, root_lookup, ["root"], "left", spread_by=["word"]
        )
        roots = ws.store(
            joined_df.selectExpr("word", "form", "form_n", "nvl(further, root) AS root")
        )
        stride *= 2
    return roots
