"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "_part _row _salt _word _bits block bounds bytes carried copies count digest group_size held_out ids"
    " keep_id kept label learn length n_links offset prefix rest score shard start verdict"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "  two  spaces   and more ",
    "trailing space ",
    "line\nbreaks\r\n\r\n  and\ttabs \n x",
    "it's THEY'RE we'll 'tis 12345 3.14",
    "ÉCOLE école İstanbul ß",
    "no\u00a0break \u00a0 thin\u2009space \u3000 wide \u0085 next \x1c sep",
    "汉字没有空格" * 30,
    "👩‍👩‍👧 🙂🙂 e\u0301",
    "nul\x00byte \x00\x00",
    "a▁marker ▁ inside▁▁ it▁",
    "<|endoftext|> <s> </s> <unk>",
    " " * 70 + "deep",
    "x" * 5000,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta vi ro de pu"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from texts (given sequential ids) or (id, text) pairs, plus the conflicting columns."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(num_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("clash").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def components(ids, edges) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    component_by_node = {node: {node} for node in ids}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def track_grouped_row_counts(monkeypatch, module) -> list[int]:
    """Patch the module's ``map_groups`` and return a list that records how many rows each call shuffles."""
    counts, map_groups = [], module.map_groups
    monkeypatch.setattr(
        module,
        "map_groups",
        lambda df, *args: counts.append(df.count()) or map_groups(df, *args),
    )
    return counts
