"""Small synthetic corpora for tests."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, added to every test corpus to catch name collisions.
CONFLICTING_COLUMNS = (
    "words score key to id path token spans secrets content length ids offset sequence_id "
    "filter_bits filter_slot rejected lang_pred document row count log_ratio group"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "!!! ...",
    "x",
    "ÉCOLE École école",
    "🚪 door\x00K\n\ttab",
    "z" * 3000,
    "12 34",
]


def corpus(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    docs_df = spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), 2), schema
    )
    return docs_df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in docs_df.columns}
    )


def generate_words(
    rng: Random, count: int, syllables: str = "ba de ki lo mu ra se ti"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return words


def reference_split_words(text: str | None) -> list[str]:
    return [
        word.decode()
        for word in re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    ]
