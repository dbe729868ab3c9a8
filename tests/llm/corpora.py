"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.sources.tables import create_literal_table

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row text_hash score threshold rejected toxic line lines line_no place source_doc_ids removed_lines region node "
    "count seed ids start size shard position training is_first payload digest _salt _rows _right_0 "
    "bands groups group shingles root tree lo tie leaf path turn a_ids rare"
).split()


def random_text(seed: int, word_count: int) -> str:
    """Generate seeded random words, so that texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 9)))
        for _ in range(word_count)
    )


def with_words_replaced(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the word at each given position with ``<prefix><position>``."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_literal_table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that operators must tolerate: names that collide with their own, and a map with a dotted name."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
        | {"a.map": F.create_map(F.lit(1), F.lit(2))}
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\n\r "),
    (4, "one"),
    (5, random_text(5, 40)),
    (5, random_text(5, 40)),
    (6, random_text(6, 30)),
    (6, random_text(66, 30)),
    (None, random_text(7, 30)),
    (None, None),
    (-8, "Ünï 😀 中文 İ x \x00 <|endoftext|> ` It's J̌, done."),
    (2**62, "\n".join(random_text(seed, 300) for seed in range(100, 200))),
    (9, "z" * 20_000),
]
