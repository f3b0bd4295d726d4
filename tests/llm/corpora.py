"""Small test corpora. All text, addresses, numbers and keys are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba be bi do du fa fe gi go ka ke li lo ma me ni no pa ra re si so ta tu vé wö".split()
_STOPWORDS = "the of and to in is that for with as".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words, about a third of which are stopwords."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOPWORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def words(value: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, duplicate, unusual or very long text, and null or duplicate IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "One  TWO\tthree\n"),
        (
            9006,
            "a\u00a0b \u3000 É é 😀 漢字 \x00 it's  \n\n <|endoftext|> a\u2003  b\x85 \x1c  c",
        ),
        (9007, text(9007, 40)),
        (9007, text(9007, 40)),
        (9007, text(9008, 45)),
        (None, text(9009, 30)),
        (None, None),
        (-(2**63), text(9010, 25)),
        (9011, text(9011, 30_000)),
        (9012, "x" * 100_000),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("extra") for name in names})
