"""Small test corpora. All text is synthetic."""

import random
import re
import zlib
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from copyproof.frames import create_local_df
from copyproof.llm.tokens import resolve_tokenizer_path

# Names that the operators use for internal columns and lambda variables.
CONFLICTING_COLUMNS = """anchor block body component_id content copies count digest domain group_size kept
    length lines n_words place rate row_key row_no start task verdict winner word words""".split()

EDGE_CASE_ROWS = [
    (-5, None),
    (1001, ""),
    (1002, " \t\r\n\x0b\x0c"),
    (1003, "one"),
    (1004, "ÄÖ straße İ 𝔘𝔫𝔦   漢字  é \x00 \x1c end\u0085 "),
    (1005, "a row that is there twice"),
    (1005, "a row that is there twice"),
    (1006, "one id"),
    (1006, "but two texts"),
    (None, "a row without an id"),
    (None, None),
    (2**62, "x" * 30_000),
]


def make_corpus(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a corpus from (id, text) rows, with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of"])
            if rng.random() < 0.2
            else _random_word(rng, vocabulary)
        )
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def token_ids(text: str | None, path: str | None = None) -> list[int]:
    """Encode the full text directly with the tokenizer and append the EOS token id."""
    return [
        *_tokenizer(resolve_tokenizer_path(path))
        .encode(text or "", add_special_tokens=False)
        .ids,
        0,
    ]


def ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def _random_word(rng: random.Random, vocabulary: int) -> str:
    return "".join("bacedifoku"[int(digit)] for digit in str(rng.randrange(vocabulary)))


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)
