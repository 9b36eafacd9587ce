"""Helpers for building small test corpora. Synthetic text is generated from random syllables."""

import random
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spokehouse.llm.tokens import default_tokenizer_path
from tests.support import frame, sample_dir

SYLLABLES = "ka lo mi ne su ta ri vo pe da hu gé zo wi bä fu".split()
FUNCTION_WORDS = "the of and to in a".split()
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    anchor block component count digest doc end found ids kept label n_words node number offset part
    payload perspective score size spans start variant vote
""".split()


def prose(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def replace_words_at(text: str, *positions: int, to: str = "changed") -> str:
    return " ".join(
        to if i in positions else word for i, word in enumerate(text.split())
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return frame(spark, "doc_id long, text string, lang string", rows)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


def encode_text(text: str | None, eos_id: int) -> list[int]:
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, eos_id]
