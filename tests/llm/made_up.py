"""Synthetic test documents and pure-Python reference implementations of the text rules."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from speechlog.llm import corpus
from tests.support import create_df

# Column names that operators use internally.
CONFLICTING_COLUMNS = (
    "row words shingles size set fingerprint node region marks copies component_id n_tokens ids "
    "path lot epoch domain budget block item document hash n_words kept failure_bits score label "
    "blocks segment speaker payload payload_digest record_type count rank"
).split()


def prose(seed: int, num_words: int) -> list[str]:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    """Return the words from ``prose`` as a single space-separated line."""
    return " ".join(prose(seed, num_words))


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a corpus table from leading column values, adding extra columns to test collisions."""
    schema = StructType.fromDDL(corpus.TABLE_SCHEMAS[name])
    df = create_df(spark, schema, (dict(zip(schema.names, row)) for row in rows))
    return df.coalesce(3).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents table from ``(doc_id, text, lang, source)`` tuples or their prefixes."""
    return table(spark, "documents", rows)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
