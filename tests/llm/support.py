"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.llm.tables import SCHEMAS
from cupel.operators.shapes import create_literal_df

TEXT_SCHEMA = "doc_id long, text string"

# Output and temporary column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    id row key size group plan found blob blob_id findings word set bucket node label digest count
    score predicted hits spans n_words shard slot copies target model chunk tokens start first
    _key _group _plan _found _blob _word _set _range _record _each a.b
""".split()


def create_text_df(
    spark: SparkSession, rows: list[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    df = create_literal_df(spark, rows, schema)
    extra_columns = [
        F.lit("own").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate ``num_words`` random space-separated words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text``."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def write_corpus(data_dir, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
