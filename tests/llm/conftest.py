import pytest
from pyspark.sql import functions as F

from policymill.llm.queries import load_piece_vocabulary
from tests.llm.plain import DOCS_SCHEMA
from tests.support import make_df

# Column names that the operators use internally, plus one that needs quoting.
_CONFLICTING_COLUMN_NAMES = [
    "text_hash",
    "key",
    "row",
    "score",
    "size",
    "blob",
    "findings",
    "seed",
    "host",
    "shard",
    "part",
    "a.b",
]


@pytest.fixture
def table(spark):
    """Return a factory that builds multi-partition DataFrames from tuples, adding columns to expose name collisions."""

    def build_df(rows: list[tuple], schema: str = DOCS_SCHEMA, partitions: int = 3):
        df = make_df(spark, rows, schema).repartition(partitions)
        return df.select(
            "*",
            *[
                F.lit("extra").alias(name)
                for name in _CONFLICTING_COLUMN_NAMES
                if name not in df.columns
            ]
        )

    return build_df


@pytest.fixture(scope="session")
def vocabulary():
    return load_piece_vocabulary()


@pytest.fixture(scope="session")
def corpus_dir(request, data_root) -> str:
    return str(data_root / (request.config.getoption("--dataset", None) or "sf0.01"))
