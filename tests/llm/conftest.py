"""Fixtures for the corpus tests."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strongroom.llm.queries import TOKENIZER_FILENAME
from strongroom.llm.tokenizing import resolve_tokenizer_path
from tests.llm.samples import DOCUMENT_SCHEMA, make_edge_case_rows
from tests.samples import make_df

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_NAMES = (
    "bin count document fingerprint ids item key length lot matches node offset part payload piece "
    "position row salt score section sequence_id spans start terms toxic"
).split()


@pytest.fixture(scope="session")
def with_clashes():
    return lambda df: df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


@pytest.fixture(scope="session")
def odd_documents(spark, with_clashes):
    return with_clashes(
        make_df(spark, make_edge_case_rows(), DOCUMENT_SCHEMA).coalesce(2)
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_df(spark, [], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return resolve_tokenizer_path(TOKENIZER_FILENAME)


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
