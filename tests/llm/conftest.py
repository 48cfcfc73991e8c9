from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from flockwise.llm.inputs import TOKENIZER_FILE, load_tokenizer
from flockwise.llm.pretokens import BytePairTokenizer
from flockwise.session import local_table
from flockwise.sources.tables import write_table
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    return write_table(
        corpora.edge_case_documents(spark),
        str(tmp_path_factory.mktemp("odd") / "documents"),
    )


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str]:
    return corpora.texts_by_id(corpora.edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return local_table(spark, [], corpora.SCHEMA)


@pytest.fixture(scope="session")
def stored_texts(medium_data) -> dict[int, str]:
    return corpora.texts_by_id(corpora.read_rows(medium_data))


@pytest.fixture(scope="session")
def tokenizer() -> BytePairTokenizer:
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text to reference token IDs with the tokenizers library."""
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
