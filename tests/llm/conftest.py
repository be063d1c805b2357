import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def odd_documents(spark):
    """Rows made up for the tests: NULLs, empty texts, copies, a long word, and columns named like the operators' own."""
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, passage, "a", 7), (2, None, None, None), (3, "", "a", 0), (4, passage.replace(" ", "\n\t"), "b", 1), (5, "x" * 50_000, "b", 2),
        (6, f"before {passage[:170]} after", "b", 3), (7, "  ", None, None), (8, passage + " end", "c", 5), (9, "été ß 漢字 " * 30, "c", 5), (10, passage, "c", 5),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept int")
