import os

import pytest

CLASHING = ["count", "line", "tile", "item", "group", "piece", "slot", "common", "range"]


@pytest.fixture(scope="session")
def documents(spark):
    """Rows (doc_id, text) as a table of documents, with odd names among its other columns."""
    def table(rows):
        schema = "doc_id bigint, text string, lang string, " + ", ".join(f"`{c}` int" for c in CLASHING)
        return spark.createDataFrame([(*r, *[None] * (3 - len(r)), *[1] * len(CLASHING)) for r in rows], schema)
    return table


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
