import os

import pytest


@pytest.fixture(scope="session")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Made-up texts: NULL, empty, blank, repeated rows, a very long one, and columns with clashing names."""
    long = " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000))
    same = " ".join(f"same{i}" for i in range(60))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, same), (5, same), (6, same + " more"), (7, long), (8, "é 😀 ß")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.selectExpr("doc_id", "text", "0 AS row", "'x' AS key", "1.5 AS score", "CAST(NULL AS STRING) AS words")
