import os

import pytest

from registry_lake.llm.queries import documents

# Made-up texts for the tests: empty, blank, very long, repeated and nearly equal ones.
WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen".split()
ODD_TEXTS = [
    None, "", " \n\t ", "word", "Word", "a b c d", "A b  c\td", "x" * 50_000, "ab " * 30_000,
    " ".join(WORDS), " ".join(WORDS).upper(), " ".join(WORDS[:-1] + ["other"]),
    "line\nLine \nother\n\nline", "é ü 日本 🙂 \u00a0 end", "### !!! &&& ***",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with null columns, repeated rows, an extra column and clashing names."""
    rows = [(i * 7 % 31, t, None if i % 4 == 0 else f"s{i % 3}", "n") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[9], rows[1], (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string") \
        .selectExpr("doc_id", "text", "source", "id", "id as component", "1 as n", "2 as rows")


@pytest.fixture(scope="session")
def small_docs(spark, data_dir):
    return documents(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
