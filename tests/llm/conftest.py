import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Build documents from (doc_id, text) pairs, with extra columns named like those the operators use themselves."""

    def build(pairs, clash=True):
        rows = [(i, t, "en", f"s{(i or 0) % 3}", None if t is None else len(t)) for i, t in pairs]
        docs = spark.createDataFrame(rows, SCHEMA)
        for name in ("key", "id", "row", "print", "score", "spans", "copies", "place") if clash else ():
            docs = docs.withColumn(name, F.lit("other"))
        return docs

    return build


#: Made-up rows that every operator must take: null and empty texts, a null id, repeated rows, no letters, other scripts.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "a"), (4, "a"), (None, "no id here"), (5, "1234 !!"),
       (6, "Grüße aus Köln, 你好 😀 ça va?"), (7, "word " * 30_000), (8, "x" * 100_000)]
