import pandas as pd
import pytest

from civicledger.llm import bpe, language, lines, simhash
from civicledger.session import BATCH_BYTES, BATCH_LIMIT

OPERATORS = {
    "language": language.keep_identified,
    "lines": lines.drop_repeated_lines,
    "fingerprints": simhash.fingerprints_of,
    "encoding": lambda documents: bpe.encode(documents, None, ["doc_id"]),
}


def batch_bytes(batches):
    for batch in batches:
        yield pd.DataFrame({"n": [batch["text"].str.len().sum()]})


@pytest.fixture
def unset(spark):
    before = spark.conf.get(BATCH_LIMIT, None)
    spark.conf.unset(BATCH_LIMIT)
    yield
    spark.conf.unset(BATCH_LIMIT) if before is None else spark.conf.set(BATCH_LIMIT, before)


@pytest.mark.parametrize("name", OPERATORS)
def test_long_texts_reach_python_in_small_batches(spark, table, unset, name):
    documents = table([(i, f"text {i}", None, "a") for i in range(4)])
    OPERATORS[name](documents)
    texts = spark.range(0, 60, 1, 1).selectExpr("repeat('long text ', 10000) AS text")
    sizes = [r.n for r in texts.mapInPandas(batch_bytes, "n long").collect()]
    assert sum(sizes) == 60 * 100_000 and max(sizes) <= BATCH_BYTES + 100_000


def test_a_limit_of_the_session_stays(spark, table, unset):
    spark.conf.set(BATCH_LIMIT, "5m")
    simhash.fingerprints_of(table([(1, "text", "en", "a")]))
    assert spark.conf.get(BATCH_LIMIT) == "5m"
