import random

import pytest

WORDS = ["stone", "river", "Lamp", "over", "under", "green", "wheel", "paper", "north", "silver", "garden", "window",
         "march", "bottle", "candle", "forest", "harbour", "ladder", "mirror", "needle", "orange", "pencil"]


@pytest.fixture(scope="session")
def sentence():
    """Made-up sentences, the same for the same seed."""
    def make(seed: int, words: int) -> str:
        draws = random.Random(seed)
        return " ".join(draws.choice(WORDS) + str(draws.randrange(50)) for _ in range(words))
    return make


@pytest.fixture(scope="session")
def table(spark):
    """A documents table with extra columns whose names the operators use themselves."""
    def make(rows):
        return spark.createDataFrame(
            [(i, t, lang, source, 7, "x", "y") for i, t, lang, source in rows],
            "doc_id long, text string, lang string, source string, shard int, size string, key string")
    return make


@pytest.fixture(scope="session")
def odd_documents(table, sentence):
    """Nulls everywhere, an empty text, no letters, repeated rows, a very long text."""
    long_text = "\n".join(sentence(i % 50, 12) for i in range(5000))
    return table([(1, None, None, None), (2, "", "en", "a"), (3, "12 !?", None, "a"), (4, sentence(1, 30), "en", None),
                  (5, sentence(1, 30), "en", "b"), (6, sentence(2, 30), None, "b"), (6, sentence(2, 30), None, "b"),
                  (None, sentence(3, 30), "en", "b"), (7, long_text, "en", "c"), (8, " \n\n ", "en", "c")])
