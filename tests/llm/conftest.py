"""Small tables with odd rows: NULLs, empty and blank texts, ties, repeated rows and clashing column names."""

import random

import pytest
from pyspark.sql import functions as F

WORDS = ["the", "of", "river", "stone", "Light", "under", "walks", "seven", "green", "house", "old", "quiet", "rain", "été", "漢字", "x"]
LONG_WORD = "ab" * 3000


@pytest.fixture(scope="session")
def corpus():
    """(doc_id, text, source) rows with exact copies, near copies and odd texts; made up for the tests."""
    random.seed(7)
    texts = [" ".join(random.choice(WORDS) + str(random.randrange(40)) for _ in range(random.randrange(1, 120))) for _ in range(60)]
    near = texts[5].split()
    for i in range(25):
        words = list(near)
        for _ in range(i % 4):
            words[random.randrange(len(words))] = f"changed{random.randrange(999)}"
        texts.append(" ".join(words))
    texts += [texts[3], texts[3].replace(" ", "\n"), texts[3] + "  ", texts[9], None, None, "", " ", "\t\n", "one", "one two", "One  TWO", LONG_WORD]
    sources = ["b", "a", None, "b", "", "b"]
    return [(i, text, sources[i % len(sources)]) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The rows with more columns whose names the operators use inside."""
    frame = spark.createDataFrame(corpus, "doc_id long, text string, source string").repartition(3)
    return frame.withColumns({name: F.lit("clash") for name in ("size", "key", "shard", "component", "target", "kept", "score", "ids", "order", "start")})


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string")
