"""Small tables made up for the tests of the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = ("harbour stone quiet lantern river copper field morning winter garden bridge paper signal market silver wooden "
         "valley engine little window summer thunder cotton island of the and to in a is was for with").split()


def prose(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + str(rng.randrange(30)) * (rng.random() < 0.3) for _ in range(n_words)]
    lines = [" ".join(words[i:i + 12]).capitalize() + "." for i in range(0, n_words, 12)]
    return "\n".join(lines)


#: Null, empty and blank texts, one word, two words, a very long text, and text beyond ASCII.
ODD_TEXTS = [None, "", " \t\n ", "word", "Two words", prose(1, 30_000), "Çédille naïve 日本語   text\r\nwith <|endoftext|> inside"]


def documents(spark: SparkSession, texts: list, sites: list | None = None) -> DataFrame:
    """Documents numbered from 0, with extra columns whose names operators also use for their results."""
    rows = [(i, t, (sites or ["a"] * len(texts))[i], i % 2 == 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept boolean, n_words string")
