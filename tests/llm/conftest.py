import os

import pytest

#: Texts made up for the tests: nulls, nothing but white space, odd spaces and letters, repeats.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "One\r\nTWO  three", "same line of some words\nother", "Same line of SOME words \nother",
             "É A line with an accent É\nx", "é A line with an accent É\ny", "\x1c odd \x85 spaces 　 here <|endoftext|> it's 12 o'clock",
             "a b c d e f g h i j k l m n o p q r s t", "x a b c d e f g h i j k l m n o p q r s t y", "w " * 3000, "w " * 2999, "longword" * 3000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "en", i) for i, t in enumerate(ODD_TEXTS + ODD_TEXTS[6:9])]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string, count long").repartition(3)


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


@pytest.fixture(scope="session")
def read(spark, data_root):
    return lambda name, size="sf0.01": spark.read.parquet(os.path.join(data_root, size, f"{name}.parquet"))


def pairs(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
