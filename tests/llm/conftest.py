import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def docs(spark: SparkSession):
    """A table of documents from (id, text) pairs, with columns whose names the operators also use inside."""

    def make(rows, **columns):
        extra = {"doc": "x", "hash": 1, "key": None, "label": None, "spans": "s"} | columns
        schema = "doc_id long, text string, source string, doc string, hash long, key string, label int, spans string"
        return spark.createDataFrame(
            [(i, t, s[0] if s else "h", *[extra[k] for k in ("doc", "hash", "key", "label", "spans")]) for i, t, *s in rows],
            schema,
        )

    return make


#: Made-up texts with nulls, repeats, odd white space and scripts.
ODD_TEXTS = [
    None,
    "",
    " \t\n\r",
    "one",
    "the cat  sat\n\non the mat\t  end ",
    "the cat  sat\n\non the mat\t  end ",
    "Café İ ΣΑΣ 中文 \U0001f600 é \x1c\x1f x",
    "<|endoftext|> and <|startoftext|>it's 12,5%",
    "word " * 5000,
    "x" * 30_000,
    "a b c d e f g h i j\n" * 40,
]
