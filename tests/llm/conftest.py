import random

import pytest

from docstream.llm.tokens import tokenizer_file

WORDS = "alba bero cinta dulo espa fono gira hulo inta jora kelo luma mira nuto orpa".split()
ODD_TEXTS = [None, "", " \n\t ", "one", "a b", "a b", "AÄ ΣΑΣ \U0001f600 x\x1cy", "it's 12 o'clock!. <|endoftext|> end", "x" * 5000,
             "word " * 3000]


@pytest.fixture
def tokenizer():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture
def sentence():
    draw = random.Random(5)
    return lambda n: " ".join(draw.choice(WORDS) + draw.choice("aeiou") + draw.choice("lnrst") for _ in range(n))


@pytest.fixture
def odd_docs(spark):
    """Documents with odd texts, null columns, a repeated row and a column whose name an operator also uses."""
    rows = [(i, text, None if i % 3 else "en", None if i % 4 else "web", 1) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, source string, piece int")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.where("false")
