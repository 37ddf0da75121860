import os
import random

import pytest

#: Words made up for the tests, by language.
SYLLABLES = {"xa": ["kor", "tuk", "zag", "mork", "grut"], "xb": ["lia", "sei", "noa", "vie", "lou"]}


def sentence(lang: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    """(doc_id, text, lang): plain texts, copies, near copies, and odd ones."""
    rng = random.Random(5)
    out = [(i, sentence("xa" if i % 2 else "xb", rng.randint(3, 120), rng), "xa" if i % 2 else "xb") for i in range(120)]
    base = sentence("xa", 400, rng)
    out += [(200 + i, base.replace(" ", "  ", i), "xa") for i in range(6)]
    out += [(300 + i, f"{base} {sentence('xa', 1, rng)}", "xa") for i in range(12)]
    out += [(400, None, None), (401, "", "xa"), (402, " \t\n", "xb"), (403, "12 34 !?", None), (404, "kor " * 60000, "xa"),
            (405, "▁x  y². 日本 <s>", "xb"), (406, None, "xb"), (None, "lia sei", "xb"), (None, None, None)]
    return out


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "k", 2) for r in rows], "doc_id long, text string, lang string, id int, fingerprint string, shard int")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
