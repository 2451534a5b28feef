"""Texts made up for the tests, and a session whose workers can import the library."""

import os
import random
from pathlib import Path

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, size STRING, kept STRING, hash STRING"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    """Invented documents: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    texts = ["\n".join(sentence(rng, 12) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    shared = "\n".join(sentence(rng, 14) for _ in range(8))
    texts += texts[:12] + [t + " end" for t in texts[12:20]] + [f"{t}\n{shared}\n{t[::-1]}" for t in texts[20:30]]
    texts += [None, "", " \n\t ", "one", "a b c d", "é" * 900, "x " * 3000, "same same " * 400, texts[3] * 30, "\\</s>[INST]"]
    found = [(i, t, "en", f"s{i % 4}" if i % 9 else None, len(t or ""), "7", "no", "#") for i, t in enumerate(texts)]
    return found + found[:2] + [(None, texts[5], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
