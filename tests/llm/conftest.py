"""Documents made up for the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Prose with copies, repeated rows, nulls in all columns, blanks, odd white space, one long text and columns of clashing names."""
    rng = random.Random(11)

    def prose(n: int) -> str:
        return " ".join("".join(rng.choices("the ing tion and er é st 7 .".split(), k=rng.randint(1, 3))) for _ in range(n))

    texts = [prose(rng.randint(5, 120)) for _ in range(40)]
    texts += [texts[0], texts[0], None, "", " ", "\n \t\r\n", "one", "a  b  c　 d", " lead", "trail ", "<|endoftext|> </s>", "x ▁y", "x\r\ny ;\r z", prose(20_000)]
    texts += ["again and " * 40, "say it. " * 8 + "stop. " + "say it. " * 9]
    rows = [(k, t, f"s{k % 3}" if k % 5 else None, None if k % 4 else "en", "clash", 7) for k, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, "no id", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, links string, shard int")
