"""Small documents, made up for the tests, with the odd rows that every operator must handle."""

import pytest

SCHEMA = "doc_id long, text string, source string, words string, Size int"


@pytest.fixture(scope="session")
def texts():
    prose = [" ".join(f"w{(i * 37 + j * j) % 997}" for j in range(60 + i)) for i in range(12)]
    long = " ".join(f"long{j % 5000}" for j in range(20_000))
    shared = " ".join(f"shared{j}" for j in range(40))
    return [
        None, "", " \n\t ", "one", "two words", *prose, prose[3], prose[3], prose[4] + " end", long,
        f"{prose[5]}\n{shared}\nabc", f"{shared} xyz", "é ü 日本 <|endoftext|> \x1c ok", "same line\n" * 30, "# * $ | " * 40,
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Every text once, then repeated rows, a repeated id, a null id and a null source; two columns with clashing names."""
    rows = [(i, t, f"s{i % 3}", "x", 1) for i, t in enumerate(texts)]
    rows += [rows[7], rows[7], (7, "another text under the same id", "s1", "x", 1), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
