"""Names without forms of address, long secrets, and tables whose columns are named like the operators' own."""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from clickyield.llm import components, host_rules, jobs, mixing, simhash, surrogates


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [r.text for r in surrogates.with_surrogates(docs, "key").orderBy("id").collect()]


def test_names_need_no_form_of_address(spark):
    # Invented people.
    one, two, three, four, five, six = replaced(spark, [
        "Yesterday John Smith came. Smith was late.", "Dr. Jane Doe and Prof. Otto Klein agreed.",
        "Write to xaver.zorn@example.org: Xaver Zorn answers.", "Quirin Vogel sang.", "Mr Quirin Adler and Mr Vogt.",
        "New York and the United States are no people.",
    ])
    first, last = re.fullmatch(r"Yesterday (\w+) (\w+) came\. \2 was late\.", one).groups()
    assert {first, last}.isdisjoint({"John", "Smith"})
    assert re.fullmatch(r"Dr\. \w+ \w+ and Prof\. \w+ \w+ agreed\.", two) and not re.search("Jane|Doe|Otto|Klein", two)
    assert not re.search("(?i)xaver|zorn", three)
    # Quirin is known as a given name from the other text.
    assert re.match(r"(\w+) \w+ sang", four)[1] == re.match(r"Mr (\w+)", five)[1] != "Quirin" and "Vogel" not in four
    assert six == "New York and the United States are no people."


def test_secrets_of_any_length_are_replaced(spark):
    # Made-up secrets.
    for n in (32, 144, 5000):
        secret = ("0123456789abcdef" * 400)[:n]
        (text,) = replaced(spark, [f"key {secret}!"])
        found = re.fullmatch(r"key ([0-9a-f]+)!", text)[1]
        assert len(found) == n and found != secret and (n < 100 or found[:64] != found[64:128])


def test_key_is_secret_unless_given(monkeypatch):
    monkeypatch.delenv("SURROGATE_KEY", raising=False)
    jobs.surrogate_key.cache_clear()
    unknown = jobs.surrogate_key()
    assert len(unknown) == 64 and unknown == jobs.surrogate_key()
    jobs.surrogate_key.cache_clear()
    monkeypatch.setenv("SURROGATE_KEY", "mine")
    assert jobs.surrogate_key() == "mine"
    jobs.surrogate_key.cache_clear()


def own_names(*modules):
    """Everything in the modules' source that may name a column."""
    found = set()
    for module in modules:
        found |= set(re.findall(r'"(_?[a-z][a-z_]{0,20})"', inspect.getsource(module)))
    return sorted(found - {"doc_id", "text", "source"})


@pytest.mark.parametrize("stage, module", [
    (surrogates.with_surrogates, surrogates), (mixing.mix, mixing), (simhash.keep_one_of_each_group, simhash), (host_rules.keep_good_documents, host_rules),
])
def test_extra_columns_may_have_any_name(spark, docs, stage, module):
    extra = own_names(module, components)
    wide = docs.select("doc_id", "text", "source", *(F.lit(1).alias(n) for n in extra))
    call = (lambda df: stage(df, "key")) if module is surrogates else stage
    got = call(wide)
    assert got.columns[: len(wide.columns)] == wide.columns
    assert got.count() == call(docs).count()


