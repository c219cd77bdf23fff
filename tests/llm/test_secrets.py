"""Secret spans against Python's regular expressions, and the Markov models on
held-out strings.  All credentials here are made up."""

import random
import re
import string

import pytest

from retailspark.llm import secrets as S

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def _known(text):
    text = text or ""
    out = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out)


def _secret(rng, n=24):
    return "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(n))


def _identifier(rng):
    parts = ["user", "name", "index", "count", "Value", "Handler", "request", "config", "_list", "2", "Error", "table"]
    return "".join(rng.choice(parts) for _ in range(5))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(_secret(rng), True) for _ in range(400)] + [(_identifier(rng), False) for _ in range(400)]
    return S.fit_markov(spark.createDataFrame(rows, "token string, is_random boolean"))


def test_known_forms_match_python(spark):
    rng = random.Random(2)
    parts = ["password=", "PassWd : '", "secret", "token = \"", "api_key:", "apikey=", "AKIA", "ABCD1234EFGH5678", "0123456789abcdef", "é", "𝒳", " ", "=", "abc", "'", ":", "\n", "x.y-z/"]
    texts = [None, "", "password=token:abcdefgh", "AKIAAKIA" + "X" * 12] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]
    texts.append("token=abcdefg é " * 1500)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in S.find_secrets(docs, [0.0] * 96**2).collect():
        assert [tuple(s) for s in row.known] == _known(texts[row.doc_id]), texts[row.doc_id]
        assert row.random == []


def test_random_strings_are_told_from_identifiers(spark, model):
    rng = random.Random(9)
    strings = [_secret(rng) for _ in range(200)] + [_identifier(rng) for _ in range(200)]
    docs = spark.createDataFrame([(i, f"é {s} .", 1) for i, s in enumerate(strings)], "doc_id long, text string, known int")
    found = {r.doc_id: [(s["start"], s["end"]) for s in r.random] for r in S.find_secrets(docs, model).collect()}
    caught = [i for i, spans in found.items() if spans]
    assert sum(i < 200 for i in caught) >= 190 and sum(i >= 200 for i in caught) <= 2
    assert all(found[i] == [(2, 2 + len(strings[i]))] for i in caught)


def test_bare_keys_are_found_where_most_long_tokens_are_such_keys(spark):
    rng = random.Random(6)
    prose = "The request handler reads every configured table before counting customer records"
    texts = [f"{prose} {_secret(rng, 32)} done" for _ in range(600)]
    texts += [f"{prose} password={_secret(rng)} and src/main/{rng.choice(['userNameIndex', 'order_table_count'])}" for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = S.find_secrets(docs, S.fit_markov(S.labelled_tokens(docs))).collect()
    assert sum(len(r.random) == 1 for r in found if r.doc_id < 600) >= 590
    assert not any(r.random for r in found if r.doc_id >= 600)


def test_all_tokens_of_a_known_secret_are_random_samples(spark):
    parts = ["eyJhbGciOiJIUzI1NiJ9", "eyJzdWIiOiIxMjM0NTY3ODkwIn0", "Q7x2Lm9Zp4Rt8Vn1Kc6W"]
    docs = spark.createDataFrame([(1, f"token={'.'.join(parts)} api_key={parts[2]}== x")], "doc_id long, text string")
    assert [tuple(r) for r in S.labelled_tokens(docs).collect()] == [(p, True) for p in [*parts, parts[2]]]


def test_redaction_hides_secrets_only(spark, model):
    rng = random.Random(4)
    secret = _secret(rng)
    texts = [None, "", "plain text", "token = abc", f"a password=hunter22 b {secret} c AKIA{'Q7' * 8}."]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    out = S.redact_secrets(docs, model)
    assert out.columns == docs.columns
    rows = {r.doc_id: r.text for r in out.collect()}
    assert [rows[i] for i in range(4)] == texts[:4]
    assert rows[4] == "a [SECRET] b [SECRET] c [SECRET]."


def test_no_samples_and_no_rows(spark):
    assert set(S.fit_markov(spark.createDataFrame([], "token string, is_random boolean"))) == {0.0}
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert S.find_secrets(docs, [0.0] * 96**2).collect() == []
    assert S.labelled_tokens(docs).collect() == []


def test_long_joined_words_are_read(spark):
    # Made-up slugs and camel-case names of a million characters.
    texts = ["ab-" * 350_000 + "ab", "Abcd" * 250_000, "see srcMain/FooBar_INDEX-12 or Mixed1Up_name and FOobar_name"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    samples = S.labelled_tokens(docs).collect()
    assert sorted(tuple(r) for r in samples) == sorted([(texts[0], False), (texts[1], False), ("srcMain/FooBar_INDEX-12", False)])
    assert [r.known + r.random for r in S.find_secrets(docs, [0.0] * 96**2).collect()] == [[]] * 3
