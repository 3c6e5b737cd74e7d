"""Language identification: held-out accuracy, and the part each kind of evidence plays."""

import random

import pytest

from barwise.llm import languages

WORDS = {"en": "the of and to in is that for with this house water people think", "de": "der die das und ist nicht ein von zu mit haus wasser leute denken",
         "fr": "le la les des et de un une que est dans maison eau gens penser"}
SCHEMA = "doc_id long, text string, declared string, host string, suffix string, language string"


def prose(rng, language, length):
    return " ".join(rng.choice(WORDS[language].split()) for _ in range(length))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    return [(k, prose(rng, language, 60), language, f"www.{language}{k % 3}.org", "org")
            for k, language in enumerate(["en", "de", "fr"] * 60)]


def test_undeclared_documents_are_recognised(spark, rows):
    rng = random.Random(3)
    held_out = [(1000 + k, prose(rng, language, 30), None, None, None) for k, language in enumerate(["en", "de", "fr"] * 20)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows + held_out], SCHEMA)
    out = [r for r in languages.identify(docs).collect() if r.doc_id >= 1000]
    right = sum(r.language == ["en", "de", "fr"][(r.doc_id - 1000) % 3] and r.accepted for r in out)
    assert right >= 0.95 * len(out)


def test_evidence_beyond_the_text(spark, rows):
    odd = [(2000, "12 34", "de", None, None), (2001, "12 34", None, "www.fr2.org", "org"), (2002, None, "en", "x", None),
           (2003, "", None, None, None), (2004, "\x01\x02\x03\x04\x05\x06" * 40, None, None, None), (2000, "12 34", "de", None, None)]
    docs = spark.createDataFrame([(*r, None) for r in rows + odd], SCHEMA)
    out = {r.doc_id: r for r in languages.identify(docs).collect()}
    assert len(out) == len(rows) + 5
    assert out[2000].language == "de"
    assert out[2001].language == "fr"
    assert not (out[2002].accepted or out[2003].accepted or out[2004].accepted)


def test_rare_languages_are_learnt_from_all_their_rows(spark, rows):
    rare = [(3000 + k, "ja nej och det som en", "sv", None, None) for k in range(4)]
    docs = spark.createDataFrame([(*r, None) for r in rows + rare], SCHEMA)
    found, letters = languages.fit_letters(docs, fit_documents=5)
    assert found == ["de", "en", "fr", "sv"]
    own = letters[languages.letter_groups("ja nej och det som en")].sum(axis=0)
    assert own.argmax() == 3


def test_tags_and_suffixes(spark):
    tags = spark.createDataFrame([("de-AT", "m.example.co.uk"), ("EN", "localhost"), ("none at all", "a.fr:80"), (None, None)], "tag string, host string")
    out = tags.select(languages.declared_language("tag").alias("t"), languages.address_suffix("host").alias("s")).collect()
    assert [(r.t, r.s) for r in out] == [("de", "uk"), ("en", None), (None, "fr"), (None, None)]


def test_without_declared_languages(spark):
    docs = spark.createDataFrame([(1, "text", None, None, None, None)], SCHEMA)
    assert [r.accepted for r in languages.identify(docs).collect()] == [False]
    assert languages.identify(docs.where("false")).count() == 0
