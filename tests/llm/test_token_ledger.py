"""The ledger's totals against counts of the documents that are left."""

from barwise.llm import token_ledger, tokens

SCHEMA = "doc_id long, text string, source string, lang string, tokens string"


def test_deltas_add_up_to_a_fresh_count(spark, scratch):
    vocabulary = tokens.default_vocabulary()

    def count(rows):
        return token_ledger.count_tokens(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), vocabulary, "v1")

    first = [(1, "one two three", "a", "en"), (2, "hello", "a", None), (3, None, None, "de"), (4, "gone soon", "b", "en"), (4, "gone soon", "b", "en")]
    revised = [(1, "one two three four five", "a", "en")]
    ledger = f"{scratch}/ledger"
    assert token_ledger.commit(token_ledger.changes(inserted=count(first)), ledger, "1")
    second = token_ledger.changes(deleted=count(first[3:]), revised=(count(first[:1]), count(revised)))
    assert token_ledger.commit(second, ledger, "2")
    assert not token_ledger.commit(second, ledger, "2")
    fresh = token_ledger.changes(inserted=count(revised + first[1:3]))
    assert sorted(map(str, token_ledger.totals(spark, ledger).collect())) == sorted(map(str, fresh.collect()))


def test_empty_batch(spark, scratch):
    none = token_ledger.count_tokens(spark.createDataFrame([], SCHEMA), tokens.default_vocabulary(), "v1")
    assert token_ledger.commit(token_ledger.changes(inserted=none), f"{scratch}/ledger", "1")
    assert token_ledger.totals(spark, f"{scratch}/ledger").count() == 0
