"""Short benchmark items, made up for the test."""

from __future__ import annotations

from quarry.llm.decontaminate import EDITS, Items, find_leaks


def found(item, text):
    return [(m.start, m.end) for _, m in Items([(item, [1])], EDITS).find(text)]


def test_short_items_stand_as_whole_words():
    assert found("two plus two", "what is two plus two") == [(8, 20)]
    assert found("two plus two", "two plus twofold") == found("two plus two", "two plus too") == []
    assert found("a", "a cat a") == [(0, 1), (6, 7)]
    assert found("\u4e2d\u56fd\u7684\u9996\u90fd", "\u95ee\u4e2d\u56fd\u7684\u9996\u90fd\u5728") == [(1, 6)]


def test_short_items_are_searched_for(spark):
    docs = spark.createDataFrame([(1, "So: what is 2 + 2?"), (2, "What is 2 + 25?")], "doc_id int, text string")
    items = spark.createDataFrame([(7, "What is 2+2?"), (8, "?!")], "item_id int, text string")
    assert [(r.doc_id, r.item_id, r.start, r.end) for r in find_leaks(docs, items).collect()] == [(1, 7, 4, 17)]
