"""Similar items found by a typed title."""

from batchwise.operators.similarity import similar_items_by_title


def test_typed_title(spark):
    pairs = [(1, 2, 0.99, 60), (1, 3, 0.99, 70), (2, 3, 0.98, 51), (1, 4, 0.97, 90), (3, 4, 0.99, 50), (4, 5, 1.0, 99)]
    similarities = spark.createDataFrame(pairs, "item1 long, item2 long, score double, strength long")
    titles = spark.createDataFrame([(1, " The_a\t"), (1, "Old"), (2, "the%b"), (3, None), (4, "Then"), (6, "The f")], "item_id long, title string")

    def found(typed, n=10):
        rows = similar_items_by_title(similarities, titles, typed, n=n).orderBy("item_id", "rank").collect()
        return [(r.item_id, r.title, r["rank"], r.similar_item_id, r.similar_title) for r in rows]

    of_1 = [(1, "The_a", 1, 3, None), (1, "The_a", 2, 2, "the%b")]
    of_2 = [(2, "the%b", 1, 1, "The_a"), (2, "the%b", 2, 3, None)]
    of_4 = [(4, "Then", 1, 5, None)]
    assert found("THE") == found("") == of_1 + of_2 + of_4
    assert found("the_") == of_1 and found("the%") == of_2
    assert found("the", n=1) == [of_1[0], of_2[0], of_4[0]]
