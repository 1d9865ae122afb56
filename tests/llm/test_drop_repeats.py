"""The rows that remain when repeated passages are cut out of a table of documents."""

from __future__ import annotations

from starmart.llm import repeats


def test_rows_keep_their_columns_and_lose_repeats(spark):
    """Made-up rows: copies, a copy with only a line feed more, a copy with own words, and texts without words."""
    text = "All of this long made-up passage stands in the first document."
    rows = [
        (1, text, "a", 62),
        (2, text, "b", 62),
        (3, text + "\n", "c", 63),
        (4, "é " + text + " Own end.", None, 0),
        (5, None, "e", None),
        (6, "", "f", 0),
        (7, " ", "g", 1),
        (None, text, "h", 62),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, row string, n_chars long")
    left = repeats.drop_repeats(docs.repartition(3), 50)
    assert left.columns == docs.columns
    want = [rows[0], (4, "é  Own end.", None, 11), *rows[4:]]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(want, key=str)
    assert repeats.drop_repeats(docs.limit(0)).count() == 0
