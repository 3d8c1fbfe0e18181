"""Samples of labelled texts stay within their bounds and miss no label."""

from collections import Counter

from shoptide.llm.samples import labelled_sample


def test_every_label_is_drawn(spark):
    # Made-up rows: a large label, one with mostly long texts, nulls and an unknown id.
    docs = [(k, "x" * 50 if k == 7001 else "y" * 900 if k > 7000 else f"text {k}") for k in range(7100)] + [(8000, None)]
    labels = [(k, "rare" if k in (3, 8000) else "long" if k > 7000 else "big") for k, _ in docs] + [(9999, "gone"), (5, None), (None, "big")]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, label string")
    found = labelled_sample(*tables, each=50, longest=500)
    assert Counter(label for _, label in found) == {"big": 50, "rare": 1, "long": 1}
    assert found == labelled_sample(*tables, each=50, longest=500)
    assert len(labelled_sample(*tables, each=50, most=20, longest=500)) == 20
    assert labelled_sample(tables[0].limit(0), tables[1], each=5) == []
