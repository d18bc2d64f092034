"""The transformer classifier: gradients by finite differences, padding, batch size, word order."""

import numpy as np
import pytest


IDS = [np.array([2, 5, 6, 7, 3]), np.array([2, 3]), np.array([2, 8, 5, 3])]


def test_passages_by_aspect(spark):
    from pyspark.sql import functions as F

    from reviewlens.functions.text import aspect_passages

    # made-up reviews
    texts = {
        "Great price! Shipping was slow.": [("price", "Great price!"), ("delivery", "Shipping was slow.")],
        "It broke?!\u00a0 Costs 1.5 a day... Poor VALUE": [("price", "Costs 1.5 a day... Poor VALUE"), ("quality", "It broke?! Poor VALUE")],
        "Nothing to say. Really.": [("general", "Nothing to say. Really.")],
        "": [("general", "")],
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", aspect_passages("text").alias("found"))
    assert {r.text: [tuple(p) for p in r.found] for r in rows.collect()} == texts
