"""Mixed documents keep their rows whole and appear as often as their copies say."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from pvlake.llm import mixing
from pvlake.llm.storage import stored


def test_rows_appear_as_often_as_their_copies(spark):
    # Made-up texts: rude ones, plain ones, and odd rows with null keys, null texts and repeats.
    rows = [(i, ("vile rotten filth " if i % 4 == 0 else "calm plain reading ") * 5 + str(i), i, "x") for i in range(200)]
    rows += [(None, "calm plain reading", 1, "y"), (None, None, 2, "z"), (7, "", 3, None), (8, "calm", 4, "a"), (8, "calm", 4, "a"), (8, "calm", 5, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copies int, _doc string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 200, 2)], "doc_id long, quality int, toxic int")
    scored = stored(mixing.domain_posteriors(docs.select("doc_id", "text", F.col("copies").alias("own"), F.col("_doc").alias("note")), labels))
    want = Counter()
    for r in mixing.with_copies(mixing.mixing_rates(scored)).collect():
        want[r.doc_id, r.own, r.note] += r.copies
    got = Counter((r.doc_id, r.copies, r._doc) for r in mixing.mixed(docs, labels).collect())
    assert got == +want and len(got) < len(rows)
    assert mixing.mixed(docs.limit(0), labels).columns == docs.columns
