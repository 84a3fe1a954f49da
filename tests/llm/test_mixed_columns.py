from churnlens.llm import curriculum


def test_mixed_documents_keep_all_columns(spark):
    """Columns named like those that the plan adds keep their values."""
    rows = [(k, "a b c", "s" if k % 3 else None, k, -k, f"n{k}", None) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight int, source_no int, size string, target double")
    mixed = curriculum.mix(docs)
    assert mixed.schema == docs.schema
    assert {tuple(r) for r in mixed.collect()} <= set(rows) and mixed.count() > 0
