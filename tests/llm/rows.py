"""Made-up documents for the tests, with the odd cases that every operator must take."""

ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "line\n\nline\n", "don't we'll 'r", "x<|endoftext|>y !<|endoftext|>",
             "日本語 テキスト ½", "🙂 é ́a\u0085b", "word " * 3000, "unbroken" * 700]
SCHEMA = "doc_id long, text string, lang string, component_id string, row int"


def documents(spark, texts):
    """Documents with extra columns whose names clash with columns that operators make."""
    return spark.createDataFrame([(i, t, None, "extra", 7) for i, t in enumerate(texts)], SCHEMA)
