"""Symbols and repeated lines of texts against a plain count; all texts are made up here."""

from landfall.llm import divergence


def test_symbols_and_repeated_lines(spark):
    texts = [None, "", "a\na\n\n\n a\na", "#*$%&|<>\n@!~\n#*$%&|<>", "\t\n\t\nx y\nx y\nx  y\r\nx y", "one|two|\n" * 40]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.doc_id: (r.n_symbols, r.n_dup_lines) for r in divergence.quality_verdicts(docs).collect()}
    for i, text in enumerate(texts):
        lines = [line for line in (text or "").split("\n") if line.split()]
        assert got[i] == (sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)))
