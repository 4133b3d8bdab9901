"""Repeated passages are compared a part of the documents at a time."""

from walkscape.llm import passages


def test_no_turn_holds_most_of_the_chains(spark, monkeypatch):
    """80 made-up texts that share one passage of 60 words."""
    shared = " ".join(f"common{i}" for i in range(60))
    texts = [(k, " ".join([*(f"own{k}x{i}" for i in range(20)), shared])) for k in range(80)]
    compare, turns = passages.compared_chains, []

    def counted(chains, *rest):
        turns.append(chains.count())
        return compare(chains, *rest)

    monkeypatch.setattr(passages, "compared_chains", counted)
    found = passages.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(1, 80))
    assert len(turns) > 1 and max(turns) < sum(turns) / 2
