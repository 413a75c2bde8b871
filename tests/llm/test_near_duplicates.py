"""What the similarity join sends between tasks, on texts made up here."""

from relaypoint.llm import near_duplicates as near


def test_key_lists_stay_in_place(spark, monkeypatch):
    plans, write = {}, near.stage

    def stage(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(near, "stage", stage)
    text = " ".join(f"w{i}" for i in range(200))
    texts = [text, text, text + " end", "start " + text, "other words", None, text.upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near.near_duplicates(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 5, 6: 0}
    # Finding the shared keys takes one shuffle, of single keys, and no join of the rows that hold all of them.
    assert "Join" not in plans["shared-groups"]
