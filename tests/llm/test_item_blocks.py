"""Benchmark items that are searched in several blocks."""

from sensorflow.llm import decontamination


def test_only_one_block_of_items_is_held(spark, monkeypatch):
    items = [(i, " ".join(f"item{i}word{k}" for k in range(20))) for i in range(12)]
    docs = [(i, f"before {text} after") for i, text in items] + [(99, "clean"), (None, items[3][1])]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    sizes, build = [], decontamination.ItemIndex.__init__
    monkeypatch.setattr(decontamination.ItemIndex, "__init__",
                        lambda index, rows: sizes.append(len(rows)) or build(index, rows))
    found = decontamination.contamination(docs, items, block_chars=700).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.item_id) for r in found) == [
        (-1, 3), *((i, i) for i in range(12))]
    assert len(sizes) > 2 and sum(sizes) == 12
    assert [r.doc_id for r in decontamination.remove_contaminated(docs, items, block_chars=700).collect()] == [99]
