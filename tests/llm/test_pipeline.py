"""Test the corpus pipeline on synthetic documents with one injected case per stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.reports import default_tokenizer
from tests.llm.corpus import generate_text


def test_stages_remove_injected_cases_and_preserve_clean_documents(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    clean_texts = [
        f"{generate_text(rng, 150)}.\n{generate_text(rng, 150)}." for _ in range(40)
    ] + [None, ""]
    benchmark_text = generate_text(rng, 12)
    unique_line = generate_text(rng, 30)
    # "wyx" is a synthetic toxic term.
    injected = {
        doc_id: f"{generate_text(rng, 50)}. You wyx." for doc_id in range(100, 125)
    }
    injected[200] = clean_texts[0]
    injected[201] = f"{unique_line}\n{clean_texts[1].splitlines()[0]}!"
    injected[300] = clean_texts[2].replace(".", " and more.")
    injected[400] = f"{generate_text(rng, 40)} {benchmark_text.upper()}"
    texts = dict(enumerate(clean_texts)) | injected
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "n_chars": [len(text or "") for text in texts.values()],
            "removed_lines": ["a clashing name"] * len(texts),
        },
        "labels": {
            "doc_id": list(texts),
            "toxic": [int(100 <= n < 125) for n in texts],
        },
        "benchmark": {"item_id": [1], "text": [benchmark_text]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    stage_inputs = []

    def capture_inputs(stage):
        def run(spark, docs, data_dir):
            assert docs.columns == list(tables["documents"])
            stage_inputs.append({row.doc_id: row for row in docs.collect()})
            return stage(spark, docs, data_dir)

        return run

    stages = [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    result = corpus_pipeline.run(spark, str(tmp_path)).toArrow().sort_by("doc_id")

    dropped_ids = [
        before.keys() - after.keys()
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert dropped_ids == [set(range(100, 125)), {200}, {300}, {400}]
    assert tuple(stage_inputs[-1][201]) == (
        201,
        unique_line,
        len(unique_line),
        "a clashing name",
    )
    decoded = default_tokenizer().decode(result["token_ids"].combine_chunks())
    assert decoded.to_pylist() == [
        (text or "").encode() for text in [*clean_texts, unique_line]
    ]
    assert all(result["round_trips"].to_pylist())


def test_tokenize_limits_batch_size_in_bytes(spark, tmp_path, monkeypatch):
    class MemoryLimitedTokenizer(Tokenizer):
        def encode(self, texts):
            if texts.nbytes > 3 << 20:
                raise MemoryError(f"{texts.nbytes} bytes of text at once")
            return super().encode(texts)

    tokenizer = MemoryLimitedTokenizer({bytes([value]): value for value in range(256)})
    monkeypatch.setattr(corpus_pipeline, "default_tokenizer", lambda: tokenizer)
    docs = spark.range(0, 500, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    tokens_df = corpus_pipeline.tokenize(spark, docs, str(tmp_path))
    assert tokens_df.selectExpr("sum(n_tokens)", "every(round_trips)").first() == (
        5_000_000,
        True,
    )
