from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from riskloom.llm import queries
from tests.llm.support import generate_text, with_conflicting_columns, write_corpus
from tests.support import collect_rows


def test_each_stage_drops_expected_documents(spark, tmp_path, out_dir, encode_plainly):
    leaked_text = generate_text(100, 30)
    long_text = generate_text(101, 40_000)
    clean = {n: generate_text(n, 200) for n in range(10)} | {10: long_text}
    unknown_language = {20: None, 21: "", 22: "404 !!!", 23: "漢字だけ"}
    duplicates = {30: clean[1], 31: clean[2].upper(), 32: f"{long_text} postscript"}
    contaminated = {
        40: f"{generate_text(40, 50)} {leaked_text}",
        41: leaked_text.replace(leaked_text.split()[15], "other"),
    }
    texts = [
        *(clean | unknown_language | duplicates | contaminated).items(),
        (3, clean[3]),
        (None, generate_text(50, 90)),
    ]
    rows = [
        {"doc_id": n, "text": text, "lang": "xx" if n in range(6) else None}
        for n, text in texts
    ]
    input_dir = write_corpus(
        tmp_path / "in", documents=rows, benchmark=[{"item_id": 1, "text": leaked_text}]
    )
    input_df = with_conflicting_columns(
        spark.read.parquet(f"{input_dir}/documents.parquet"), "row key score ids"
    )
    pq.write_table(input_df.toArrow(), f"{input_dir}/documents.parquet")

    result = collect_rows(corpus_pipeline.run(spark, input_dir, out_dir))
    remaining_ids = {doc_id for doc_id, _ in texts}
    for (stage_name, _), dropped in zip(
        corpus_pipeline.STAGES, (unknown_language, duplicates, contaminated)
    ):
        remaining_ids -= dropped.keys()
        stage_output = pq.read_table(Path(out_dir, stage_name))
        assert set(stage_output["doc_id"].to_pylist()) == remaining_ids
        assert stage_output.column_names == input_df.columns
    assert len(result) == len(clean) + 1
    for row in result:
        assert row["ids"] == encode_plainly(dict(texts)[row["doc_id"]])
        assert row["round_trip"] is True
        assert (row["n_tokens"], row["score"]) == (len(row["ids"]), "own score")


def test_empty_tables_produce_empty_results(spark, tmp_path):
    jobs = (
        corpus_pipeline.run,
        queries.document_shards,
        queries.nearest_embeddings,
        queries.encoding_digests,
        queries.document_languages,
        queries.document_likelihoods,
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.page_texts,
        queries.training_sequences,
    )
    input_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, input_dir).collect(), jobs))


def test_slot_assignment_tolerates_lost_shuffle_output(
    forgetful, data_dir, table, encode_plainly
):
    jobs = (queries.document_shards, queries.training_sequences)
    with ThreadPoolExecutor(2) as pool:
        shards, sequences = pool.map(
            lambda job: job(forgetful, data_dir).collect(), jobs
        )
    texts = [row["text"] for row in table("documents")]
    ranks = sorted(-(-row.shard * len(texts) // 24) + row.slot for row in shards)
    assert ranks == list(range(len(texts)))
    assert sorted(row.slot for row in sequences) == list(range(len(sequences)))
    assert sum(row.n_tokens for row in sequences) == sum(
        len(encode_plainly(t)) + 1 for t in texts
    )
