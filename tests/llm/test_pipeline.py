"""The packed output reflects every pipeline stage. The toxic term and card number are synthetic."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from pitchframe.llm.queries import BYTE_PAIR_FILE
from pitchframe.llm.storage import resolve_vocabulary_path
from pitchframe.sources.inputs import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

CARD_NUMBER = "4111111111111111"


def write_tables(spark, folder, rows, labels):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "evidence", "component_id", "pii_spans"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return docs_df


def test_packed_output_is_filtered_deduplicated_and_pseudonymized(
    spark, folder, monkeypatch
):
    rng = Random(13)
    texts = {
        n: generate_text(rng, 120) + " blorg blorg" * (n % 6 == 0) for n in range(200)
    }
    texts |= {
        200: texts[1],
        201: f"{texts[1]} more",
        202: f"{generate_text(rng, 50)} {CARD_NUMBER}",
    }
    # The only non-toxic document in this near-duplicate cluster must be kept despite not being first.
    texts[203] = texts[6].removesuffix(" blorg blorg")
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=300)) | {None: "a row without an id"}
    docs_df = write_tables(
        spark, folder, texts.items(), [(n, int(n % 6 == 0)) for n in range(150)]
    )

    def with_schema_check(stage):
        def wrapper(spark, input_df, sf_dir):
            assert input_df.dtypes == docs_df.dtypes
            return stage(spark, input_df, sf_dir)

        return wrapper

    stages = [
        (name, with_schema_check(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    token_ids_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(BYTE_PAIR_FILE))
    decoded = {
        n: tokenizer.decode(ids[:-1], skip_special_tokens=False)
        for n, ids in token_ids_by_doc.items()
    }

    pseudonym = decoded[202][-len(CARD_NUMBER) :]
    assert pseudonym.isdigit() and pseudonym != CARD_NUMBER
    dropped_ids = {*range(0, 200, 6), 200, 201}
    assert decoded == {
        n: (text or "").replace(CARD_NUMBER, pseudonym)
        for n, text in texts.items()
        if n not in dropped_ids
    }


def test_each_stage_handles_duplicate_rows_as_documented(spark, folder):
    rng = Random(14)
    training_rows = [
        (n, generate_text(rng, 60) + " blorg blorg" * (n % 4 == 0)) for n in range(100)
    ]
    clean = (200, f"{generate_text(rng, 60)} {CARD_NUMBER}")
    toxic = (201, "blorg blorg")
    ungrouped = [(202, ""), (203, None), (None, "no id")]
    duplicate_rows = [clean, toxic, *ungrouped] * 2
    docs_df = write_tables(
        spark,
        folder,
        training_rows + duplicate_rows,
        [(n, int(n % 4 == 0)) for n in range(100)],
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage(spark, docs_df, folder).filter(
            "doc_id IS NULL OR doc_id >= 200"
        )
        results[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert id_counts["toxicity"] == {200: 2, 202: 2, 203: 2, None: 2}
    assert (
        id_counts["near_duplicates"]
        == id_counts["pii"]
        == {200: 1, 202: 2, 203: 2, None: 2}
    )
    assert (
        Counter(piece.doc_id for piece in results["packing"] if piece.start == 0)
        == id_counts["pii"]
    )
    first, second = corpus_pipeline.replace_personal_data(
        spark, make_documents_df(spark, [clean] * 2), folder
    ).collect()
    assert first == second != clean


def test_empty_corpus_returns_no_pieces(spark, folder):
    write_tables(spark, folder, [], [])
    assert corpus_pipeline.run(spark, folder).collect() == []
