"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpora import random_text, with_conflicting_columns, write_corpus
from tests.support import table
from wearline.llm.tables import read_corpus_table, checkpoint_table
from wearline.session import get_shared_folder

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, toxic int"

TOXIC, EXACT_COPY, NEAR_COPY, QUOTING, LONG = range(1000, 1005)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus with a fake insult in every fifth text and one case per filter."""
    rng = random.Random(0)
    texts = {
        i: random_text(rng, 80) + " snorklewump" * 2 * (i % 5 == 0) for i in range(150)
    }
    texts |= {
        TOXIC: f"snorklewump {random_text(rng, 30)}",
        EXACT_COPY: texts[1],
        NEAR_COPY: f"{texts[2]} two more",
        QUOTING: f"{texts[3]}!\nits own line",
        LONG: random_text(rng, 50_000),
    }
    rows = [
        (i, text, "en", "hot" if i % 3 else "rare", len(text))
        for i, text in texts.items()
    ]
    rows += [(2000, None, None, None, None), (None, "", "en", "hot", 0), rows[4]]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=with_conflicting_columns(table(spark, DOCUMENTS, rows)),
        labels=table(spark, LABELS, [(i, int(i % 5 == 0)) for i in range(150)]),
    )


def test_each_stage_produces_expected_output(spark, folder):
    docs = read_corpus_table(spark, folder, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = checkpoint_table(stage(spark, docs, folder))
        outputs[name] = docs.collect()
        assert name == "packing" or docs.dtypes == table(spark, DOCUMENTS, []).dtypes
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    clean_counts = Counter(
        [*[i for i in range(150) if i % 5], QUOTING, LONG, 2000, None]
    )
    assert id_counts["toxicity"] == clean_counts + Counter([4, EXACT_COPY, NEAR_COPY])
    assert id_counts["line_dedup"] == clean_counts + Counter([NEAR_COPY])
    assert (QUOTING, "its own line", "en", "hot", 12) in outputs["line_dedup"]
    assert id_counts["near_duplicates"] == clean_counts
    assert (
        set(outputs["mixing"]) < set(outputs["near_duplicates"])
        and max(id_counts["mixing"].values()) > 1
    )
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.piece == 0)
        == id_counts["mixing"]
    )
    occurrences = {(row.doc_id, row.occurrence) for row in outputs["packing"]}
    assert Counter(doc_id for doc_id, _ in occurrences) == id_counts["mixing"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_each_stage_handles_edge_cases_and_conflicting_columns(
    spark, folder, name, stage
):
    docs = read_corpus_table(spark, folder, "documents")
    id_counts = Counter(
        row.doc_id for row in stage(spark, docs, folder).select("doc_id").collect()
    )
    expected = {
        "line_dedup": (1, 1, 1),
        "near_duplicates": (1, 1, 1),
        "packing": (2, 1, 1),
    }
    if name in expected:
        assert (id_counts[4], id_counts[2000], id_counts[None]) == expected[
            name
        ] and id_counts[LONG]
    else:
        assert id_counts and id_counts[4] % 2 == 0


def test_mixing_preserves_null_long_and_duplicate_rows_of_upsampled_source(spark):
    edge_cases = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 20_000),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in edge_cases]
    bulk = spark.range(10, 50).selectExpr(
        "id", "repeat('x', 1000000)", "'en'", "'bulk'", "0L"
    )
    mixed = corpus_pipeline.mix(
        spark, with_conflicting_columns(table(spark, DOCUMENTS, rows).union(bulk)), ""
    )
    copy_counts = Counter(mixed.filter("source IS NULL").collect())
    assert set(copy_counts) == set(rows) and copy_counts[rows[3]] % 2 == 0


def test_only_input_checkpoint_is_retained_between_stages(spark, folder, monkeypatch):
    def list_checkpoints() -> set[Path]:
        return set(Path(get_shared_folder(spark)).glob("*/step-*"))

    def drop_an_id(spark, docs, sf_dir):
        counts.append(len(list_checkpoints() - existing))
        return checkpoint_table(docs).filter(f"NOT doc_id <=> {len(counts) + 10}")

    input_df = checkpoint_table(read_corpus_table(spark, folder, "documents"))
    existing = list_checkpoints()
    counts = []
    original_conf = spark.conf.getAll
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("drop_an_id", drop_an_id)] * 4)
    assert corpus_pipeline.run(spark, folder).count() == input_df.count() - 4
    assert (
        counts == [0, 1, 1, 1]
        and existing < list_checkpoints()
        and spark.conf.getAll == original_conf
    )
    assert read_corpus_table(spark, folder, "documents").count() == input_df.count()


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    tables = {
        "documents": table(spark, DOCUMENTS, []),
        "labels": table(spark, LABELS, []),
    }
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, **tables)).isEmpty()
