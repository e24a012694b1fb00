"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the previous stage's full output. All but the last return the ``documents`` schema.

Texts may have any length. Null and empty texts never count as duplicates and are packed as an
end-of-document token. Rows with a null id are processed normally, and a null source is treated as
its own source. For duplicate rows and ties, the filters keep the first row by id. Extra columns are
dropped regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, monotonically_increasing_id

from wearline.llm import production
from wearline.llm.jaccard import drop_near_duplicates
from wearline.llm.line_dedup import dedup_lines, is_emptied
from wearline.llm.mixing import mix_sources, temperature_weights
from wearline.llm.packing import pack
from wearline.llm.tables import read_corpus_table, checkpoint_table
from wearline.llm.toxicity import score_toxicity, train_toxicity_model
from wearline.session import IntermediateScope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    model = train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored = score_toxicity(docs.select(DOCUMENT_COLUMNS), model)
    return scored.filter(col("score") < production.TOXIC_SCORE).select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents this empties."""
    deduped = dedup_lines(docs.select(DOCUMENT_COLUMNS)).filter(~is_emptied())
    return deduped.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weight each source by the square root of its size and shuffle. Copies keep their id."""
    weights = temperature_weights(production.MIXING_TEMPERATURE)
    return mix_sources(docs.select(DOCUMENT_COLUMNS), weights).select(DOCUMENT_COLUMNS)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    Each copy of a document gets a unique ``occurrence`` id, shared by all of its chunks.
    """
    copies = docs.select(
        "doc_id", "text", monotonically_increasing_id().alias("occurrence")
    )
    return pack(
        production.token_pieces(copies, carried=["occurrence"]),
        production.SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("mixing", mix),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing intermediate results to the shared directory.

    Once a checkpoint is written, the stage's intermediate tables and input checkpoint are deleted,
    so the directory never holds the output of more than two stages at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    current_scope = IntermediateScope(spark)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        with current_scope.noting():
            stage_output = stage(spark, docs, sf_dir)
        next_scope = IntermediateScope(spark)
        with next_scope.noting():
            docs = checkpoint_table(stage_output)
        current_scope.remove()
        current_scope = next_scope
    return final_stage(spark, docs, sf_dir)
