"""Predefined queries over a folder with the ``documents``, ``labels`` and ``embeddings`` tables.

Each query is a function ``(spark, folder) -> DataFrame``. An accompanying ``<NAME>_SQL`` constant
holds the equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    transform,
)

from wearline.llm import m_tree, production, vp_tree
from wearline.llm.collocations import top_collocations, mine_collocations
from wearline.llm.jaccard import jaccard_join
from wearline.llm.language import identify_language, train_language_model
from wearline.llm.line_dedup import dedup_lines
from wearline.llm.mixing import mix_sources, temperature_weights
from wearline.llm.packing import pack
from wearline.llm.secret_scan import ENTROPY, SECRET_FORMATS, find_secrets
from wearline.llm.suffix_dedup import remove_repeated_passages
from wearline.llm.tables import read_corpus_table
from wearline.llm.toxicity import score_toxicity, train_toxicity_model
from wearline.llm.window_packing import tokenize_into_windows, pack_windows


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def nearest_neighbours(
    spark: SparkSession, folder: str, relax: float | None = None
) -> DataFrame:
    """Find the five nearest cosine neighbours of every 50th vector; exact if ``relax`` is 1."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    query_vectors = embeddings.filter("vec_id % 50 = 0")
    return vp_tree.nearest_neighbours(
        vp_tree.build_index(embeddings), query_vectors, 5, relax
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a 4,096-token training sequence.

    ``tokenizers`` is the directory containing the tokenizer file and defaults to ``$TOKENIZER_DIR``.
    """
    pieces = production.token_pieces(
        read_corpus_table(spark, folder, "documents"), tokenizers
    )
    return pack(pieces.drop("ids"), production.SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents with Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_join(read_corpus_table(spark, folder, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) AS s
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.s = b.s AND a.doc_id <> b.doc_id
    JOIN sizes x ON x.doc_id = a.doc_id JOIN sizes y ON y.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, x.n, y.n HAVING 100 * count(*) >= 80 * (x.n + y.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(other) FROM reached r WHERE r.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _assign_fold(4).eqNullSafe(2)
    model = train_language_model(docs.filter(~held_out))
    return identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top ten inner products for every 100th vector, quantizing components to 1/1024."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    index = m_tree.build_index(embeddings, scale=1024)
    return m_tree.top_k_inner_products(
        index, embeddings.filter("vec_id % 100 = 0"), scale=1024, k=10
    )


HIGHEST_INNER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id AND len(q.v) = len(c.v)
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""


def mixed_sources(
    spark: SparkSession, folder: str, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Resample and shuffle the corpus, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, folder, "documents")
    return mix_sources(
        docs, temperature_weights(production.MIXING_TEMPERATURE), epochs, seed
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _assign_fold(5).eqNullSafe(0)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= production.TOXIC_SCORE).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    return remove_repeated_passages(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of those in known formats."""

    def count_secrets(kind: str) -> Column:
        return array_size(F.filter("secrets", lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    known_format_spans = F.filter("secrets", lambda span: span.kind != ENTROPY)
    return find_secrets(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            count_secrets(secret_format.kind).alias(f"n_{secret_format.kind}")
            for secret_format in SECRET_FORMATS
        ],
        sha2(format_spans(known_format_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def deduplicated_lines(
    spark: SparkSession, folder: str, max_edits: int = 1
) -> DataFrame:
    """Remove lines within ``max_edits`` of an earlier line from the documents."""
    return dedup_lines(read_corpus_table(spark, folder, "documents"), max_edits)


def packed_windows(
    spark: SparkSession, folder: str, tokenizers: str | None = None, end_id: int = 2
) -> DataFrame:
    """Assign pieces to sequences with a single best-fit decreasing pass over the whole corpus."""
    docs = read_corpus_table(spark, folder, "documents")
    window_size = production.SEQUENCE_TOKENS
    pieces = tokenize_into_windows(
        docs, production.tokenizer_file(tokenizers), window_size, end_id, True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_windows(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"), window_size
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    phrases = mine_collocations(read_corpus_table(spark, folder, "documents"))
    column_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "lang_words": "n",
    }
    ranked = top_collocations(phrases, 2000).withColumnsRenamed(column_aliases)
    return ranked.select("lang", "rank", "phrase", *column_aliases.values(), "score")


PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, phrase, size, count(*) AS f
    FROM (SELECT lang, size, unnest(list_transform(range(1, len(words) - size + 2),
              lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
          FROM pieces, range(1, 5) sizes(size))
    GROUP BY ALL
), candidates AS (
    SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 30
), held AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, max(f) AS longer
    FROM candidates, range(1, 5) firsts(i), range(1, 5) lasts(j)
    WHERE i < j AND j <= size AND j - i + 1 < size GROUP BY ALL
), weakest AS (
    SELECT c.lang, c.phrase, c.f AS a, x.f AS l, y.f AS r,
        (2000000 * c.f::HUGEINT // (x.f + y.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
    JOIN counts x ON x.lang = c.lang AND x.phrase = array_to_string(c.words[:k], ' ')
    JOIN counts y ON y.lang = c.lang AND y.phrase = array_to_string(c.words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest LEFT JOIN held USING (lang, phrase)
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
WHERE 100 * coalesce(longer, 0) < 80 * a QUALIFY rank <= 2000
"""


def hard_negative_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Mine ten hard negatives for each of the top five positives of every 100th vector."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return production.training_triples(embeddings)


HARD_NEGATIVE_TRIPLES_SQL = """
WITH usable AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS alike,
        list_inner_product(a.v, c.v)::BIGINT AS score
    FROM usable a JOIN usable c ON a.vec_id <> c.vec_id AND len(a.v) = len(c.v)
    WHERE a.vec_id % 100 = 0
), positives AS (
    FROM scored WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT
        AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score QUALIFY rank <= 10
"""
