"""Settings shared by the predefined queries and the corpus pipeline."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from wearline.llm.hard_negatives import build_index, mine_hard_negatives
from wearline.llm.tokens import tokenize_and_split

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
MIXING_TEMPERATURE = 2.0
TOXIC_SCORE = 0.5
MINING_SCALE = 256


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Tokenize documents into pieces and add ``ids_crc32``, a checksum of their token ids."""
    tokenizer_path = tokenizer_file(tokenizer_dir)
    pieces = tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, True, carried
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives from all labelled vectors, with every 100th as an anchor."""
    index = build_index(embeddings, MINING_SCALE)
    return mine_hard_negatives(
        index, embeddings.filter("vec_id % 100 = 0"), MINING_SCALE
    )
