"""Production settings shared by the queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.mixing import MixConfig, assign_cyclic_weights
from spokeline.llm.quality import fit_quality_model
from spokeline.llm.subwords import SubwordModel
from spokeline.llm.surrogates import derive_key_from_corpus
from spokeline.llm.tokens import Vocabulary
from spokeline.sources.warehouse import read_table

QUALITY_THRESHOLD = 0.7
SURROGATE_KEY_SETTING = "spark.spokeline.surrogate.secret"


def is_held_out() -> Column:
    """Return whether a row's id is in the 25% holdout set used for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_warehouse_quality_model(docs: DataFrame, warehouse: str) -> SubwordModel:
    """Train a quality classifier on the warehouse's `labels` table, excluding the holdout set."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, warehouse, "labels").filter(~is_held_out())
    )


def get_surrogate_key(docs: DataFrame) -> bytes:
    """Return the secret from the session config, falling back to a key derived from the corpus.

    With a derived key, surrogates change as the corpus grows.
    """
    secret = docs.sparkSession.conf.get(SURROGATE_KEY_SETTING, None)
    return secret.encode() if secret else derive_key_from_corpus(docs)


def build_mix_config(docs: DataFrame) -> MixConfig:
    """Configure a mix of 1.5x the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return MixConfig(assign_cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2)


def packing_vocabulary() -> Vocabulary:
    """Return the vocabulary used for training sequences."""
    return Vocabulary.named("word_bpe_49k.json", end_id=1)


def archive_vocabulary() -> Vocabulary:
    """Return the lossless vocabulary used for token files."""
    return Vocabulary.named("byte_bpe_50k.json", end_id=2)
