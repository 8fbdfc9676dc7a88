"""Documents to training sequences, in five stages.

Each stage is a function of (session, documents, input folder).  All but the
last return documents with the columns they came with, so stages can be written
and read again between one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import mixing, ngram_join, packing, quality_rules, suffix_dedup
from shelfcast.llm.checkpoints import checkpointed
from shelfcast.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality rules reject; they learn from the folder's labels."""
    return quality_rules.keep_good(docs, quality_rules.train(docs, read_table(spark, folder, "labels")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of each group of documents that share at least 80% of
    their five-word shingles."""
    return ngram_join.keep_one(docs, size=5, percent=80)


def remove_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 100 bytes and more that an earlier document has too."""
    return suffix_dedup.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring sources to their target weights; a document may come repeatedly."""
    return mixing.mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 4096.  Each row holds
    its token ids, as the texts are no longer those of the input."""
    return packing.pack_documents(docs, packing.tokenizer_path(), with_ids=True)


STAGES = [
    ("quality rules", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", remove_repeated_text),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``.  What each one keeps is
    written once, so no later stage computes it again."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
