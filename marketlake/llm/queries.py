"""The operators with production parameters over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.collocations import mine_collocations
from marketlake.llm.decontaminate import shared_passages
from marketlake.llm.jaccard import similar_documents
from marketlake.llm.language import identify_language
from marketlake.llm.language_model import score_texts
from marketlake.llm.mixing import mix_sources
from marketlake.llm.nearest import top_inner_products
from marketlake.llm.packing import pack_documents
from marketlake.llm.pieces import encode_texts
from marketlake.llm.quality import judge_quality
from marketlake.sources.tables import read_table

#: SentencePiece model in the folder that TOKENIZER_DIR names.
MODEL_FILE = "piece_bpe_32k.model"


def id_fold(folds: int) -> Column:
    """A fixed fold of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word runs overlap by 85 per cent or more."""
    return similar_documents(read_table(spark, data_dir, "documents"), width=4, percent=85)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out of the
    model, and another seventh tunes its weights."""
    return score_texts(read_table(spark, data_dir, "documents"), id_fold(7) != 2, id_fold(7) == 3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take of every document so that its source meets its target weight."""
    return mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), most_passes=3)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents in rows of 4096."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    return identify_language(read_table(spark, data_dir, "documents"), id_fold(4) != 2)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with a check that they decode to its text."""
    return encode_texts(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with benchmark items, by passages of ten words."""
    return shared_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
